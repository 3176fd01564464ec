"""Audits of the raw sources and the layers: duplicates, orphans, rejects,
reconciliation, schema drift, column profiles and label drift.

Every audit is one grouped aggregation per table with map-side combining, so
a key or symbol holding a third of all rows is reduced in each task before
anything is shuffled.  Reports over several sources are unions of per-table
plans and run as one job.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.numeric import parse_double_expr, parse_int_expr
from layerflow.functions.text import normal_symbol, trim_white
from layerflow.functions.time import utc_date
from layerflow.operators.quality import Rule, count_violations, load_rules, rule_status, table_view
from layerflow.plans import layers
from layerflow.plans.jobs import DEFAULT_AS_OF, REFRESH_ORDER, refresh, table_path
from layerflow.sources.schemas import RULES_TABLE, SOURCE_SCHEMAS, read_source
from layerflow.sources.storage import new_run_dir, read_partitioned, write_partitioned

# Key column of each raw source (its first column).
SOURCE_KEYS = {
    "borrowers": "client_id",
    "collaterals": "collateral_id",
    "credits": "credit_id",
    "market_ticks": "market_id",
    "credit_feed": "credit_id",
}
# Short names the layer reports use for the four layered sources.
LAYER_SOURCES = {
    "clients": "borrowers",
    "collaterals": "collaterals",
    "credits": "credits",
    "market": "market_ticks",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Duplicates -----------------------------------------------------------------------------

def exact_duplicates_frame(name: str, df: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column (NULL = NULL, NaN = NaN)."""
    key = df.columns[0]
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), "copies")
    )


def exact_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([exact_duplicates_frame(n, read_source(spark, source_dir, n)) for n in SOURCE_KEYS])


def duplicate_keys_frame(name: str, df: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are not all identical, with version and row counts and load span."""
    versions = df.groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingestion_date").alias("_first"),
        F.max("ingestion_date").alias("_last"),
    )
    return (
        versions.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_n").cast("bigint").alias("total_rows"),
            F.min("_first").alias("first_load"),
            F.max("_last").alias("last_load"),
        )
        .where(F.col("versions") > 1)
        .select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
            "versions", "total_rows", "first_load", "last_load",
        )
    )


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["borrowers", "collaterals", "credits", "market_ticks"]
    return _union([duplicate_keys_frame(n, read_source(spark, source_dir, n), SOURCE_KEYS[n]) for n in names])


# Orphans --------------------------------------------------------------------------------

def orphans_frame(facts: DataFrame, borrowers: DataFrame, rows_name: str, measure: str, total_name: str) -> DataFrame:
    """Owner ids on ``facts`` that match no client, totalled before the anti join."""
    per_owner = facts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias(rows_name), F.sum(measure).alias(total_name)
    )
    known = borrowers.select(F.col("client_id").cast("bigint").alias("_cid")).distinct()
    return per_owner.join(known, per_owner["client_id"].cast("bigint") == known["_cid"], "left_anti")


def orphan_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphans_frame(
        read_source(spark, source_dir, "credits"), read_source(spark, source_dir, "borrowers"),
        "credit_rows", "amount", "total_amount",
    )


def orphan_collaterals(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphans_frame(
        read_source(spark, source_dir, "collaterals"), read_source(spark, source_dir, "borrowers"),
        "collateral_rows", "value", "total_value",
    )


# Rejects and reconciliation -------------------------------------------------------------

def reject_checks(name: str) -> list[tuple[str, Column]]:
    """``(reason, is_bad)`` pairs of a refined table, in filter order, from its step list."""
    checks: list[tuple[str, Column]] = []
    for op, args in layers.REFINED_STEPS[name]:
        if op == "filter_not_null":
            checks += [(f"null:{c}", F.col(c).isNull()) for c in args[0]]
        elif op == "filter_not_empty":
            checks += [(f"empty:{c}", ~F.coalesce(F.col(c).cast("string") != "", F.lit(False))) for c in args[0]]
        elif op == "filter_allowed_values":
            for c, values in args["column_rules"].items():
                if values:
                    allowed = F.col(c).cast("string").isin([str(v) for v in values])
                    checks.append((f"not_allowed:{c}", ~F.coalesce(allowed, F.lit(False))))
        else:
            raise ValueError(f"no reject reason for step {op}")
    return checks


def reject_reason(name: str) -> Column:
    """The first failing refined check of a parsed row, NULL when the row is kept."""
    reason = None
    for label, bad in reject_checks(name):
        reason = F.when(bad, F.lit(label)) if reason is None else reason.when(bad, F.lit(label))
    return reason.otherwise(F.lit(None).cast("string"))


def _parsed_source(spark: SparkSession, source_dir: str, short: str, as_of: _dt.datetime | None) -> tuple[str, DataFrame]:
    parsed_name = f"parsed_{short}"
    source = read_source(spark, source_dir, LAYER_SOURCES[short])
    return f"refined_{short}", layers.parsed_frame(parsed_name, source, as_of)


def rejects_frame(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Every parsed row the refined filters drop, with the first reason it fails."""
    frames = []
    for short in LAYER_SOURCES:
        refined_name, parsed = _parsed_source(spark, source_dir, short, as_of)
        key = parsed.columns[0]
        frames.append(
            parsed.withColumn("reason", reject_reason(refined_name))
            .where(F.col("reason").isNotNull())
            .select(F.lit(short).alias("table_name"), F.col(key).cast("int").alias("row_key"), "reason", "ingestion_date")
        )
    return _union(frames)


def refined_rejects(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine the dropped rows beside the refined tables, partitioned like them."""
    path = f"{warehouse or new_run_dir(spark, 'warehouse')}/refined/rejects"
    write_partitioned(rejects_frame(spark, source_dir), path, DEFAULT_AS_OF, many_days=False)
    return read_partitioned(spark, path).select("table_name", "row_key", "reason")


def reconcile_layers(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Rows of each source, of its stored parsed table and of its stored refined table.

    Each table is counted by itself, so rows lost on the way show as a difference.
    """
    frames = []
    for short, source in LAYER_SOURCES.items():
        tables = {
            "source_rows": read_source(spark, source_dir, source),
            "parsed_rows": read_partitioned(spark, table_path(warehouse, f"parsed_{short}")),
            "refined_rows": read_partitioned(spark, table_path(warehouse, f"refined_{short}")),
        }
        counts = {name: df.agg(F.count(F.lit(1))).scalar() for name, df in tables.items()}
        frames.append(
            spark.range(1).select(F.lit(short).alias("table_name"), *[c.alias(name) for name, c in counts.items()])
        )
    return _union(frames).withColumn("dropped_rows", F.col("parsed_rows") - F.col("refined_rows"))


def layer_row_reconciliation(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, as_of: _dt.datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Row counts from the sources through the stored layers; without a warehouse the layers are built first."""
    if warehouse is None:
        warehouse = new_run_dir(spark, "warehouse")
        refresh(spark, source_dir, warehouse, [t for t in REFRESH_ORDER if t.startswith(("parsed_", "refined_"))], as_of)
    return reconcile_layers(spark, source_dir, warehouse)


# Rules on raw loads ---------------------------------------------------------------------

SOURCE_RULE_TABLES = {
    "parsed_clients": "borrowers",
    "parsed_collaterals": "collaterals",
    "parsed_credits": "credits",
    "parsed_market": "market_ticks",
}

SOURCE_RULE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def source_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed-layer rules counted on the raw, uncast loads; reports and never raises."""
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE))
    out = []
    for table_name, source in SOURCE_RULE_TABLES.items():
        report = count_violations(
            read_source(spark, source_dir, source), table_name, rules.get(table_name, []), allow_empty=True
        )
        out += [
            (r["table_name"], source, r["position"], r["rule_name"], r["severity"], r["failed_rows"],
             r["total_rows"], rule_status(r["severity"], r["failed_rows"]))
            for r in report
        ]
    return spark.createDataFrame(out, SOURCE_RULE_SCHEMA)


DAILY_RULE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("total_rows", T.LongType()),
    ]
)


def daily_violations_frame(raw: DataFrame, table_name: str, source: str, rules: list[Rule]) -> DataFrame:
    """Bad rows per rule and UTC load day of one raw source: one grouped aggregate, unpivoted.

    The source is visible under the rules' table name while the counts run,
    so self-referencing conditions work.  The result has one row per load day
    and rule, bounded by days times rules.
    """
    if not rules:
        return raw.sparkSession.createDataFrame([], DAILY_RULE_SCHEMA)
    with table_view(raw, table_name) as view:
        counts = view.groupBy(utc_date(F.col("ingestion_date")).alias("day")).agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(F.expr(rule.condition)).alias(f"rule_{i}") for i, rule in enumerate(rules)],
        )
        entries = [
            F.struct(
                F.lit(rule.position).cast("int").alias("position"),
                F.lit(rule.name).alias("rule_name"),
                F.lit(rule.severity).alias("severity"),
                F.col(f"rule_{i}").alias("failed_rows"),
            )
            for i, rule in enumerate(rules)
        ]
        rows = counts.select(
            F.lit(table_name).alias("table_name"), F.lit(source).alias("source_table"), "day", "total_rows",
            F.explode(F.array(*entries)).alias("r"),
        ).select("table_name", "source_table", "day", "r.*", "total_rows")
        # Counted while the view is in place; the bounded result is then kept as plain rows.
        return raw.sparkSession.createDataFrame(rows.collect(), DAILY_RULE_SCHEMA)


def daily_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed-layer rules counted per UTC load day on the raw loads, to see when dirt arrives."""
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE))
    frames = [
        daily_violations_frame(read_source(spark, source_dir, source), table_name, source, rules.get(table_name, []))
        for table_name, source in SOURCE_RULE_TABLES.items()
    ]
    return _union(frames)


# Schema and profile ---------------------------------------------------------------------

SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("matches", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def schema_rows(name: str, found: T.StructType, expected: T.StructType, row_count: int) -> list[tuple]:
    """Declared columns in order, then extra columns; names compare case-sensitively."""
    found_types = {f.name: f.dataType.simpleString() for f in found.fields}
    rows = []
    for field in expected.fields:
        want = field.dataType.simpleString()
        got = found_types.get(field.name)
        rows.append((name, field.name, want, got, got == want, row_count))
    declared = {f.name for f in expected.fields}
    rows += [(name, f.name, None, found_types[f.name], False, row_count) for f in found.fields if f.name not in declared]
    return rows


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw source against its declared schema, read from the file footers."""
    rows: list[tuple] = []
    for name in ["borrowers", "collaterals", "credits", "market_ticks"]:
        df = read_source(spark, source_dir, name)
        rows += schema_rows(name, df.schema, SOURCE_SCHEMAS[name], df.count())
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def column_profile_frame(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks, NaNs and distinct values of every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(trim_white(c) == "").alias(f"b{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
    profile = df.agg(*aggs)
    entries = []
    for i, field in enumerate(df.schema.fields):
        blanks = F.col(f"b{i}") if isinstance(field.dataType, T.StringType) else F.lit(None).cast("bigint")
        nans = F.col(f"x{i}") if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else F.lit(None).cast("bigint")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                blanks.alias("blanks"),
                nans.alias("nans"),
                F.col(f"d{i}").alias("distinct_values"),
            )
        )
    return profile.select(F.explode(F.array(*entries)).alias("p")).select(
        F.lit(name).alias("table_name"), "p.*"
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([column_profile_frame(n, read_source(spark, source_dir, n)) for n in SOURCE_KEYS])


# Label and spelling drift ---------------------------------------------------------------

def unmapped_labels_frame(collaterals: DataFrame) -> DataFrame:
    """Raw collateral labels the recode turns into ``Unknown``, with the code they likely mean."""
    known = list(layers.COLLATERAL_TYPE_CODES)
    loose = F.create_map(*[x for label, code in layers.COLLATERAL_TYPE_CODES.items() for x in (F.lit(label.upper()), F.lit(code))])
    unmapped = collaterals.where(F.col("type").isNull() | ~F.col("type").isin(known))
    return (
        unmapped.groupBy(F.col("type").alias("label"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("client_id").alias("owners"),
            F.sum("value").alias("total_value"),
        )
        .withColumn("likely_code", F.try_element_at(loose, F.upper(trim_white(F.col("label")))))
    )


def unmapped_collateral_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmapped_labels_frame(read_source(spark, source_dir, "collaterals"))


def symbol_spellings_frame(market: DataFrame) -> DataFrame:
    """Normal symbols quoted under several raw spellings (case or surrounding space)."""
    norm = normal_symbol(F.col("symbol"))
    return (
        market.where(F.col("symbol").isNotNull())
        .withColumn("_norm", norm)
        .where(F.col("_norm") != "")
        .groupBy(F.col("_norm").alias("symbol"))
        .agg(
            F.count_distinct(F.col("symbol")).alias("spellings"),
            F.count(F.lit(1)).alias("quotes"),
            F.count_if(F.col("symbol") == F.col("_norm")).alias("clean_quotes"),
        )
        .where(F.col("spellings") > 1)
    )


def symbol_spelling_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return symbol_spellings_frame(read_source(spark, source_dir, "market_ticks"))


# Feed parsing ---------------------------------------------------------------------------

# How each text column of the outside feed is typed by the parsed layer.
FEED_COLUMN_KINDS = {"credit_id": "int", "client_id": "int", "amount": "double", "balance": "double", "status": "int"}


def feed_parse_failures_frame(feed: DataFrame) -> DataFrame:
    """Per text column of the feed: rows, NULLs, blanks and text the parsed layer cannot read.

    ``unparsable`` counts non-NULL text that parses to NULL (junk, thousands
    commas, overflow), blanks included; ``parsed`` the values that survive.
    One aggregate over the feed, reshaped to one row per column.
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, kind in FEED_COLUMN_KINDS.items():
        c = F.col(name)
        parsed = parse_int_expr(c, types[name]) if kind == "int" else parse_double_expr(c, types[name])
        aggs += [
            F.count_if(c.isNull()).alias(f"{name}_nulls"),
            F.count_if(trim_white(c) == "").alias(f"{name}_blanks"),
            F.count_if(c.isNotNull() & parsed.isNull()).alias(f"{name}_bad"),
        ]
    profile = feed.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(kind).alias("target_type"),
            F.col("_rows").alias("rows"),
            F.col(f"{name}_nulls").alias("nulls"),
            F.col(f"{name}_blanks").alias("blanks"),
            F.col(f"{name}_bad").alias("unparsable"),
            (F.col("_rows") - F.col(f"{name}_nulls") - F.col(f"{name}_bad")).alias("parsed"),
        )
        for name, kind in FEED_COLUMN_KINDS.items()
    ]
    return profile.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def feed_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_parse_failures_frame(read_source(spark, source_dir, "credit_feed"))


# Load volume ----------------------------------------------------------------------------

def load_volume_frame(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct keys and exact re-loads per UTC load day of one source."""
    key = df.columns[0]
    distinct_rows = df.withColumn("_day", utc_date(F.col("ingestion_date"))).groupBy("_day", *df.columns).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        distinct_rows.groupBy("_day")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .select(
            F.lit(name).alias("table_name"), F.col("_day").alias("day"), "rows", "distinct_keys",
            (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        )
    )


def daily_load_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return _union([load_volume_frame(n, read_source(spark, source_dir, n)) for n in SOURCE_KEYS])


# Reference SQL (DuckDB) over the raw sources, used to test these plans.
_SOURCE_COLUMNS = {
    "borrowers": "client_id, name, age, gender, address, corporate, income, loan_count, ingestion_date",
    "collaterals": "collateral_id, client_id, type, value, ingestion_date",
    "credits": "credit_id, client_id, amount, balance, status, ingestion_date",
    "market_ticks": "market_id, symbol, price, change_pct, ingestion_date",
    "credit_feed": "credit_id, client_id, amount, balance, status, ingestion_date",
}

EXACT_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({SOURCE_KEYS[t]} AS VARCHAR) AS row_key, count(*) AS copies "
    f"FROM {t} GROUP BY {cols} HAVING count(*) > 1"
    for t, cols in _SOURCE_COLUMNS.items()
)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({SOURCE_KEYS[t]} AS BIGINT) AS row_key, count(*) AS versions,
       CAST(sum(n) AS BIGINT) AS total_rows, min(f) AS first_load, max(l) AS last_load
FROM (SELECT {cols}, count(*) AS n, min(ingestion_date) AS f, max(ingestion_date) AS l FROM {t} GROUP BY {cols}) AS v
GROUP BY {SOURCE_KEYS[t]} HAVING count(*) > 1"""
    for t, cols in _SOURCE_COLUMNS.items()
    if t != "credit_feed"
)

ORPHAN_CREDITS_SQL = """
SELECT client_id, count(*) AS credit_rows, sum(amount) AS total_amount FROM credits
WHERE CAST(client_id AS BIGINT) NOT IN (SELECT client_id FROM borrowers) GROUP BY client_id
"""

ORPHAN_COLLATERALS_SQL = """
SELECT client_id, count(*) AS collateral_rows, sum(value) AS total_value FROM collaterals
WHERE CAST(client_id AS BIGINT) NOT IN (SELECT client_id FROM borrowers) GROUP BY client_id
"""

REFINED_REJECTS_SQL = f"""
SELECT table_name, row_key, reason FROM (
  SELECT 'clients' AS table_name, client_id AS row_key,
         CASE WHEN client_id IS NULL THEN 'null:client_id' WHEN name IS NULL THEN 'null:name'
              WHEN name = '' THEN 'empty:name' WHEN address IS NULL OR address = '' THEN 'empty:address'
              WHEN gender IS NULL OR gender NOT IN (0, 1) THEN 'not_allowed:gender'
              WHEN corporate IS NULL OR corporate NOT IN ('Retail', 'SME', 'Corporate', 'Other') THEN 'not_allowed:corporate'
         END AS reason
  FROM ({layers.PARSED_CLIENTS_SQL}) AS p
  UNION ALL
  SELECT 'collaterals', collateral_id,
         CASE WHEN collateral_id IS NULL THEN 'null:collateral_id' WHEN client_id IS NULL THEN 'null:client_id'
              WHEN type IS NULL OR type NOT IN ('mortgage_registration', 'lombard_loans', 'company_equipment',
                                                'cash_savings/deposits') THEN 'not_allowed:type' END
  FROM ({layers.PARSED_COLLATERALS_SQL}) AS p
  UNION ALL
  SELECT 'credits', credit_id,
         CASE WHEN credit_id IS NULL THEN 'null:credit_id' WHEN client_id IS NULL THEN 'null:client_id'
              WHEN status IS NULL OR status NOT IN (0, 1) THEN 'not_allowed:status' END
  FROM ({layers.PARSED_CREDITS_SQL}) AS p
  UNION ALL
  SELECT 'market', market_id,
         CASE WHEN market_id IS NULL THEN 'null:market_id' WHEN symbol IS NULL THEN 'null:symbol'
              WHEN symbol = '' THEN 'empty:symbol' END
  FROM ({layers.PARSED_MARKET_SQL}) AS p
) AS r WHERE reason IS NOT NULL
"""

LAYER_ROW_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{short}' AS table_name, (SELECT count(*) FROM {source}) AS source_rows,
       (SELECT count(*) FROM ({parsed}) AS p) AS parsed_rows, (SELECT count(*) FROM ({refined}) AS r) AS refined_rows,
       (SELECT count(*) FROM ({parsed}) AS p) - (SELECT count(*) FROM ({refined}) AS r) AS dropped_rows"""
    for short, source, parsed, refined in [
        ("clients", "borrowers", layers.PARSED_CLIENTS_SQL, layers.REFINED_CLIENTS_SQL),
        ("collaterals", "collaterals", layers.PARSED_COLLATERALS_SQL, layers.REFINED_COLLATERALS_SQL),
        ("credits", "credits", layers.PARSED_CREDITS_SQL, layers.REFINED_CREDITS_SQL),
        ("market", "market_ticks", layers.PARSED_MARKET_SQL, layers.REFINED_MARKET_SQL),
    ]
)

_NORMAL_SYMBOL_SQL = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"

SYMBOL_SPELLING_REPORT_SQL = f"""
SELECT norm AS symbol, count(DISTINCT symbol) AS spellings, count(*) AS quotes,
       count(*) FILTER (WHERE symbol = norm) AS clean_quotes
FROM (SELECT symbol, {_NORMAL_SYMBOL_SQL} AS norm FROM market_ticks WHERE symbol IS NOT NULL) AS m
WHERE norm <> '' GROUP BY norm HAVING count(DISTINCT symbol) > 1
"""

DAILY_LOAD_VOLUME_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, day, CAST(sum(n) AS BIGINT) AS rows, count(DISTINCT {SOURCE_KEYS[t]}) AS distinct_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM (SELECT CAST(timezone('UTC', ingestion_date) AS DATE) AS day, {cols}, count(*) AS n FROM {t} GROUP BY ALL) AS d
GROUP BY day"""
    for t, cols in _SOURCE_COLUMNS.items()
)

UNMAPPED_COLLATERAL_LABELS_SQL = """
SELECT type AS label, count(*) AS rows, count(DISTINCT client_id) AS owners, sum(value) AS total_value,
       CASE upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g'))
            WHEN 'MORTGAGE REGISTRATION' THEN 'mortgage_registration' WHEN 'LOMBARD LOANS' THEN 'lombard_loans'
            WHEN 'COMPANY EQUIPMENT' THEN 'company_equipment'
            WHEN 'CASH SAVINGS/DEPOSITS' THEN 'cash_savings/deposits' END AS likely_code
FROM collaterals
WHERE type IS NULL
   OR type NOT IN ('Mortgage Registration', 'Lombard Loans', 'Company Equipment', 'Cash Savings/Deposits')
GROUP BY type
"""

FEED_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, '{kind}' AS target_type, count(*) AS rows,
       count(*) FILTER (WHERE {name} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_replace({name}, '^\\s+|\\s+$', '', 'g') = '') AS blanks,
       count(*) FILTER (WHERE {name} IS NOT NULL AND ({parse}) IS NULL) AS unparsable,
       count(*) - count(*) FILTER (WHERE {name} IS NULL)
         - count(*) FILTER (WHERE {name} IS NOT NULL AND ({parse}) IS NULL) AS parsed
FROM credit_feed"""
    for name, kind, parse in [
        (n, k, layers.sql_text_int(n) if k == "int" else f"TRY_CAST(trim({n}) AS DOUBLE)")
        for n, k in FEED_COLUMN_KINDS.items()
    ]
)


def _profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for field in schema.fields:
        c = field.name
        text = isinstance(field.dataType, T.StringType)
        double = isinstance(field.dataType, T.DoubleType)
        blanks = f"count(*) FILTER (WHERE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')" if text else "CAST(NULL AS BIGINT)"
        nans = f"count(*) FILTER (WHERE isnan({c}))" if double else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {blanks} AS blanks, {nans} AS nans, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, SOURCE_SCHEMAS[t]) for t in SOURCE_KEYS)


# Spark type names of the DuckDB types the raw sources use.
_DUCKDB_TYPE_NAMES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def _schema_check_sql() -> str:
    names = ["borrowers", "collaterals", "credits", "market_ticks"]
    declared = ", ".join(
        f"('{t}', '{f.name}', '{f.dataType.simpleString()}', {i})"
        for t in names
        for i, f in enumerate(SOURCE_SCHEMAS[t].fields)
    )
    found_type = "CASE c.data_type " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _DUCKDB_TYPE_NAMES.items()) + " ELSE lower(c.data_type) END"
    counts = " UNION ALL ".join(f"SELECT '{t}' AS t, count(*) AS n FROM {t}" for t in names)
    tables = ", ".join(f"'{t}'" for t in names)
    return f"""
WITH declared(table_name, column_name, expected_type, pos) AS (VALUES {declared}),
found AS (SELECT c.table_name, c.column_name, {found_type} AS found_type
          FROM information_schema.columns AS c WHERE c.table_name IN ({tables})),
counts AS ({counts})
SELECT COALESCE(d.table_name, f.table_name) AS table_name, COALESCE(d.column_name, f.column_name) AS column_name,
       d.expected_type, f.found_type, COALESCE(d.expected_type = f.found_type, false) AS matches, counts.n AS row_count
FROM declared AS d FULL JOIN found AS f ON d.table_name = f.table_name AND d.column_name = f.column_name
JOIN counts ON counts.t = COALESCE(d.table_name, f.table_name)
"""


SOURCE_SCHEMA_CHECK_SQL = _schema_check_sql()

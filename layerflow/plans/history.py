"""Current state from load history: latest client records, latest loan state,
upserts, balance changes between cuts and the book at the end of every day.

Sources are append-only histories: a client or loan appears again with a later
``ingestion_date`` when it changes, and some rows are exact re-loads.  Late
rows count by their stamped time, never by their place in a file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.numeric import parse_double_expr, parse_int_expr
from layerflow.functions.time import utc_date
from layerflow.operators.columns import timestamp_literal
from layerflow.operators.latest import latest_per_key
from layerflow.sources.schemas import read_source
from layerflow.sources.storage import new_run_dir, read_table
from layerflow.sources.versions import commit_version, current_version

# Tie-breaks when two versions share the latest load time.
CLIENT_ORDER = ["ingestion_date", "income", "loan_count", "address"]
CREDIT_ORDER = ["ingestion_date", "balance", "status"]

UPSERT_CUTOFF = _dt.datetime(2026, 10, 20, tzinfo=_dt.timezone.utc)
DELTA_CUT = _dt.datetime(2026, 10, 16, tzinfo=_dt.timezone.utc)
SNAPSHOT_FIRST_DAY = _dt.date(2026, 10, 1)
SNAPSHOT_LAST_DAY = _dt.date(2026, 10, 30)


def latest_clients(borrowers: DataFrame) -> DataFrame:
    """One current record per client: the most recently loaded version."""
    return latest_per_key(borrowers, "client_id", CLIENT_ORDER)


def latest_credits(credits: DataFrame) -> DataFrame:
    """The latest restatement of every loan."""
    return latest_per_key(credits, "credit_id", CREDIT_ORDER)


def latest_client_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_clients(read_source(spark, source_dir, "borrowers"))


def latest_credit_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_credits(read_source(spark, source_dir, "credits"))


# Upsert ---------------------------------------------------------------------------------

def merge_clients(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a load into the current client table.

    The batch's latest row per client replaces the existing row unless that is
    newer; new clients are inserted; clients absent from the batch keep their
    row.  Applying the same batch twice gives the same table.
    """
    incoming = latest_clients(batch).withColumn("_batch", F.lit(1))
    current = existing.withColumn("_batch", F.lit(0))
    merged = current.unionByName(incoming)
    order = ["ingestion_date", "_batch"] + CLIENT_ORDER[1:]
    return latest_per_key(merged, "client_id", order).drop("_batch")


def upsert_table(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the versioned client table at ``path``; return the new version.

    Each merge writes a new folder of its own and only then appends a row to
    the table's version log, so the previous version stays current and
    readable until the new one is complete, and a stopped merge changes
    nothing that readers see. A merge that another one has overtaken raises
    ``VersionConflictError`` rather than undoing its work.
    """
    version, folder = current_version(spark, path)
    if folder is None:
        raise ValueError(f"no committed version of the client table at {path}")
    merged = merge_clients(read_table(spark, folder), batch)
    return commit_version(spark, path, merged, version + 1)


def upsert_clients(spark: SparkSession, source_dir: str, cutoff: _dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Current clients loaded before ``cutoff``, then the later load merged in."""
    borrowers = read_source(spark, source_dir, "borrowers")
    cut = timestamp_literal(cutoff)
    path = new_run_dir(spark, "clients")
    commit_version(spark, path, latest_clients(borrowers.where(F.col("ingestion_date") < cut)), 0)
    return upsert_table(spark, path, borrowers.where(F.col("ingestion_date") >= cut))


# Balance change between a cut and now ---------------------------------------------------

def portfolio_delta_frame(credits: DataFrame, cut: _dt.datetime = DELTA_CUT) -> DataFrame:
    """Per borrower: balance before the cut, balance now, the change and new loans."""
    version = F.struct(*CREDIT_ORDER, "client_id", "amount")
    loans = credits.groupBy("credit_id").agg(
        F.max(version).alias("now"),
        F.max(F.when(F.col("ingestion_date") < timestamp_literal(cut), version)).alias("then"),
    )
    # A loan counts for its borrower of each time, who may have changed.
    then = F.struct(F.col("then.client_id").alias("client_id"), F.col("then.balance").alias("before"), F.lit(None).cast("double").alias("after"), F.lit(0).alias("new"))
    now = F.struct(F.col("now.client_id").alias("client_id"), F.lit(None).cast("double").alias("before"), F.col("now.balance").alias("after"), (F.col("then").isNull() | F.col("credit_id").isNull()).cast("int").alias("new"))
    sides = F.when(F.col("then").isNull(), F.array(now)).otherwise(F.array(then, now))
    joined = (
        loans.select(F.inline(sides))
        .groupBy("client_id")
        .agg(F.sum("before").alias("balance_before"), F.sum("after").alias("balance_after"), F.sum("new").alias("new_loans"))
    )
    b0 = F.coalesce(F.col("balance_before"), F.lit(0.0))
    b1 = F.coalesce(F.col("balance_after"), F.lit(0.0))
    return joined.select(
        "client_id",
        b0.alias("balance_before"),
        b1.alias("balance_after"),
        (b1 - b0).alias("change"),
        F.coalesce(F.col("new_loans"), F.lit(0)).cast("bigint").alias("new_loans"),
    )


def portfolio_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio_delta_frame(read_source(spark, source_dir, "credits"))


# The book at the end of every day ---------------------------------------------------------

def daily_exposure_frame(
    spark: SparkSession,
    credits: DataFrame,
    first_day: _dt.date = SNAPSHOT_FIRST_DAY,
    last_day: _dt.date = SNAPSHOT_LAST_DAY,
) -> DataFrame:
    """Loans, borrowers and outstanding balance of the book as it stood at the end of each day.

    Rather than rebuilding the book once per day, each loan version is live from
    the day it was loaded until the day a later version replaces it.  Versions
    become +1/-1 events on those days; per-day sums of the events, accumulated
    over the (short) calendar, give the book.  Borrowers work the same way one
    level up: a client enters the book on the day its live-loan count turns
    positive and leaves when it drops to zero.  Work is proportional to the
    rows, not rows times days.
    """
    day = utc_date(F.col("ingestion_date"))
    # The version of each loan that stands at the end of each day it was loaded on.
    daily = latest_per_key(
        credits.withColumn("_day", day).select("credit_id", "_day", *CREDIT_ORDER, "client_id"),
        ["credit_id", "_day"],
        CREDIT_ORDER,
    )
    by_loan = Window.partitionBy("credit_id").orderBy("_day")
    live = daily.withColumn("_until", F.lead("_day").over(by_loan))
    start = F.struct(F.col("_day").alias("d"), F.lit(1).alias("n"), F.col("balance").alias("b"))
    end = F.struct(F.col("_until").alias("d"), F.lit(-1).alias("n"), (-F.col("balance")).alias("b"))
    events = (
        live.select("client_id", F.explode(F.array(start, end)).alias("e"))
        .select("client_id", "e.*")
        .where(F.col("d").isNotNull())
    )
    # Per client and day: change in live loans; then the days a client enters or leaves.
    per_client_day = events.groupBy("client_id", "d").agg(F.sum("n").alias("n"))
    by_client = Window.partitionBy("client_id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    counts = per_client_day.withColumn("live", F.sum("n").over(by_client)).withColumn(
        "was", F.col("live") - F.col("n")
    )
    borrower_events = counts.select(
        "d",
        (F.when((F.col("was") <= 0) & (F.col("live") > 0), 1).when((F.col("was") > 0) & (F.col("live") <= 0), -1)
         .otherwise(0)).alias("nb"),
    )
    loan_deltas = events.groupBy("d").agg(F.sum("n").alias("dn"), F.sum("b").alias("db"))
    borrower_deltas = borrower_events.groupBy("d").agg(F.sum("nb").alias("dnb"))
    n_days = (last_day - first_day).days + 1
    calendar = spark.range(n_days).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day")
    )
    # Events before the first calendar day still count; fold them into it.
    first = F.lit(first_day)
    deltas = (
        loan_deltas.join(borrower_deltas, "d", "full")
        .select(F.greatest(F.col("d"), first).alias("day"), "dn", "db", "dnb")
        .groupBy("day")
        .agg(F.sum("dn").alias("dn"), F.sum("db").alias("db"), F.sum("dnb").alias("dnb"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(deltas, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("dn", F.lit(0))).over(running).cast("bigint").alias("loans"),
            F.sum(F.coalesce("dnb", F.lit(0))).over(running).cast("bigint").alias("borrowers"),
            F.sum(F.coalesce("db", F.lit(0.0))).over(running).alias("total_balance"),
        )
    )


def daily_exposure_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_exposure_frame(spark, read_source(spark, source_dir, "credits"))


# Core book plus the outside lender's feed -----------------------------------------------

def parse_feed_keys(feed: DataFrame) -> DataFrame:
    """Type the text feed as the parsed layer does, keeping the original load time."""
    types = {f.name: f.dataType for f in feed.schema.fields}
    return feed.select(
        parse_int_expr(F.col("credit_id"), types["credit_id"]).alias("credit_id"),
        parse_int_expr(F.col("client_id"), types["client_id"]).alias("client_id"),
        F.round(parse_double_expr(F.col("amount"), types["amount"]), 2).alias("amount"),
        F.round(parse_double_expr(F.col("balance"), types["balance"]), 2).alias("balance"),
        parse_int_expr(F.col("status"), types["status"]).alias("status"),
        "ingestion_date",
    )


def combined_loan_book_frame(credits: DataFrame, feed: DataFrame) -> DataFrame:
    """One current exposure per borrower across the core book and the outside feed."""
    core = latest_credits(credits).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("core_loans"), F.sum("balance").alias("core_balance")
    )
    parsed = parse_feed_keys(feed).where(F.col("credit_id").isNotNull() & F.col("client_id").isNotNull())
    outside = latest_per_key(parsed, "credit_id", ["ingestion_date", "balance"]).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("feed_loans"), F.sum("balance").alias("feed_balance")
    )
    joined = core.join(outside, "client_id", "full")
    core_balance = F.coalesce(F.col("core_balance"), F.lit(0.0))
    feed_balance = F.coalesce(F.col("feed_balance"), F.lit(0.0))
    return joined.select(
        F.col("client_id").cast("int").alias("client_id"),
        F.coalesce(F.col("core_loans"), F.lit(0)).cast("bigint").alias("core_loans"),
        F.coalesce(F.col("feed_loans"), F.lit(0)).cast("bigint").alias("feed_loans"),
        core_balance.alias("core_balance"),
        feed_balance.alias("feed_balance"),
        (core_balance + feed_balance).alias("total_balance"),
    )


def combined_loan_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return combined_loan_book_frame(
        read_source(spark, source_dir, "credits"), read_source(spark, source_dir, "credit_feed")
    )


# Reference SQL (DuckDB) over the raw sources, used to test these plans.
def _latest_sql(source: str, key: str, order: list[str]) -> str:
    ordering = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {ordering}) AS _rn FROM {source}) AS s WHERE _rn = 1"


# Full tie-break order: the declared order, then the remaining columns in table order.
_CLIENT_TIES = CLIENT_ORDER + ["name", "age", "gender", "corporate"]
_CREDIT_TIES = CREDIT_ORDER + ["client_id", "amount"]

LATEST_CLIENT_RECORDS_SQL = f"""
SELECT client_id, name, age, gender, address, corporate, income, loan_count, ingestion_date
FROM ({_latest_sql('borrowers', 'client_id', _CLIENT_TIES)}) AS l
"""

UPSERT_CLIENTS_SQL = LATEST_CLIENT_RECORDS_SQL

LATEST_CREDIT_STATE_SQL = f"""
SELECT credit_id, client_id, amount, balance, status, ingestion_date
FROM ({_latest_sql('credits', 'credit_id', _CREDIT_TIES)}) AS l
"""

PORTFOLIO_DELTA_SQL = f"""
WITH b AS ({_latest_sql("(SELECT * FROM credits WHERE ingestion_date < TIMESTAMPTZ '2026-10-16 00:00:00+00')", 'credit_id', _CREDIT_TIES)}),
a AS ({_latest_sql('credits', 'credit_id', _CREDIT_TIES)}),
bs AS (SELECT client_id, sum(balance) AS s FROM b GROUP BY client_id),
xs AS (SELECT a.client_id, sum(a.balance) AS s, count(*) FILTER (WHERE b.credit_id IS NULL) AS n
       FROM a LEFT JOIN b ON a.credit_id = b.credit_id GROUP BY a.client_id)
SELECT COALESCE(xs.client_id, bs.client_id) AS client_id, COALESCE(bs.s, 0.0) AS balance_before,
       COALESCE(xs.s, 0.0) AS balance_after, COALESCE(xs.s, 0.0) - COALESCE(bs.s, 0.0) AS change,
       CAST(COALESCE(xs.n, 0) AS BIGINT) AS new_loans
FROM xs FULL JOIN bs ON xs.client_id = bs.client_id
"""

DAILY_EXPOSURE_SNAPSHOT_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-01', DATE '2026-10-31', INTERVAL 1 DAY) AS t(d)),
r AS (SELECT *, CAST(timezone('UTC', ingestion_date) AS DATE) AS load_day FROM credits),
book AS (
  SELECT days.day, r.client_id, r.balance,
         row_number() OVER (PARTITION BY days.day, r.credit_id ORDER BY r.ingestion_date DESC NULLS LAST,
           r.balance DESC NULLS LAST, r.status DESC NULLS LAST, r.client_id DESC NULLS LAST,
           r.amount DESC NULLS LAST) AS rn
  FROM days JOIN r ON r.load_day <= days.day)
SELECT day, count(*) AS loans, count(DISTINCT client_id) AS borrowers, sum(balance) AS total_balance
FROM book WHERE rn = 1 GROUP BY day
"""


def _feed_sql() -> str:
    from layerflow.plans.layers import sql_round2, sql_text_int

    return f"""
SELECT {sql_text_int('credit_id')} AS credit_id, {sql_text_int('client_id')} AS client_id,
       {sql_round2('TRY_CAST(trim(amount) AS DOUBLE)')} AS amount,
       {sql_round2('TRY_CAST(trim(balance) AS DOUBLE)')} AS balance,
       {sql_text_int('status')} AS status, ingestion_date
FROM credit_feed
"""


COMBINED_LOAN_BOOK_SQL = f"""
WITH core AS (
  SELECT client_id, count(*) AS n, sum(balance) AS s
  FROM ({_latest_sql('credits', 'credit_id', _CREDIT_TIES)}) AS c GROUP BY client_id),
feed AS (
  SELECT client_id, count(*) AS n, sum(balance) AS s
  FROM ({_latest_sql(f"(SELECT * FROM ({_feed_sql()}) AS p WHERE credit_id IS NOT NULL AND client_id IS NOT NULL)", 'credit_id', ['ingestion_date', 'balance', 'client_id', 'amount', 'status'])}) AS f
  GROUP BY client_id)
SELECT CAST(COALESCE(core.client_id, feed.client_id) AS INTEGER) AS client_id,
       CAST(COALESCE(core.n, 0) AS BIGINT) AS core_loans, CAST(COALESCE(feed.n, 0) AS BIGINT) AS feed_loans,
       COALESCE(core.s, 0.0) AS core_balance, COALESCE(feed.s, 0.0) AS feed_balance,
       COALESCE(core.s, 0.0) + COALESCE(feed.s, 0.0) AS total_balance
FROM core FULL JOIN feed ON core.client_id = feed.client_id
"""

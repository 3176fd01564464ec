"""Queries whose result SQL cannot state exactly, checked by brute force or by their laws."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from layerflow.plans import audits, exposure, history, market, transforms
from layerflow.sources import synthetic
from layerflow.sources.schemas import SOURCE_SCHEMAS
from layerflow.sources.storage import read_table


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


def rank_ok(values, value, q, slack):
    ordered = sorted(values)
    exact = q * len(ordered)
    lo = sum(1 for v in ordered if v < value)
    hi = sum(1 for v in ordered if v <= value)
    return value in ordered and lo - slack <= exact <= hi + slack


def test_amount_quantiles_within_rank_bound(spark, source):
    refined = exposure.refined_source(spark, source, "refined_credits")
    amounts = {}
    for r in refined.select("status", "amount").where("amount IS NOT NULL").collect():
        amounts.setdefault(r.status, []).append(r.amount)
    for row in exposure.approx_amount_quantiles(spark, source).collect():
        values = amounts[row.status]
        assert row.n == len(values)
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert rank_ok(values, v, q, 0.01 * len(values) + 1)


def test_median_price_within_rank_bound(spark, source):
    quotes = market.clean_quotes(spark.read.parquet(f"{source}/market_ticks.parquet")).where("price IS NOT NULL")
    prices = {}
    for r in quotes.select("symbol", "price").collect():
        prices.setdefault(r.symbol, []).append(r.price)
    rows = market.approx_median_price(spark, source).collect()
    assert {r.symbol for r in rows} == set(prices)
    for r in rows:
        assert r.quotes == len(prices[r.symbol])
        assert rank_ok(prices[r.symbol], r.median_price, 0.5, max(1, 0.01 * r.quotes) + 1)


def test_daily_borrowers_within_five_percent(spark, source):
    frame = pd.read_parquet(f"{source}/credits.parquet", columns=["client_id", "ingestion_date"])
    frame["day"] = frame["ingestion_date"].dt.tz_convert("UTC").dt.date
    exact = {day: (len(g), g["client_id"].nunique()) for day, g in frame.groupby("day")}
    overall = frame["client_id"].nunique()
    rows = market.approx_daily_borrowers(spark, source).collect()
    assert {r.day for r in rows} == set(exact)
    for r in rows:
        count, n = exact[r.day]
        assert r.rows == count
        assert abs(r.distinct_borrowers - n) <= 0.05 * n
        assert abs(r.all_days_estimate - overall) <= 0.05 * overall


def test_source_rule_report_equals_per_rule_counts(spark, source):
    rules = spark.read.parquet(f"{source}/quality_rules.parquet")
    report = audits.source_rule_report(spark, source).collect()
    assert len(report) == rules.where(F.col("table_name").startswith("parsed_") & (F.col("table_name") != "parsed_credit_feed")).count()
    for r in report:
        raw = spark.read.parquet(f"{source}/{r.source_table}.parquet")
        raw.createOrReplaceTempView(r.table_name)
        cond = rules.where((F.col("table_name") == r.table_name) & (F.col("position") == r.position)).first().condition
        assert r.failed_rows == spark.sql(f"SELECT count(*) FROM {r.table_name} WHERE {cond}").first()[0]
        assert r.total_rows == raw.count()
        spark.catalog.dropTempView(r.table_name)


def test_column_profile_matches_arrow(spark, source):
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    got = {(r.table_name, r.column_name): r for r in audits.column_profile(spark, source).collect()}
    for name in audits.SOURCE_KEYS:
        table = pq.read_table(f"{source}/{name}.parquet")
        for field in table.schema:
            r = got[(name, field.name)]
            column = table.column(field.name)
            valid = column.drop_null()
            assert (r.rows, r.nulls) == (table.num_rows, column.null_count)
            if pa.types.is_string(field.type):
                blanks = sum(1 for v in valid.to_pylist() if v.strip() == "")
                assert r.blanks == blanks and r.nans is None
            else:
                assert r.blanks is None
            if pa.types.is_floating(field.type):
                assert r.nans == pc.sum(pc.is_nan(valid)).as_py() or (r.nans == 0 and len(valid) == 0)
                values = valid.to_pylist()
                assert r.distinct_values == len({"nan" if v != v else v for v in values})
            else:
                assert r.nans is None
                assert r.distinct_values == len(set(valid.to_pylist()))


def test_schema_check(spark, source):
    rows = audits.source_schema_check(spark, source).collect()
    assert all(r.matches for r in rows)
    assert len(rows) == sum(len(s.fields) for n, s in SOURCE_SCHEMAS.items() if n != "credit_feed")
    drift = audits.schema_rows("t", SOURCE_SCHEMAS["credits"], SOURCE_SCHEMAS["market_ticks"], 3)
    kinds = {r[1]: (r[2], r[3], r[4]) for r in drift}
    assert kinds["symbol"] == ("string", None, False)
    assert kinds["amount"] == (None, "double", False)
    assert kinds["ingestion_date"] == ("timestamp", "timestamp", True)


def test_synthetic_tables_do_not_depend_on_layout(spark):
    as_of = dt.datetime(2026, 10, 31, tzinfo=dt.timezone.utc)
    for make in [synthetic.generate_clients, synthetic.generate_collaterals, synthetic.generate_credits,
                 synthetic.generate_market]:
        one = make(spark, 300, seed=3, as_of=as_of, partitions=1).collect()
        many = make(spark, 300, seed=3, as_of=as_of, partitions=7).collect()
        assert one == many
        assert make(spark, 300, seed=4, as_of=as_of).collect() != one
    clients = synthetic.generate_clients(spark, 500, seed=3)
    stats = clients.agg(F.min("age"), F.max("age"), F.min("income"), F.max("income"), F.count_distinct("address")).first()
    assert stats[0] >= 20 and stats[1] <= 69 and stats[2] >= 20000 and stats[3] <= 120000 and stats[4] == 8
    assert clients.where(F.col("client_id") % 8 == 3).select("address").distinct().count() == 1
    assert clients.schema == SOURCE_SCHEMAS["borrowers"] or [f.dataType for f in clients.schema] == [
        f.dataType for f in SOURCE_SCHEMAS["borrowers"]
    ]


def test_upsert_law_and_idempotence(spark, source, scratch):
    borrowers = spark.read.parquet(f"{source}/borrowers.parquet")
    merged = history.upsert_clients(spark, source)
    expected = history.latest_clients(borrowers)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, expected.collect()))
    cut = F.col("ingestion_date") >= F.timestamp_micros(F.lit(int(history.UPSERT_CUTOFF.timestamp()) * 1_000_000))
    again = history.merge_clients(merged, borrowers.where(cut))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))


def test_daily_load_replaces_only_its_day(spark, source, scratch):
    credits = spark.read.parquet(f"{source}/credits.parquet")
    rules = []
    day14 = transforms.load_credit_day(spark, credits, scratch, dt.date(2026, 10, 14), rules).count()
    transforms.load_credit_day(spark, credits, scratch, dt.date(2026, 10, 15), rules)
    again = transforms.load_credit_day(spark, credits, scratch, dt.date(2026, 10, 15), rules).count()
    table = read_table(spark, scratch)
    assert table.where("day = 14").count() == day14
    assert table.where("day = 15").count() == again


def test_round_trip_rerun_keeps_same_rows(spark, source):
    first, again = (transforms.partitioned_round_trip(spark, source) for _ in range(2))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    assert first.count() == spark.read.parquet(f"{source}/market_ticks.parquet").count()
    assert first.where("year = 2026 AND month = 10").count() == first.count()


def test_versioned_upsert_keeps_old_versions_readable(spark, source, scratch):
    borrowers = spark.read.parquet(f"{source}/borrowers.parquet")
    cut = F.col("ingestion_date") >= F.timestamp_micros(F.lit(int(history.UPSERT_CUTOFF.timestamp()) * 1_000_000))
    first = history.commit_version(spark, scratch, history.latest_clients(borrowers.where(~cut)), 0)
    merged = history.upsert_table(spark, scratch, borrowers.where(cut))
    again = history.upsert_table(spark, scratch, borrowers.where(cut))
    version, folder = history.current_version(spark, scratch)
    assert version == 2 and folder.startswith(scratch)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))
    assert first.count() == history.latest_clients(borrowers.where(~cut)).count()


def test_daily_rule_violations_add_up(spark, source):
    daily = audits.daily_rule_violations(spark, source)
    whole = {(r.table_name, r.position): (r.failed_rows, r.total_rows) for r in audits.source_rule_report(spark, source).collect()}
    sums = daily.groupBy("table_name", "position").agg(F.sum("failed_rows").alias("f")).collect()
    assert {(r.table_name, r.position): r.f for r in sums} == {k: v[0] for k, v in whole.items()}
    days = daily.select("table_name", "day", "total_rows").distinct().groupBy("table_name").agg(F.sum("total_rows").alias("n"))
    assert {r.table_name: r.n for r in days.collect()} == {k[0]: v[1] for k, v in whole.items()}
    raw = spark.read.parquet(f"{source}/credits.parquet")
    one = daily.where("table_name = 'parsed_credits' AND position = 5").orderBy("day").first()
    start = dt.datetime.combine(one.day, dt.time(), dt.timezone.utc)
    micros = int(start.timestamp()) * 1_000_000
    window = (F.unix_micros("ingestion_date") >= micros) & (F.unix_micros("ingestion_date") < micros + 86_400_000_000)
    assert one.failed_rows == raw.where(window & ~F.col("status").isin(0, 1)).count()


def test_failed_merge_leaves_the_old_version_current(spark, source, scratch):
    borrowers = spark.read.parquet(f"{source}/borrowers.parquet")
    history.commit_version(spark, scratch, history.latest_clients(borrowers), 0)
    broken = borrowers.withColumn("name", F.raise_error(F.lit("load interrupted")).cast("string"))
    with pytest.raises(Exception, match="load interrupted"):
        history.upsert_table(spark, scratch, broken)
    version, folder = history.current_version(spark, scratch)
    assert version == 0
    assert read_table(spark, folder).count() == history.latest_clients(borrowers).count()

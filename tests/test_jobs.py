import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from layerflow.operators.quality import QualityGateError, Rule
from layerflow.plans import jobs
from layerflow.sources import storage

A = dt.datetime(2026, 10, 5, 12, tzinfo=dt.timezone.utc)
B = dt.datetime(2026, 10, 6, 12, tzinfo=dt.timezone.utc)


def test_full_refresh_writes_thirteen_tables(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    report = jobs.refresh(spark, source, scratch)
    tables = {r["table_name"] for r in report}
    assert tables == set(jobs.REFRESH_ORDER)
    pre = {(r["table_name"], r["position"]): r["failed_rows"] for r in report if r["stage"] == "Pre-Write"}
    post = {(r["table_name"], r["position"]): r["failed_rows"] for r in report if r["stage"] == "Post-Write"}
    assert pre == post
    for name in jobs.REFRESH_ORDER:
        path = jobs.table_path(scratch, name)
        assert os.path.isdir(f"{path}/year=2026/month=10/day=31"), name
    stored = storage.read_partitioned(spark, jobs.table_path(scratch, "credit_portfolio"))
    assert stored.columns[-4:] == ["ingestion_date", "year", "month", "day"]
    # A rerun gives the same tables and report.
    again = jobs.refresh(spark, source, scratch)
    assert again == report


def test_failed_gate_keeps_previous_output_and_skips_dependants(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    jobs.refresh(spark, source, scratch, ["parsed_clients"])
    before = storage.read_partitioned(spark, jobs.table_path(scratch, "parsed_clients")).count()
    rules = {
        "parsed_clients": [Rule(1, "always", "true", "fail")],
        "parsed_credits": [Rule(1, "status", "status NOT IN (0, 1)", "warn")],
    }
    with pytest.raises(QualityGateError, match="always") as err:
        jobs.refresh(spark, source, scratch, ["parsed_clients", "parsed_credits", "refined_clients"], rules=rules)
    names = {r["table_name"] for r in err.value.report}
    assert "parsed_credits" in names and "refined_clients" not in names
    assert storage.read_partitioned(spark, jobs.table_path(scratch, "parsed_clients")).count() == before


def test_missing_input_table_is_an_error(spark, data_root, scratch):
    with pytest.raises(ValueError, match="missing"):
        jobs.run_table(
            spark, "credit_portfolio", source_dir=f"{data_root}/sf0.001", warehouse=scratch, rules={}, as_of=A
        )


def test_overwrite_replaces_old_dates(spark, scratch):
    df = spark.range(3).withColumnRenamed("id", "k")
    storage.write_partitioned(df, scratch, A)
    storage.write_partitioned(df, scratch, B)
    days = {r.day for r in storage.read_partitioned(spark, scratch).select("day").distinct().collect()}
    assert days == {6}


def test_partition_columns_added_only_when_absent(spark):
    df = spark.sql("SELECT timestamp_micros(1791244800000000) AS ingestion_date")  # 2026-10-06T00:00:00Z
    out = storage.add_date_partitions(df, A).first()
    assert (out.year, out.month, out.day) == (2026, 10, 6)
    stamped = storage.add_date_partitions(spark.range(1), A).first()
    assert (stamped.month, stamped.day) == (10, 5)


def test_validate_stored_table(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    with pytest.raises(ValueError):
        jobs.validate_stored_table(spark, source, "credit_portfolio", f"{scratch}/nothing")
    jobs.refresh(spark, source, scratch, jobs._ancestors(["market_insights"]))
    report = jobs.validate_stored_table(spark, source, "market_insights", jobs.table_path(scratch, "market_insights"))
    assert [r.position for r in report.collect()] == [1, 2, 3]
    assert {r.stage for r in report.collect()} == {"Post-Write"}


def test_apply_steps_forms(spark):
    df = spark.createDataFrame([(" 1 ", "x")], "a string, b string")
    steps = [
        ("parse_int", "a"),
        ("drop_columns", None),
        (lambda d, c: d.withColumn(c, F.lit(2)), ["c"]),
        lambda d: d.withColumn("d", F.lit(3)),
        ("stamp_ingestion", []),
    ]
    out = jobs.apply_steps(df, steps, as_of=A).first()
    assert (out.a, out.b, out.c, out.d) == (1, "x", 2, 3)
    assert jobs.apply_steps(df, None) is df


def test_refined_filters_reach_the_parquet_scan(spark, data_root, scratch):
    from layerflow.plans import layers

    jobs.refresh(spark, f"{data_root}/sf0.001", scratch, ["parsed_credits"])
    parsed = storage.read_partitioned(spark, jobs.table_path(scratch, "parsed_credits"))
    refined = layers.refined_frame("refined_credits", parsed).select("credit_id", "amount")
    plan = refined._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "IsNotNull(credit_id)" in scan and "IsNotNull(client_id)" in scan and "In(status" in scan
    assert "balance" not in scan.split("ReadSchema:")[1]


def test_concurrent_refresh_equals_sequential(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    tables = jobs._ancestors(["credit_portfolio", "market_insights"])
    one_at_a_time = jobs.refresh(spark, source, str(tmp_path / "a"), tables, parallelism=1)
    concurrent = jobs.refresh(spark, source, str(tmp_path / "b"), tables, parallelism=8)
    assert one_at_a_time == concurrent
    a = storage.read_partitioned(spark, jobs.table_path(str(tmp_path / "a"), "credit_portfolio"))
    b = storage.read_partitioned(spark, jobs.table_path(str(tmp_path / "b"), "credit_portfolio"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_checks_see_partition_columns_and_their_own_table(spark, data_root, scratch):
    from layerflow.operators.quality import count_violations

    jobs.refresh(spark, f"{data_root}/sf0.001", scratch, jobs._ancestors(["market_insights"]))
    stored = storage.read_partitioned(spark, jobs.table_path(scratch, "market_insights"))
    rules = [
        Rule(1, "wrong day", "day <> 31 OR month <> 10 OR year <> 2026", "fail"),
        Rule(2, "repeated symbol", "symbol IN (SELECT symbol FROM market_insights GROUP BY symbol HAVING count(*) > 1)", "fail"),
        Rule(3, "any", "year = 2026", "warn"),
    ]
    report = count_violations(stored, "market_insights", rules, "Post-Write")
    assert [r["failed_rows"] for r in report] == [0, 0, stored.count()]

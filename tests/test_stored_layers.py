"""Stored tables: file counts, reconciliation against storage, caller views, stand-in sources."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from layerflow.operators.columns import map_values
from layerflow.operators.quality import Rule, count_violations
from layerflow.plans import audits, jobs
from layerflow.sources import synthetic
from layerflow.sources.storage import read_partitioned, write_partitioned


def test_load_days_are_written_in_few_files(spark, scratch):
    first = dt.datetime(2026, 10, 1, 12)
    days = F.timestamp_add("DAY", (F.col("id") % 30).cast("int"), F.lit(first))
    rows = spark.range(0, 3000, 1, 20).withColumn("ingestion_date", days)
    write_partitioned(rows, f"{scratch}/days")
    assert len(glob.glob(f"{scratch}/days/**/*.parquet", recursive=True)) <= 60
    assert read_partitioned(spark, f"{scratch}/days").count() == 3000


def test_reconciliation_shows_lost_rows(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    layers = [t for t in jobs.REFRESH_ORDER if t.startswith(("parsed_", "refined_"))]
    jobs.refresh(spark, source, scratch, layers)
    whole = {r.table_name: r for r in audits.reconcile_layers(spark, source, scratch).collect()}
    rejects = {r.table_name: r["count"] for r in audits.rejects_frame(spark, source).groupBy("table_name").count().collect()}
    for name, row in whole.items():
        assert row.source_rows == row.parsed_rows
        assert row.dropped_rows == rejects.get(name, 0)
    path = jobs.table_path(scratch, "parsed_credits")
    stored = read_partitioned(spark, path)
    fewer = spark.createDataFrame(stored.where("credit_id % 10 <> 0").collect(), stored.schema)
    write_partitioned(fewer, path)
    damaged = {r.table_name: r for r in audits.reconcile_layers(spark, source, scratch).collect()}
    assert damaged["credits"].parsed_rows == fewer.count() < damaged["credits"].source_rows
    assert damaged["clients"] == whole["clients"]


@pytest.mark.parametrize(("mapping", "expected"), [({1.5: "p"}, [None, None]), ({"a": "p"}, [None, None]), ({"a": "p", 1: "q"}, ["q", None]), ({2.0: "p"}, [None, "p"])])
def test_keys_a_column_cannot_hold_match_nothing(spark, mapping, expected):
    frame = spark.createDataFrame([(1,), (2,)], "x int")
    assert [r.x for r in map_values(frame, "x", mapping).collect()] == expected


def test_a_check_gives_back_the_callers_view(spark):
    spark.range(7).createOrReplaceTempView("checked_table")
    report = count_violations(spark.range(3), "checked_table", [Rule(1, "none", "id > (SELECT max(id) FROM checked_table)", "warn")])
    assert report[0]["total_rows"] == 3
    assert spark.table("checked_table").count() == 7
    spark.catalog.dropTempView("checked_table")


@pytest.mark.parametrize(
    ("make", "source", "rows"),
    [
        (synthetic.synthetic_clients, "borrowers", 200),
        (synthetic.synthetic_collaterals, "collaterals", 500),
        (synthetic.synthetic_credits, "credits", 1000),
        (synthetic.synthetic_market, "market_ticks", 200),
    ],
)
def test_stand_ins_have_the_schema_of_their_source(spark, data_root, make, source, rows):
    made = make(spark, f"{data_root}/sf0.001")
    assert made.dtypes == spark.read.parquet(f"{data_root}/sf0.001/{source}.parquet").dtypes
    assert made.count() == rows == made.select(made.columns[0]).distinct().count()
    assert make(spark, f"{data_root}/sf0.001", rows=12).count() == 12

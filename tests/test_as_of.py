"""Loans with the client record of their time."""

import datetime as dt

from pyspark.sql import functions as F

from compare import mismatches, spark_rows
from layerflow.plans.as_of import client_at_loan_time, loans_with_records
from layerflow.sources.schemas import SOURCE_SCHEMAS, read_source


def _day(n):
    return dt.datetime(2026, 10, n, tzinfo=dt.timezone.utc)


def test_only_earlier_records_count(spark):
    record = ("Ann", 30, 1, "Elm 1", "SME")
    clients = [(1, *record, 100.0, 2, _day(5)), (1, *record, 100.0, 2, _day(6)), (1, *record, 0.0, 3, _day(9)), (2, *record, None, None, _day(9))]
    loans = [(7, 1, 50.0, 1.0, 0, _day(d)) for d in (4, 5, 8, 8, 9, 20)] + [(8, 2, 5.0, 1.0, 0, _day(10)), (9, 3, 5.0, 1.0, 0, _day(10))]
    borrowers = spark.createDataFrame(clients, SOURCE_SCHEMAS["borrowers"])
    credits = spark.createDataFrame(loans, SOURCE_SCHEMAS["credits"])
    for task_rows in (1, 100):
        found = loans_with_records(credits, borrowers, task_rows).withColumn("from", F.dayofmonth(F.to_utc_timestamp("record_from", F.current_timezone())))
        rows = {(r.credit_id, r.ingestion_date.astimezone(dt.timezone.utc).day): (r["from"], r.loan_count, r.amount_to_income) for r in found.collect()}
        assert found.count() == 7
        assert rows == {
            (7, 4): (None, None, None), (7, 5): (5, 2, 0.5), (7, 8): (5, 2, 0.5), (7, 9): (9, 3, None), (7, 20): (9, 3, None),
            (8, 10): (9, None, None), (9, 10): (None, None, None),
        }


def test_splitting_large_borrowers_changes_nothing(spark, data_root):
    source = f"{data_root}/sf0.001"
    split = loans_with_records(read_source(spark, source, "credits"), read_source(spark, source, "borrowers"), task_rows=5)
    assert mismatches(spark_rows(split), spark_rows(client_at_loan_time(spark, source))) == []

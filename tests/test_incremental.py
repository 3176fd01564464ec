"""The portfolio kept current by loads equals one built from scratch after each of them."""

import datetime as dt

import pytest

from compare import mismatches, spark_rows
from layerflow.plans import incremental
from layerflow.sources.schemas import SOURCE_SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_load_equals_a_rebuild(spark, data_root, scratch, folder):
    sources = incremental.numbered_sources(spark, f"{data_root}/{folder}")
    for load in (1, 2, 3, 4):
        table = incremental.apply_load(spark, scratch, sources, load)
        rebuilt = incremental.portfolio({t: df.where(f"load <= {load}") for t, df in sources.items()})
        assert mismatches(spark_rows(table), spark_rows(rebuilt)) == []


def _sources(spark, credits):
    day = lambda load: dt.datetime(2026, 10, load, tzinfo=dt.timezone.utc)
    frames = {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in incremental.TABLES}
    frames["credits"] = spark.createDataFrame([(i, c, a, a, 0, day(load)) for i, c, a, load in credits], SOURCE_SCHEMAS["credits"])
    return {t: df.withColumn("load", incremental.load_number([day(2), day(3)])) for t, df in frames.items()}


def test_a_client_may_lose_a_loan(spark, scratch, monkeypatch):
    sources = _sources(spark, [(1, 10, 5.0, 1), (2, 10, 7.0, 1), (3, 30, 9.0, 1), (1, 20, 6.0, 2), (2, 20, 7.0, 3)])
    totals = []
    for load in (1, 2, 3):
        if load == 2:  # a stop before the load is complete leaves the table as it was
            monkeypatch.setattr(incremental, "commit_version", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                incremental.apply_load(spark, scratch, sources, load)
            monkeypatch.undo()
        table = incremental.apply_load(spark, scratch, sources, load)
        totals.append({r.client_id: (r.total_loan_amount, r.last_load) for r in table.collect()})
    assert totals == [
        {10: (12.0, 1), 30: (9.0, 1)},
        {10: (7.0, 1), 20: (6.0, 2), 30: (9.0, 1)},
        {10: (None, 1), 20: (13.0, 3), 30: (9.0, 1)},
    ]
    again = incremental.apply_load(spark, scratch, sources, 3)
    assert {r.client_id: (r.total_loan_amount, r.last_load) for r in again.collect()} == totals[-1]
    with pytest.raises(ValueError, match="can't follow"):
        incremental.apply_load(spark, scratch, sources, 5)


def test_only_touched_clients_are_computed_anew(spark):
    sources = _sources(spark, [(1, 10, 5.0, 1), (3, 30, 9.0, 1), (1, 20, 6.0, 2)])
    known = {t: df.where("load <= 2") for t, df in sources.items()}
    assert sorted(r.client_id for r in incremental.touched_clients(known, 2).collect()) == [10, 20]


def test_lists_of_clients_and_loans_are_not_sent_through_the_driver(spark, data_root):
    sources = incremental.numbered_sources(spark, f"{data_root}/sf0.001")
    touched = incremental.touched_clients(sources, 2)
    rows = incremental.rows_of_clients(sources, touched)
    for df in (touched, *rows.values(), incremental.portfolio(rows)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()

"""Servicing reports, client history and declared tables on small hand-made rows."""

import datetime as dt

import pytest

from layerflow.operators.quality import QualityGateError
from layerflow.plans import jobs
from layerflow.sources import storage

Q1, Q2, Q3 = dt.date(2026, 12, 31), dt.date(2027, 3, 31), dt.date(2027, 6, 30)
LOADED, LATER = dt.datetime(2027, 7, 5), dt.datetime(2027, 7, 9)
STATEMENTS = [
    (1, Q1, 100.0, 0.0, 40, LOADED),
    (1, Q2, 100.0, 50.0, 95, LOADED),
    (1, Q2, 100.0, 50.0, 95, LOADED),  # loaded again
    (2, Q1, 10.0, 10.0, 0, LOADED),
    (2, Q2, 10.0, None, 5, LOADED),
    (2, Q3, 10.0, 0.0, 20, LOADED),
    (2, Q3, 10.0, 10.0, 0, LATER),  # corrected
    (3, Q1, 7.0, 0.0, 3, LOADED),
    (3, Q2, 7.0, 7.0, 0, LOADED),
    (3, Q3, 7.0, 0.0, 31, LOADED),
    (9, Q3, 5.0, 5.0, None, LOADED),  # an unknown loan
]
CREDITS = [(1, 11, 500.0, 300.0, 1, LOADED), (1, 11, 500.0, 250.0, 1, LATER), (2, 11, 50.0, 40.0, 1, LOADED), (3, 12, 70.0, None, 0, LOADED)]
BORROWER = "client_id long, name string, age int, gender int, address string, corporate string, income double, loan_count int, ingestion_date timestamp"


@pytest.fixture()
def tables(spark):
    return (
        spark.createDataFrame(STATEMENTS, "credit_id long, cut_date date, amount_due double, amount_paid double, days_past_due int, ingestion_date timestamp"),
        spark.createDataFrame(CREDITS, "credit_id long, client_id int, amount double, balance double, status int, ingestion_date timestamp"),
        spark.createDataFrame([(11, "Made Up", 40, 0, "x", "SME", 1.0, 0, LOADED)], BORROWER),
    )


def test_declared_tables(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    report = jobs.run_declared_tables(spark, jobs.STATEMENT_TABLES[::-1], source, scratch)
    assert {(r["table_name"], r["stage"], r["position"]) for r in report} == {
        (table, stage, position)
        for table, rules in (("parsed_statements", 1), ("refined_statements", 2), ("statement_summary", 1))
        for stage in ("Pre-Write", "Post-Write")
        for position in range(1, rules + 1)
    }
    unknown = {"name": "t", "layer": "parsed", "inputs": ["loan_statements"], "steps": [("no_such_step", [])]}
    with pytest.raises(ValueError, match="no_such_step"):
        jobs.run_declared_tables(spark, [unknown], source, scratch)
    with pytest.raises(ValueError, match="cannot read"):
        jobs.run_declared_tables(spark, [{**unknown, "steps": [], "inputs": ["missing"]}], source, scratch)
    strict = {**unknown, "steps": [], "rules": [{"name": "none", "condition": "true", "severity": "fail"}]}
    with pytest.raises(QualityGateError):
        jobs.run_declared_tables(spark, [strict], source, scratch)
    with pytest.raises(ValueError, match="missing|cannot read"):
        jobs.read_table(spark, f"{scratch}/parsed/t")


def test_totals_per_loan_are_summed_in_parts_that_follow_the_rows(tables, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_PART", 2)
    totals = jobs.STATEMENT_TABLES[2]["transform"](tables[0])
    assert totals.rdd.getNumPartitions() == len(STATEMENTS) // 2
    assert {tuple(r) for r in totals.collect()} == {(1, 300.0, 100.0), (2, 40.0, 20.0), (3, 21.0, 7.0), (9, 5.0, 5.0)}


def test_parts_grow_in_number_then_in_size():
    assert [storage.parts_for(n) for n in (0, 250_000, 10**8, 8 * 10**8, 4 * 10**9)] == [1, 2, 200, 200, 1000]


@pytest.mark.parametrize(("loads", "day"), [([LOADED, LOADED], LOADED.date()), ([LOADED, LATER], None), ([LOADED, None], None)])
def test_tables_of_one_day_are_written_without_sorting(spark, scratch, monkeypatch, loads, day):
    known = []
    real = jobs.write_partitioned
    monkeypatch.setattr(jobs, "write_partitioned", lambda *args, **named: known.append(named["day"]) or real(*args, **named))
    spark.createDataFrame(list(enumerate(loads)), "id long, ingestion_date timestamp").write.parquet(f"{scratch}/loads.parquet")
    jobs.run_declared_tables(spark, [{"name": "kept", "layer": "refined", "inputs": ["loads"]}], scratch, scratch)
    assert known == [day]
    stored = {r.id: (r.year, r.month, r.day) for r in jobs.read_table(spark, f"{scratch}/refined/kept").collect()}
    assert stored == {i: (x.year, x.month, x.day) if x else (None,) * 3 for i, x in enumerate(loads)}

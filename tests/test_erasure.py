"""Erasing clients from stored tables: whole days, stopped runs and repeated runs."""

import datetime as dt

import pytest

from compare import duck_rows, duckdb_views, mismatches, spark_rows
from layerflow.plans import erasure
from layerflow.plans.jobs import table_path
from layerflow.sources import storage
from layerflow.sources.storage import read_partitioned, write_partitioned

UTC = dt.timezone.utc
# Two days; the second belongs to client 2 alone.
ROWS = [
    (1, "a", dt.datetime(2026, 10, 1, tzinfo=UTC)),
    (2, "b", dt.datetime(2026, 10, 1, tzinfo=UTC)),
    (2, "b", dt.datetime(2026, 10, 1, tzinfo=UTC)),
    (None, "c", dt.datetime(2026, 10, 1, tzinfo=UTC)),
    (2, "d", dt.datetime(2026, 10, 2, tzinfo=UTC)),
]
NAMES = ["parsed_clients", "parsed_credits"]


@pytest.fixture()
def tables(spark, scratch):
    frame = spark.createDataFrame(ROWS, "client_id int, name string, ingestion_date timestamp")
    for name in NAMES:
        write_partitioned(frame, table_path(scratch, name))
    return scratch


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "client_id long")


def _stored(spark, warehouse, name):
    return sorted((r.client_id or 0, r.name, r.day) for r in read_partitioned(spark, table_path(warehouse, name)).collect())


def test_erases_all_versions_and_keeps_the_rest(spark, tables):
    report = erasure.erase_clients(spark, tables, _ids(spark, 2, 2, 99, None), NAMES).collect()
    assert [tuple(r) for r in report] == [(n, 5, 3, 2) for n in NAMES]
    assert _stored(spark, tables, NAMES[0]) == [(0, "c", 1), (1, "a", 1)]
    again = erasure.erase_clients(spark, tables, _ids(spark, 2), NAMES).collect()
    assert [tuple(r) for r in again] == [(n, 2, 0, 2) for n in NAMES]


def test_a_table_may_lose_all_rows(spark, scratch):
    frame = spark.createDataFrame(ROWS[4:], "client_id int, name string, ingestion_date timestamp")
    write_partitioned(frame, table_path(scratch, NAMES[0]))
    for before in (1, 0):
        report = erasure.erase_clients(spark, scratch, _ids(spark, 2), NAMES[:1]).first()
        assert tuple(report) == (NAMES[0], before, before, 0)


def test_finishes_after_a_stop_between_tables(spark, tables, monkeypatch):
    real = erasure.erase_from_table

    def stops_at_second(spark, path, ids):
        if path.endswith(NAMES[1]):
            raise KeyboardInterrupt
        return real(spark, path, ids)

    monkeypatch.setattr(erasure, "erase_from_table", stops_at_second)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_clients(spark, tables, _ids(spark, 2), NAMES)
    assert (len(_stored(spark, tables, NAMES[0])), len(_stored(spark, tables, NAMES[1]))) == (2, 5)
    monkeypatch.undo()
    assert [r.rows_erased for r in erasure.erase_clients(spark, tables, _ids(spark, 2), NAMES).collect()] == [0, 3]


@pytest.mark.parametrize("day_is_gone", [False, True])
def test_finishes_after_a_stop_within_a_table(spark, tables, monkeypatch, day_is_gone):
    path = table_path(tables, NAMES[0])

    def stops(rows, where):
        if day_is_gone:  # the moment between taking a day out and putting its new files in
            rest = spark.createDataFrame(ROWS[4:], "client_id int, name string, ingestion_date timestamp")
            kept = read_partitioned(spark, f"{path}/{erasure.KEPT_ROWS}").collect()
            write_partitioned(rest, path)
            write_partitioned(spark.createDataFrame(kept), f"{path}/{erasure.KEPT_ROWS}")
        raise KeyboardInterrupt

    monkeypatch.setattr(erasure, "replace_partitions", stops)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_from_table(spark, path, _ids(spark, 2))
    monkeypatch.undo()
    assert len(_stored(spark, tables, NAMES[0])) == (1 if day_is_gone else 5)
    erasure.erase_from_table(spark, path, _ids(spark, 2))
    assert _stored(spark, tables, NAMES[0]) == [(0, "c", 1), (1, "a", 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder):
    found = erasure.erased_every_fiftieth_client(spark, f"{data_root}/{folder}")
    columns, expected = duck_rows(duckdb_views(f"{data_root}/{folder}"), erasure.ERASED_CLIENTS_SQL)
    assert found.columns == columns
    assert mismatches(spark_rows(found), expected) == []


def test_a_table_of_one_day_is_not_shuffled(spark, scratch, monkeypatch):
    frame = spark.createDataFrame(ROWS[:4], "client_id int, name string, ingestion_date timestamp")
    write_partitioned(frame, table_path(scratch, NAMES[0]))
    gathered = []
    monkeypatch.setattr(storage, "gathered_by", lambda df, *columns: gathered.append(columns) or df)
    report = erasure.erase_clients(spark, scratch, _ids(spark, 2), NAMES[:1]).first()
    assert tuple(report) == (NAMES[0], 4, 2, 2) and gathered == []

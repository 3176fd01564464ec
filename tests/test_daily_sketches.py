"""Borrowers per period from daily summaries against exact counts."""

import glob
import os

from compare import duckdb_views
from layerflow.plans.daily_sketches import borrowers_between, borrowers_in_period, store_daily_summaries
from layerflow.sources.schemas import read_source
from layerflow.sources.storage import read_table

EXACT = """
WITH r AS (SELECT CAST(timezone('UTC', ingestion_date) AS DATE) AS day, client_id FROM credits), d AS (SELECT DISTINCT day FROM r)
SELECT a.day, b.day, count(*), count(DISTINCT client_id)
FROM d AS a JOIN d AS b ON a.day <= b.day JOIN r ON r.day BETWEEN a.day AND b.day GROUP BY a.day, b.day
"""


def test_every_period_is_close_to_exact(spark, data_root):
    source = f"{data_root}/sf0.01"
    found = {(r.from_day, r.to_day): r for r in borrowers_in_period(spark, source).collect()}
    exact = duckdb_views(source).sql(EXACT).fetchall()
    assert len(found) == len(exact) > 400
    for start, end, rows, borrowers in exact:
        row = found[start, end]
        assert row.rows == rows
        assert abs(row.borrowers - borrowers) <= 0.02 * borrowers


def test_a_further_day_changes_no_other(spark, data_root, scratch):
    credits = read_source(spark, f"{data_root}/sf0.001", "credits")
    cut = "ingestion_date < TIMESTAMP '2026-10-12 00:00:00Z'"
    store_daily_summaries(credits.where(cut), scratch)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/day=*/*.parquet")}
    store_daily_summaries(credits.where(f"NOT ({cut}) AND ingestion_date < TIMESTAMP '2026-10-13 00:00:00Z'"), scratch)
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/day=*/*.parquet")}
    assert files.items() < after.items() and len(after) == len(files) + 1 == 12
    assert borrowers_between(read_table(spark, scratch)).count() == 78

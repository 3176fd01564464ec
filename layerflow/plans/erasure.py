"""Erase clients who asked to be forgotten from the stored layer tables.

Only the days that hold rows of an erased client are rewritten. The rows to keep are first
written whole into a hidden folder inside the table, which readers skip, and then replace the
days at once. If a run stops while a day is being replaced, the next run finds the day missing
and takes it from that folder; otherwise the table is still whole or already done. Rebuilding
a table clears the folder with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from layerflow.plans import layers, marts
from layerflow.plans.jobs import DEFAULT_AS_OF, REFRESH_ORDER, refresh, table_path
from layerflow.sources import storage
from layerflow.sources.schemas import read_source
from layerflow.sources.storage import PARTITION_COLUMNS, new_run_dir, read_partitioned, read_table, write_partitioned

# Every table of a full refresh that names clients.
CLIENT_TABLES = [n for n in REFRESH_ORDER if n not in ("parsed_market", "refined_market", "market_insights")]
KEPT_ROWS = "_kept"
REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


def replace_partitions(rows: DataFrame, path: str) -> None:
    """Replace the days of ``rows``, which were stored by day and so needn't be gathered again."""
    storage.replace_partitions(rows, path, many_days=False)


def _on_days(days: Sequence[Row]) -> Column:
    """Rows of the given days, as a condition that prunes partitions."""
    same = [reduce(Column.__and__, [F.col(c) == day[c] for c in PARTITION_COLUMNS]) for day in days]
    return reduce(Column.__or__, same, F.lit(False))


def _days(spark: SparkSession, path: str) -> set[Row]:
    try:
        return set(read_partitioned(spark, path).select(*PARTITION_COLUMNS).distinct().collect())
    except ValueError:
        return set()  # nothing is stored there


def _finish_stopped_run(spark: SparkSession, path: str) -> None:
    """Put back the days that a stopped run had taken out, without their erased clients."""
    kept = f"{path}/{KEPT_ROWS}"
    if waiting := _days(spark, kept):
        if missing := waiting - _days(spark, path):
            replace_partitions(read_partitioned(spark, kept).where(_on_days(list(missing))), path)
        _forget_kept_rows(spark, path)


def _forget_kept_rows(spark: SparkSession, path: str) -> None:
    write_partitioned(read_partitioned(spark, path).limit(0), f"{path}/{KEPT_ROWS}", many_days=False)


def erase_from_table(spark: SparkSession, path: str, client_ids: DataFrame) -> tuple[int, int, int]:
    """Erase the clients of ``client_ids(client_id)`` from one stored table.

    Returns the rows before, the rows erased and the rows read back afterwards. Rows without a
    ``client_id`` stay, unknown clients change nothing, and a day that loses all its rows stays
    as an empty one, so that the table can still be read.
    """
    _finish_stopped_run(spark, path)
    table = read_partitioned(spark, path)
    erased = client_ids.select(F.col("client_id").cast("bigint").alias("_erased")).where("_erased IS NOT NULL").distinct()
    marked = table.join(erased, F.col("client_id").cast("bigint") == F.col("_erased"), "left")
    days = marked.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.count("_erased").alias("gone")).collect()
    before, gone = sum(d.n for d in days), sum(d.gone for d in days)
    if touched := [d for d in days if d.gone]:
        rows = marked.where(_on_days(touched) & F.col("_erased").isNull()).drop("_erased")
        write_partitioned(rows, f"{path}/{KEPT_ROWS}", many_days=len(touched) > 1)
        if [d for d in touched if d.n > d.gone]:
            replace_partitions(read_partitioned(spark, f"{path}/{KEPT_ROWS}"), path)
        for day in (d for d in touched if d.n == d.gone):
            folder = "/".join(f"{c}={day[c]}" for c in PARTITION_COLUMNS)
            no_rows = spark.createDataFrame([], table.drop(*PARTITION_COLUMNS).schema)
            no_rows.write.mode("overwrite").parquet(f"{path}/{folder}")
        _forget_kept_rows(spark, path)
    return before, gone, read_partitioned(spark, path).count()


def erase_clients(
    spark: SparkSession, warehouse: str, client_ids: DataFrame, names: Sequence[str] = tuple(CLIENT_TABLES), parallelism: int = 4
) -> DataFrame:
    """Erase clients from the stored layer tables ``names`` and report the rows of each.

    All versions and repeats of a client go; summaries are not recomputed. A table that fails
    doesn't keep the others from being erased; its error is raised at the end. Run the same call
    again after a stop: finished tables then report nothing to erase.
    """
    # Stored, the ids are known to be few, so that the tables needn't be shuffled to find their rows.
    listed = new_run_dir(spark, "erased-clients")
    client_ids.select("client_id").distinct().write.parquet(listed)
    leaving = read_table(spark, listed)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        jobs = [pool.submit(erase_from_table, spark, table_path(warehouse, name), leaving) for name in names]
    return spark.createDataFrame([(name, *job.result()) for name, job in zip(names, jobs)], REPORT)


def erased_every_fiftieth_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layer tables, then erase the clients whose id is a multiple of 50."""
    warehouse = new_run_dir(spark, "warehouse")
    refresh(spark, source_dir, warehouse, CLIENT_TABLES, DEFAULT_AS_OF)
    leaving = read_source(spark, source_dir, "borrowers").select("client_id").where("client_id % 50 = 0").distinct()
    return erase_clients(spark, warehouse, leaving)


# Reference SQL (DuckDB) over the raw sources.
_TABLES_SQL = {
    "parsed_clients": layers.PARSED_CLIENTS_SQL,
    "parsed_collaterals": layers.PARSED_COLLATERALS_SQL,
    "parsed_credits": layers.PARSED_CREDITS_SQL,
    "refined_clients": layers.REFINED_CLIENTS_SQL,
    "refined_collaterals": layers.REFINED_COLLATERALS_SQL,
    "refined_credits": layers.REFINED_CREDITS_SQL,
    "client_summary": marts.CLIENT_SUMMARY_SQL,
    "collaterals_summary": marts.COLLATERALS_SUMMARY_SQL,
    "credits_summary": marts.CREDITS_SUMMARY_SQL,
    "credit_portfolio": marts.CREDIT_PORTFOLIO_SQL,
}
ERASED_CLIENTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE leaving) AS rows_erased,
       count(*) FILTER (WHERE NOT leaving) AS rows_after
FROM (SELECT COALESCE(client_id IN (SELECT client_id FROM borrowers WHERE client_id % 50 = 0), FALSE) AS leaving
      FROM ({sql}) AS t) AS m"""
    for name, sql in _TABLES_SQL.items()
)

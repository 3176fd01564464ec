"""Refined tables bucketed by client, so that per-client reports need no shuffle.

The rows of a client lie in the same bucket of every table. Aggregates and joins by client then
run bucket by bucket where the data is. It pays where many reports run on one refresh: the
tables are shuffled once, when they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.plans import marts
from layerflow.plans.jobs import DEFAULT_AS_OF, refresh, table_path
from layerflow.sources.storage import new_run_dir, read_partitioned

TABLES = ("refined_credits", "refined_clients", "refined_collaterals")
BUCKET_COLUMN = "client_id"


def store_by_client(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``path``, bucketed and sorted by ``client_id``; return it.

    Tables to be joined need the same number of buckets; take the largest table's size over
    what a task should read.
    """
    rows = df.withColumn(BUCKET_COLUMN, F.col(BUCKET_COLUMN).cast("int")).repartition(buckets, BUCKET_COLUMN)
    rows.write.bucketBy(buckets, BUCKET_COLUMN).sortBy(BUCKET_COLUMN).option("path", path).mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def bucketed_layers(spark: SparkSession, warehouse: str, prefix: str, path: str, buckets: int) -> dict[str, DataFrame]:
    """Bucket the stored refined tables of a warehouse as catalog tables named ``prefix`` and their own names."""
    return {t: store_by_client(read_partitioned(spark, table_path(warehouse, t)), f"{prefix}{t}", f"{path}/{t}", buckets) for t in TABLES}


def co_located_portfolio(spark: SparkSession, source_dir: str, buckets: int = 8) -> DataFrame:
    """The credit portfolio, computed from bucketed tables without moving a row."""
    run = new_run_dir(spark, "by-client")
    refresh(spark, source_dir, f"{run}/warehouse", [t.replace("refined", "parsed") for t in TABLES] + list(TABLES), DEFAULT_AS_OF)
    prefix = run.rsplit("/", 1)[-1].replace("-", "_") + "_"
    return marts.credit_portfolio(*bucketed_layers(spark, f"{run}/warehouse", prefix, f"{run}/tables", buckets).values())


# Reference SQL (DuckDB) over the raw sources.
CO_LOCATED_PORTFOLIO_SQL = f"SELECT {', '.join(marts.CREDIT_PORTFOLIO_COLUMNS)} FROM ({marts.CREDIT_PORTFOLIO_SQL}) AS p"

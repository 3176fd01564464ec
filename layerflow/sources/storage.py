"""Parquet scans and sinks, and the shared work folder that jobs write to.

Tables are Parquet directories.  Layer tables are partitioned by the UTC
``year``, ``month`` and ``day`` of ``ingestion_date`` and are replaced whole on
every write (static overwrite), so a partition never keeps history.  Writes and
read-backs go through the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage that survives the loss of any executor.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.time import utc_date
from layerflow.operators.columns import timestamp_literal

PARTITION_COLUMNS = ("year", "month", "day")

# Rows that a task gets from dealt_by. Up to MOST_PARTS more rows make more parts; only rows that
# would overfill these make further ones, as Spark then holds rows in memory to sort them by part.
ROWS_PER_PART = 100_000
MOST_PARTS = 200
FULL_PART = 4_000_000


def read_table(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a Parquet table with the schema stored in its files.

    A missing path setting, or a path that does not exist, raises ``ValueError``.
    """
    if not path:
        raise ValueError("no input path given")
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise ValueError(f"cannot read {path}: {exc}") from exc


def read_named(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read side inputs by alias: ``{alias: path} -> {alias: DataFrame}``."""
    return {alias: read_table(spark, path) for alias, path in paths.items()}


def add_date_partitions(df: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_date`` only if absent, then set int ``year``, ``month``, ``day`` from it.

    The parts are UTC calendar parts and replace any columns of those names.
    """
    if "ingestion_date" not in df.columns:
        df = df.withColumn("ingestion_date", timestamp_literal(as_of))
    day = utc_date(F.col("ingestion_date"))
    return df.withColumns(
        {
            "year": F.year(day).cast("int"),
            "month": F.month(day).cast("int"),
            "day": F.dayofmonth(day).cast("int"),
        }
    )


def gathered_by(df: DataFrame, *columns: str) -> DataFrame:
    """Bring the rows of each partition together before a partitioned write.

    Late rows put many days into every task; without this each task would write a file per
    day. Adaptive execution still splits a large day into several tasks.
    """
    return df.hint("rebalance", *columns)


def parts_for(rows: int) -> int:
    """The number of parts that suits so many rows of one or several tables."""
    return max(1, min(rows // ROWS_PER_PART, MOST_PARTS), -(-rows // FULL_PART))


def dealt_by(column: str, *tables: DataFrame) -> list[DataFrame]:
    """The tables with equal values of ``column`` together, in parts that keep their size as tables grow.

    A scan gives each task a share of the files, and files hold many rows in little space. Deal
    rows out before grouping by a column of many values, each on few rows; grouping by it and
    joining these tables on it then shuffle nothing. The rows are counted at once.
    """
    parts = parts_for(sum(table.count() for table in tables))
    return [table.repartition(parts, column) for table in tables]


def only_day(df: DataFrame) -> _dt.date | None:
    """The UTC day of ``ingestion_date`` if all rows share one."""
    day = utc_date(F.col("ingestion_date"))
    first, last, unknown = df.agg(F.min(day), F.max(day), F.count_if(day.isNull())).first()
    return first if first == last and not unknown else None


def write_partitioned(
    df: DataFrame, path: str, as_of: _dt.datetime | None = None, many_days: bool = True, day: _dt.date | None = None
) -> DataFrame:
    """Replace the whole table at ``path``, partitioned by date; return the widened frame.

    ``many_days`` gathers the rows of each day first; leave it out where all rows carry one
    date, which needs no shuffle. Name that ``day`` if it is known: tasks then needn't sort
    their rows by date, for which they would hold them all in memory.
    """
    widened = add_date_partitions(df, as_of)
    if day:
        widened = widened.withColumns({part: F.lit(getattr(day, part)) for part in PARTITION_COLUMNS})
    (
        (gathered_by(widened, *PARTITION_COLUMNS) if many_days else widened).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return widened


def replace_partitions(
    df: DataFrame, path: str, as_of: _dt.datetime | None = None, many_days: bool = True
) -> DataFrame:
    """Replace only the date partitions present in ``df``; other days stay untouched.

    ``many_days`` gathers the rows of each day first; leave it out where each task already holds
    rows of few days, as when they are read from a table partitioned by date.
    """
    widened = add_date_partitions(df, as_of)
    (
        (gathered_by(widened, *PARTITION_COLUMNS) if many_days else widened)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    return widened


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a written layer table back; partition columns come from the directory names."""
    return read_table(spark, path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Unpartitioned overwrite, used for source tables."""
    df.write.mode("overwrite").parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/layerflow/{label}-{uuid.uuid4().hex[:12]}"

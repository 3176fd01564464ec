"""Tables kept as versions: each is a folder of its own, and a small log names the current one.

Readers see the previous version until the new one is complete, and a stopped write
changes nothing they see. Older versions stay readable; remove them when no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.storage import read_table


class VersionConflictError(RuntimeError):
    """Another writer committed the same version of a table first."""


def current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The latest committed version number and folder of a versioned table (``-1, None`` when none)."""
    try:
        log = read_table(spark, f"{path}/versions")
    except ValueError:
        return -1, None
    latest = log.orderBy(F.desc("version"), "folder").select("version", "folder").first()
    return (-1, None) if latest is None else (int(latest.version), latest.folder)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table."""
    version, folder = current_version(spark, path)
    if folder is None:
        raise ValueError(f"no committed version of a table at {path}")
    return read_table(spark, folder)


def new_version_folder(path: str, version: int) -> str:
    """A fresh folder to write version ``version`` into."""
    return f"{path}/v{version}-{uuid.uuid4().hex[:12]}"


def record_version(spark: SparkSession, path: str, version: int, folder: str) -> None:
    """Make a written folder the current version.

    Raises :class:`VersionConflictError` if another writer has committed this or a later
    version since; of two that commit in the same moment, at least one is told.
    """
    latest, _ = current_version(spark, path)
    if latest >= version:
        raise VersionConflictError(f"version {version} of {path} was committed by another writer; start again from version {latest}")
    spark.createDataFrame([(version, folder)], "version int, folder string").write.mode("append").parquet(f"{path}/versions")
    if read_table(spark, f"{path}/versions").where(F.col("version") == version).count() > 1:
        raise VersionConflictError(f"two writers committed version {version} of {path} at once; check it and start again")


def commit_version(spark: SparkSession, path: str, df: DataFrame, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` of the table at ``path`` and make it the current one."""
    folder = new_version_folder(path, version)
    df.write.mode("errorifexists").parquet(folder)
    record_version(spark, path, version, folder)
    return read_table(spark, folder)

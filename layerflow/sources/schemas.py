"""The raw source tables: where they live and the schema each load must have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from layerflow.sources.storage import read_table

# Declared schema of each raw source, as the lender's batch loads deliver it.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "borrowers": T.StructType(
        [
            T.StructField("client_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("gender", T.IntegerType()),
            T.StructField("address", T.StringType()),
            T.StructField("corporate", T.StringType()),
            T.StructField("income", T.DoubleType()),
            T.StructField("loan_count", T.IntegerType()),
            T.StructField("ingestion_date", T.TimestampType()),
        ]
    ),
    "collaterals": T.StructType(
        [
            T.StructField("collateral_id", T.LongType()),
            T.StructField("client_id", T.IntegerType()),
            T.StructField("type", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("ingestion_date", T.TimestampType()),
        ]
    ),
    "credits": T.StructType(
        [
            T.StructField("credit_id", T.LongType()),
            T.StructField("client_id", T.IntegerType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("balance", T.DoubleType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("ingestion_date", T.TimestampType()),
        ]
    ),
    "market_ticks": T.StructType(
        [
            T.StructField("market_id", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("change_pct", T.DoubleType()),
            T.StructField("ingestion_date", T.TimestampType()),
        ]
    ),
    "credit_feed": T.StructType(
        [
            T.StructField("credit_id", T.StringType()),
            T.StructField("client_id", T.StringType()),
            T.StructField("amount", T.StringType()),
            T.StructField("balance", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("ingestion_date", T.TimestampType()),
        ]
    ),
}

RULES_TABLE = "quality_rules"


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw source (or the rules table) from a folder of ``<name>.parquet`` files."""
    return read_table(spark, source_path(source_dir, name))

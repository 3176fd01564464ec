"""Operator-level jobs over the raw sources: rename, mask, drop, cast, filter,
partitioned round trips and incremental daily loads.

Each one applies a single operator of :mod:`layerflow.operators` to a whole
source table with the parameters a data team would use day to day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import columns, filters
from layerflow.operators.columns import timestamp_literal
from layerflow.operators.quality import count_violations, enforce, load_rules
from layerflow.plans.jobs import apply_steps
from layerflow.sources.schemas import RULES_TABLE, read_source
from layerflow.sources.storage import new_run_dir, read_partitioned, replace_partitions, write_partitioned

CREDIT_RENAMES = {"amount": "principal", "principal": "loan_amount", "balance": "outstanding"}
CREDIT_CASTS = {"client_id": "bigint", "amount": "decimal(18,2)", "status": "string", "ingestion_date": "date"}
DAILY_LOAD_DAY = _dt.date(2026, 10, 15)


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return columns.rename_columns(read_source(spark, source_dir, "credits"), CREDIT_RENAMES)


def mask_partial(spark: SparkSession, source_dir: str) -> DataFrame:
    return columns.mask_partial(read_source(spark, source_dir, "borrowers"), ["name", "address"], 1, "*")


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return columns.drop_columns(read_source(spark, source_dir, "borrowers"), ["name", "address", "no_such_column"])


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return columns.cast_columns(read_source(spark, source_dir, "credits"), CREDIT_CASTS)


def filter_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.filter_positive(read_source(spark, source_dir, "credits"), ["amount", "balance"])


def filter_within_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    return filters.filter_within_reference(read_source(spark, source_dir, "credits"), ["balance"], "amount")


def partitioned_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write quotes partitioned by their own load date to a fresh folder and read them back."""
    path = new_run_dir(spark, "market_ticks")
    write_partitioned(read_source(spark, source_dir, "market_ticks"), path)
    return read_partitioned(spark, path)


# Typing of the parsed credits table, without the as-of stamp: loads keep their load time.
CREDIT_TYPING = [
    ("parse_int", [["credit_id", "client_id", "status"]]),
    ("parse_float", [["amount", "balance"]]),
    ("round_columns", {"columns": ["amount", "balance"], "decimals": 2}),
]


def load_credit_day(
    spark: SparkSession, credits: DataFrame, path: str, day: _dt.date, rules: list
) -> DataFrame:
    """Type one load day's credits, check them, and replace only that day's partition."""
    # A range on the raw load time (not a date expression) reaches the Parquet scan,
    # so row groups of other days are skipped.
    start = _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)
    in_day = (F.col("ingestion_date") >= timestamp_literal(start)) & (
        F.col("ingestion_date") < timestamp_literal(start + _dt.timedelta(days=1))
    )
    rows = apply_steps(credits.where(in_day), CREDIT_TYPING)
    enforce(count_violations(rows, "parsed_credits", rules))
    replace_partitions(rows, path)
    partition = f"{path}/year={day.year}/month={day.month}/day={day.day}"
    return spark.read.option("basePath", path).parquet(partition)


def daily_partition_load(spark: SparkSession, source_dir: str, day: _dt.date = DAILY_LOAD_DAY) -> DataFrame:
    """Incremental daily load of the parsed credits table for one UTC day."""
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE)).get("parsed_credits", [])
    path = new_run_dir(spark, "parsed_credits")
    return load_credit_day(spark, read_source(spark, source_dir, "credits"), path, day, rules)


# Reference SQL (DuckDB) over the raw sources, used to test these jobs.
RENAME_COLUMNS_SQL = """
SELECT credit_id, client_id, amount AS loan_amount, balance AS outstanding, status, ingestion_date FROM credits
"""

MASK_PARTIAL_SQL = """
SELECT *,
       CASE WHEN length(name) <= 1 THEN name ELSE substring(name, 1, 1) || repeat('*', length(name) - 1) END AS name_masked,
       CASE WHEN length(address) <= 1 THEN address
            ELSE substring(address, 1, 1) || repeat('*', length(address) - 1) END AS address_masked
FROM borrowers
"""

DROP_COLUMNS_SQL = "SELECT client_id, age, gender, corporate, income, loan_count, ingestion_date FROM borrowers"

CAST_COLUMNS_SQL = """
SELECT credit_id, CAST(client_id AS BIGINT) AS client_id,
       TRY_CAST(ROUND(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount,
       balance, CAST(status AS VARCHAR) AS status, CAST(timezone('UTC', ingestion_date) AS DATE) AS ingestion_date
FROM credits
"""

FILTER_POSITIVE_SQL = "SELECT * FROM credits WHERE amount > 0 AND balance > 0"

FILTER_WITHIN_REFERENCE_SQL = "SELECT * FROM credits WHERE balance <= amount"

_UTC_PARTS_SQL = """CAST(year(timezone('UTC', ingestion_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', ingestion_date)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', ingestion_date)) AS INTEGER) AS day"""

PARTITIONED_ROUND_TRIP_SQL = f"SELECT *, {_UTC_PARTS_SQL} FROM market_ticks"


def _daily_load_sql() -> str:
    from layerflow.plans.layers import sql_int, sql_round2

    return f"""
SELECT {sql_int('credit_id')} AS credit_id, {sql_int('client_id')} AS client_id,
       {sql_round2('amount')} AS amount, {sql_round2('balance')} AS balance, {sql_int('status')} AS status,
       ingestion_date, {_UTC_PARTS_SQL}
FROM credits WHERE CAST(timezone('UTC', ingestion_date) AS DATE) = DATE '2026-10-15'
"""


DAILY_PARTITION_LOAD_SQL = _daily_load_sql()

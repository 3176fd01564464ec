"""Seeded synthetic source tables of any size.

Rows come from ``spark.range``; every random draw is a hash of the seed, the
column name and the row id, so the same parameters give the same rows however
the data is partitioned or how many executors there are, and no state is
shared between tasks.  Values are uniform over the demo ranges.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.columns import timestamp_literal
from layerflow.sources.schemas import read_source
from layerflow.sources.storage import new_run_dir, read_table, write_parquet

# Name parts, cities and the company name the generated clients draw from.
FIRST_NAMES = [
    "Ada", "Bruno", "Clara", "Dmitri", "Elena", "Farid", "Greta", "Hugo", "Ines", "Jonas",
    "Kira", "Luca", "Maya", "Nils", "Olga", "Pavel", "Rosa", "Samir", "Tara", "Viktor",
]
SURNAMES = [
    "Almeida", "Berg", "Costa", "Dumont", "Eriksen", "Fischer", "Garcia", "Horvat", "Ivanova", "Jensen",
    "Kowalski", "Lindqvist", "Moreau", "Novak", "Olsen", "Petrov", "Quinn", "Rossi", "Santos", "Weber",
]
CITIES = ["Lisbon", "Oslo", "Prague", "Vienna", "Tallinn", "Porto", "Ghent", "Turin"]
COMPANY = "Northwind Trading Ltd"
SEGMENTS = ["None", COMPANY, "Other"]
COLLATERAL_LABELS = ["Mortgage Registration", "Lombard Loans", "Company Equipment", "Cash Savings/Deposits"]

DEFAULT_SEED = 7


def uniform(seed: int, column: str) -> Column:
    """A uniform draw in [0, 1) from the seed, the column name and the row id."""
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(column), F.col("id")), F.lit(1 << 32))
    return bits / F.lit(float(1 << 32))


def uniform_int(seed: int, column: str, low: int, high: int) -> Column:
    """Integer uniform on ``[low, high]``."""
    return (F.lit(low) + F.floor(uniform(seed, column) * (high - low + 1))).cast("int")


def uniform_money(seed: int, column: str, low: float, high: float) -> Column:
    """Double uniform on ``[low, high]`` with two decimals."""
    return F.round(F.lit(low) + uniform(seed, column) * (high - low), 2)


def pick(seed: int, column: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(seed, column, 1, len(values)))


def generate_clients(
    spark: SparkSession, rows: int = 200, seed: int = DEFAULT_SEED, as_of: _dt.datetime | None = None,
    segments: list[str] | None = None, partitions: int | None = None,
) -> DataFrame:
    """Clients ``0 .. rows-1`` with random names, ages, segments, incomes and loan counts."""
    cities = F.array(*[F.lit(c) for c in CITIES])
    return spark.range(0, rows, 1, partitions).select(
        F.col("id").alias("client_id"),
        F.concat(pick(seed, "first_name", FIRST_NAMES), F.lit(" "), pick(seed, "surname", SURNAMES)).alias("name"),
        uniform_int(seed, "age", 20, 69).alias("age"),
        uniform_int(seed, "gender", 0, 1).alias("gender"),
        F.element_at(cities, (F.pmod(F.col("id"), F.lit(len(CITIES))) + 1).cast("int")).alias("address"),
        pick(seed, "corporate", segments or SEGMENTS).alias("corporate"),
        uniform_money(seed, "income", 20000, 120000).alias("income"),
        uniform_int(seed, "loan_count", 0, 4).alias("loan_count"),
        timestamp_literal(as_of).alias("ingestion_date"),
    )


def generate_collaterals(
    spark: SparkSession, rows: int = 500, client_ids: int = 1000, seed: int = DEFAULT_SEED,
    as_of: _dt.datetime | None = None, partitions: int | None = None,
) -> DataFrame:
    """Collaterals ``0 .. rows-1`` with uniform owners, types and values."""
    return spark.range(0, rows, 1, partitions).select(
        F.col("id").alias("collateral_id"),
        uniform_int(seed, "client_id", 0, client_ids - 1).alias("client_id"),
        pick(seed, "type", COLLATERAL_LABELS).alias("type"),
        uniform_money(seed, "value", 5000, 55000).alias("value"),
        timestamp_literal(as_of).alias("ingestion_date"),
    )


def generate_credits(
    spark: SparkSession, rows: int = 1000, client_ids: int = 1000, seed: int = DEFAULT_SEED,
    as_of: _dt.datetime | None = None, partitions: int | None = None,
) -> DataFrame:
    """Credits ``0 .. rows-1``; owner, amount, balance and status drawn independently."""
    return spark.range(0, rows, 1, partitions).select(
        F.col("id").alias("credit_id"),
        uniform_int(seed, "client_id", 0, client_ids - 1).alias("client_id"),
        uniform_money(seed, "amount", 1000, 21000).alias("amount"),
        uniform_money(seed, "balance", 0, 20000).alias("balance"),
        uniform_int(seed, "status", 0, 1).alias("status"),
        timestamp_literal(as_of).alias("ingestion_date"),
    )


def generate_market(
    spark: SparkSession, rows: int = 200, seed: int = DEFAULT_SEED, as_of: _dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Quotes ``0 .. rows-1``; the symbol is the id as text, so every symbol is distinct."""
    return spark.range(0, rows, 1, partitions).select(
        F.col("id").alias("market_id"),
        F.col("id").cast("string").alias("symbol"),
        uniform_money(seed, "price", 10, 510).alias("price"),
        uniform_money(seed, "change_pct", -5, 5).alias("change_pct"),
        timestamp_literal(as_of).alias("ingestion_date"),
    )


# Ready-made jobs: generate a stand-in with the columns of the table it replaces, write
# it as an unpartitioned source in a fresh folder and read it back.
SYNTHETIC_AS_OF = _dt.datetime(2026, 10, 31, tzinfo=_dt.timezone.utc)


def _stand_in(spark: SparkSession, source_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Generated rows under the column names and types of a source table, stored."""
    schema = read_source(spark, source_dir, name).schema
    path = new_run_dir(spark, name)
    write_parquet(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), path)
    return read_table(spark, path)


def synthetic_clients(spark: SparkSession, source_dir: str, rows: int = 200, seed: int = DEFAULT_SEED) -> DataFrame:
    """A generated clients source with the schema of ``borrowers``."""
    return _stand_in(spark, source_dir, "borrowers", generate_clients(spark, rows, seed, SYNTHETIC_AS_OF))


def synthetic_collaterals(spark: SparkSession, source_dir: str, rows: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """A generated collaterals source with the schema of ``collaterals``."""
    return _stand_in(
        spark, source_dir, "collaterals", generate_collaterals(spark, rows, seed=seed, as_of=SYNTHETIC_AS_OF)
    )


def synthetic_credits(spark: SparkSession, source_dir: str, rows: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """A generated credits source with the schema of ``credits``."""
    return _stand_in(spark, source_dir, "credits", generate_credits(spark, rows, seed=seed, as_of=SYNTHETIC_AS_OF))


def synthetic_market(spark: SparkSession, source_dir: str, rows: int = 200, seed: int = DEFAULT_SEED) -> DataFrame:
    """A generated quotes source with the schema of ``market_ticks``."""
    return _stand_in(spark, source_dir, "market_ticks", generate_market(spark, rows, seed, SYNTHETIC_AS_OF))

"""A stored portfolio that is kept current load by load.

A load touches the clients it has rows of, and those whose loans it restates under another
client. Only these are computed anew, from all their rows so far; the others are copied. Each
load makes one version of the table, so readers see the table before or after a load.

A load may touch most clients, so lists of clients and loans are joined by sorting (the ``merge``
hint): sent whole to every executor, they would first have to fit into the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.columns import timestamp_literal
from layerflow.plans.history import LATEST_CLIENT_RECORDS_SQL, LATEST_CREDIT_STATE_SQL, latest_clients, latest_credits
from layerflow.plans.marts import portfolio_metrics
from layerflow.sources.schemas import read_source
from layerflow.sources.storage import new_run_dir, read_table
from layerflow.sources.versions import commit_version, current_version

TABLES = ("credits", "borrowers", "collaterals")
# Ends of the ready-made loads; the last load has the rest.
LOAD_ENDS = tuple(_dt.datetime(2026, 10, day, tzinfo=_dt.timezone.utc) for day in (10, 17, 24))
COLUMNS = [
    "client_id", "name", "income", "total_loan_amount", "total_balance", "total_collateral_value", "debt_to_income_ratio",
    "collateral_coverage_ratio", "high_risk_flag", "last_load",
]

Sources = dict[str, DataFrame]


def load_number(ends: Sequence[_dt.datetime]) -> Column:
    """The number, from 1, of the load that a row came with."""
    return reduce(lambda n, end: n + (F.col("ingestion_date") >= timestamp_literal(end)).cast("int"), ends, F.lit(1))


def portfolio(sources: Sources) -> DataFrame:
    """One row per client who has or had a loan, computed from all rows of ``sources``.

    Each source has a column ``load``, the number of the load that its rows came with.
    """
    key = F.col("client_id").cast("int").alias("client_id")
    loans = latest_credits(sources["credits"]).groupBy(key).agg(F.sum("amount").alias("total_loan_amount"), F.sum("balance").alias("total_balance"))
    pledged = sources["collaterals"].distinct().groupBy(key).agg(F.sum("value").alias("total_collateral_value"))
    names = latest_clients(sources["borrowers"]).select(key, "name", "income")
    seen = reduce(DataFrame.union, [sources[t].select(key, "load", F.lit(t == "credits").alias("loan")) for t in TABLES])
    clients = seen.where("client_id IS NOT NULL").groupBy("client_id").agg(F.max("load").alias("last_load"), F.max("loan").alias("loan")).where("loan")
    rows = reduce(lambda df, facts: df.join(facts.hint("merge"), "client_id", "left"), (loans, names, pledged), clients)
    return portfolio_metrics(rows).select(*COLUMNS)


def touched_clients(sources: Sources, load: int) -> DataFrame:
    """Clients with rows in a load, and all earlier holders of the loans it restates."""
    new = {t: sources[t].where(F.col("load") == load) for t in TABLES}
    restated = sources["credits"].join(new["credits"].select("credit_id").distinct().hint("merge"), "credit_id", "left_semi")
    rows = [restated, new["borrowers"], new["collaterals"]]
    return reduce(DataFrame.union, [df.select(F.col("client_id").cast("int").alias("client_id")) for df in rows]).where("client_id IS NOT NULL").distinct()


def rows_of_clients(sources: Sources, clients: DataFrame) -> Sources:
    """Everything the portfolio rows of some clients depend on: their rows, and all versions of the loans they ever held."""
    ids = clients.select(F.col("client_id").alias("_id")).hint("merge")
    own = {t: df.join(ids, F.col("client_id") == F.col("_id"), "left_semi") for t, df in sources.items()}
    held = own["credits"].select("credit_id").distinct().hint("merge")
    return own | {"credits": sources["credits"].join(held, "credit_id", "left_semi")}


def apply_load(spark: SparkSession, path: str, sources: Sources, load: int) -> DataFrame:
    """Bring the table at ``path`` up to load number ``load`` and return it.

    ``sources`` may already hold later loads, which are left out. A load that is already in the
    table changes nothing, and one that was stopped is simply run again. Loads must come in order.
    """
    version, folder = current_version(spark, path)
    if version >= load:
        return read_table(spark, folder)
    if version != (load - 1 if load > 1 else -1):
        raise ValueError(f"load {load} can't follow load {version}")
    known = {t: df.where(F.col("load") <= load) for t, df in sources.items()}
    if folder is None:
        return commit_version(spark, path, portfolio(known), load)
    stored = new_run_dir(spark, "touched-clients")
    touched_clients(known, load).write.parquet(stored)
    touched = read_table(spark, stored)
    anew = portfolio(rows_of_clients(known, touched)).join(touched.hint("merge"), "client_id", "left_semi")
    kept = read_table(spark, folder).join(touched.hint("merge"), "client_id", "left_anti")
    return commit_version(spark, path, kept.unionByName(anew), load)


def numbered_sources(spark: SparkSession, source_dir: str, ends: Sequence[_dt.datetime] = LOAD_ENDS) -> Sources:
    return {t: read_source(spark, source_dir, t).withColumn("load", load_number(ends)) for t in TABLES}


def incremental_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored portfolio after four loads, each of which recomputed only the clients it touched."""
    path, sources = new_run_dir(spark, "portfolio"), numbered_sources(spark, source_dir)
    for load in range(1, len(LOAD_ENDS) + 2):
        table = apply_load(spark, path, sources, load)
    return table


# Reference SQL (DuckDB): the portfolio rebuilt from all rows.
INCREMENTAL_PORTFOLIO_SQL = f"""
WITH seen AS (
  SELECT client_id, ingestion_date, TRUE AS loan FROM credits UNION ALL SELECT client_id, ingestion_date, FALSE FROM borrowers
  UNION ALL SELECT client_id, ingestion_date, FALSE FROM collaterals),
k AS (
  SELECT client_id, 1 + CAST(max(ingestion_date) >= TIMESTAMPTZ '2026-10-10 00:00:00+00' AS INTEGER)
    + CAST(max(ingestion_date) >= TIMESTAMPTZ '2026-10-17 00:00:00+00' AS INTEGER)
    + CAST(max(ingestion_date) >= TIMESTAMPTZ '2026-10-24 00:00:00+00' AS INTEGER) AS last_load
  FROM seen WHERE client_id IS NOT NULL GROUP BY client_id HAVING bool_or(loan)),
l AS (SELECT client_id, sum(amount) AS amount, sum(balance) AS balance FROM ({LATEST_CREDIT_STATE_SQL}) AS s GROUP BY client_id),
v AS (SELECT client_id, sum(value) AS pledged FROM (SELECT DISTINCT * FROM collaterals) AS d GROUP BY client_id),
r AS (
  SELECT k.client_id, b.name, b.income, l.amount, l.balance, v.pledged, l.amount / NULLIF(b.income, 0) AS debt,
         v.pledged / NULLIF(l.balance, 0) AS cover, k.last_load
  FROM k LEFT JOIN l ON k.client_id = l.client_id LEFT JOIN v ON k.client_id = v.client_id
         LEFT JOIN ({LATEST_CLIENT_RECORDS_SQL}) AS b ON k.client_id = b.client_id)
SELECT CAST(client_id AS INTEGER) AS client_id, name, income, amount AS total_loan_amount, balance AS total_balance,
       pledged AS total_collateral_value, debt AS debt_to_income_ratio, cover AS collateral_coverage_ratio,
       CASE WHEN debt > 0.5 OR cover < 1 THEN 1 ELSE 0 END AS high_risk_flag, last_load
FROM r
"""

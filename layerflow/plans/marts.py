"""Curated aggregates: client, collateral, credit and market summaries and the portfolio.

Each mart is a pure function of refined DataFrames.  Fact tables are grouped
by key **before** any join, so credits and collaterals never multiply each
other, and the grouping uses partial (map-side) aggregation, which keeps a hot
borrower holding a tenth of all loans from landing whole in one task.  The
joins that follow are between per-client aggregates and the client table;
Catalyst and AQE choose broadcast or sort-merge from runtime sizes, so no hint
is forced on tables that grow with the data.

Ratios use ``try_divide`` (a zero or NULL divisor gives NULL) and nothing is
rounded.  Thresholds are parameters with the layer's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.operators.columns import retain_columns
from layerflow.plans.layers import (
    AS_OF_PARTS_SQL,
    AS_OF_SQL,
    REFINED_CLIENTS_SQL,
    REFINED_COLLATERALS_SQL,
    REFINED_CREDITS_SQL,
    REFINED_MARKET_SQL,
)

CLIENT_SUMMARY_COLUMNS = [
    "client_id", "name", "total_loans", "average_loan_count", "debt_to_income_ratio", "high_risk_flag",
]
COLLATERALS_SUMMARY_COLUMNS = [
    "client_id", "total_collateral_value", "num_collateral_types", "collateral_diversification_index",
]
CREDITS_SUMMARY_COLUMNS = ["client_id", "total_amount", "average_payment", "default_flag"]
MARKET_INSIGHTS_COLUMNS = [
    "symbol", "avg_price", "max_price", "min_price", "avg_change_pct", "volatility_index",
]
CREDIT_PORTFOLIO_COLUMNS = [
    "client_id", "name", "total_loan_amount", "total_balance", "average_loan_amount", "max_loan_amount",
    "total_collateral_value", "collateral_diversification_index", "debt_to_income_ratio",
    "collateral_coverage_ratio", "high_risk_flag",
]


def _flag(condition: Column) -> Column:
    """1 when the condition is true, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


# Client summary -------------------------------------------------------------------------

def aggregate_client_loans(clients: DataFrame) -> DataFrame:
    """Sum and mean of reported loan counts per (client_id, name, income)."""
    return clients.groupBy("client_id", "name", "income").agg(
        F.sum("loan_count").cast("bigint").alias("total_loans"),
        F.avg("loan_count").alias("average_loan_count"),
    )


def client_loan_ratio(df: DataFrame) -> DataFrame:
    """``debt_to_income_ratio`` = loan count over income (a count, as the source defines it)."""
    return df.withColumn("debt_to_income_ratio", F.try_divide(F.col("total_loans"), F.col("income")))


def client_risk_flag(df: DataFrame, threshold: float = 1.0) -> DataFrame:
    return df.withColumn("high_risk_flag", _flag(F.col("debt_to_income_ratio") > threshold))


def client_summary(clients: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Loan counts and a risk flag per refined client version."""
    return (
        clients.transform(aggregate_client_loans)
        .transform(client_loan_ratio)
        .transform(client_risk_flag, threshold)
        .transform(retain_columns, CLIENT_SUMMARY_COLUMNS)
    )


# Collateral summary ---------------------------------------------------------------------

def aggregate_collaterals(collaterals: DataFrame, count_name: str = "num_collateral_types") -> DataFrame:
    """Total pledged value and distinct type count per client."""
    return collaterals.groupBy("client_id").agg(
        F.sum("value").alias("total_collateral_value"),
        F.count_distinct("type").alias(count_name),
    )


def diversification_index(df: DataFrame) -> DataFrame:
    """Distinct types over total value: a double ratio, unlike the portfolio's count."""
    return df.withColumn(
        "collateral_diversification_index",
        F.try_divide(F.col("num_collateral_types"), F.col("total_collateral_value")),
    )


def collaterals_summary(collaterals: DataFrame) -> DataFrame:
    return (
        collaterals.transform(aggregate_collaterals)
        .transform(diversification_index)
        .transform(retain_columns, COLLATERALS_SUMMARY_COLUMNS)
    )


# Credit summary -------------------------------------------------------------------------

def aggregate_credits(credits: DataFrame) -> DataFrame:
    """Total and mean amount lent per borrower (``average_payment`` is a mean amount)."""
    return credits.groupBy("client_id").agg(
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("average_payment"),
    )


def default_flag(df: DataFrame, threshold: float = 10000.0) -> DataFrame:
    """1 above the threshold, 0 at or below, NULL when the total is NULL."""
    return df.withColumn("default_flag", (F.col("total_amount") > threshold).cast("int"))


def credits_summary(credits: DataFrame, threshold: float = 10000.0) -> DataFrame:
    return (
        credits.transform(aggregate_credits)
        .transform(default_flag, threshold)
        .transform(retain_columns, CREDITS_SUMMARY_COLUMNS)
    )


# Market insights ------------------------------------------------------------------------

def aggregate_market(market: DataFrame) -> DataFrame:
    """Mean, largest and smallest price and mean change per exact symbol text."""
    return market.groupBy("symbol").agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.avg("change_pct").alias("avg_change_pct"),
    )


def volatility_index(df: DataFrame) -> DataFrame:
    """Price range (max minus min), not a deviation."""
    return df.withColumn("volatility_index", F.col("max_price") - F.col("min_price"))


def market_insights(market: DataFrame) -> DataFrame:
    return (
        market.transform(aggregate_market)
        .transform(volatility_index)
        .transform(retain_columns, MARKET_INSIGHTS_COLUMNS)
    )


# Credit portfolio -----------------------------------------------------------------------

def aggregate_exposure(credits: DataFrame) -> DataFrame:
    """Per borrower: total, mean and largest amount lent, total balance, distinct statuses."""
    return credits.groupBy("client_id").agg(
        F.sum("amount").alias("total_loan_amount"),
        F.avg("amount").alias("average_loan_amount"),
        F.max("amount").alias("max_loan_amount"),
        F.sum("balance").alias("total_balance"),
        F.count_distinct("status").alias("loan_status_count"),
    )


def join_clients(exposure: DataFrame, clients: DataFrame | None) -> DataFrame:
    """Left join to every client row of the borrower; repeated client rows multiply."""
    if clients is None:
        raise ValueError("credit portfolio needs the 'client' input")
    return exposure.join(clients.select("client_id", "name", "income"), "client_id", "left")


def join_collateral_totals(df: DataFrame, collaterals: DataFrame | None) -> DataFrame:
    """Left join to collateral totals aggregated first; no collateral gives NULL, not 0."""
    if collaterals is None:
        raise ValueError("credit portfolio needs the 'collaterals' input")
    totals = aggregate_collaterals(collaterals, count_name="collateral_diversification_index")
    return df.join(totals, "client_id", "left")


def portfolio_metrics(df: DataFrame, debt_threshold: float = 0.5, cover_threshold: float = 1.0) -> DataFrame:
    """Debt ratio (amount lent over income), collateral cover and the high-risk flag."""
    debt = F.try_divide(F.col("total_loan_amount"), F.col("income"))
    cover = F.try_divide(F.col("total_collateral_value"), F.col("total_balance"))
    return df.withColumns({"debt_to_income_ratio": debt, "collateral_coverage_ratio": cover}).withColumn(
        "high_risk_flag",
        _flag((F.col("debt_to_income_ratio") > debt_threshold) | (F.col("collateral_coverage_ratio") < cover_threshold)),
    )


def credit_portfolio_rows(
    credits: DataFrame,
    client: DataFrame | None,
    collaterals: DataFrame | None,
    debt_threshold: float = 0.5,
    cover_threshold: float = 1.0,
) -> DataFrame:
    """Portfolio rows before the final column selection (income still present)."""
    return (
        credits.transform(aggregate_exposure)
        .transform(join_clients, client)
        .transform(join_collateral_totals, collaterals)
        .transform(portfolio_metrics, debt_threshold, cover_threshold)
    )


def credit_portfolio(
    credits: DataFrame,
    client: DataFrame | None,
    collaterals: DataFrame | None,
    debt_threshold: float = 0.5,
    cover_threshold: float = 1.0,
) -> DataFrame:
    """Exposure, collateral cover, debt ratio and risk flag per borrower with credits."""
    rows = credit_portfolio_rows(credits, client, collaterals, debt_threshold, cover_threshold)
    return retain_columns(rows, CREDIT_PORTFOLIO_COLUMNS)


# Reference SQL (DuckDB) over the raw sources, used to test the curated plans.

CLIENT_SUMMARY_SQL = f"""
WITH g AS (
  SELECT client_id, name, income, CAST(sum(loan_count) AS BIGINT) AS total_loans,
         avg(loan_count) AS average_loan_count
  FROM ({REFINED_CLIENTS_SQL}) AS c GROUP BY client_id, name, income)
SELECT client_id, name, total_loans, average_loan_count,
       total_loans / NULLIF(income, 0) AS debt_to_income_ratio,
       CASE WHEN total_loans / NULLIF(income, 0) > 1 THEN 1 ELSE 0 END AS high_risk_flag,
       {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM g
"""

COLLATERALS_SUMMARY_SQL = f"""
WITH g AS (
  SELECT client_id, sum(value) AS total_collateral_value, count(DISTINCT type) AS num_collateral_types
  FROM ({REFINED_COLLATERALS_SQL}) AS c GROUP BY client_id)
SELECT client_id, total_collateral_value, num_collateral_types,
       num_collateral_types / NULLIF(total_collateral_value, 0) AS collateral_diversification_index,
       {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM g
"""

CREDITS_SUMMARY_SQL = f"""
SELECT client_id, sum(amount) AS total_amount, avg(amount) AS average_payment,
       CAST(sum(amount) > 10000 AS INTEGER) AS default_flag,
       {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM ({REFINED_CREDITS_SQL}) AS c GROUP BY client_id
"""

MARKET_INSIGHTS_SQL = f"""
SELECT symbol, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(change_pct) AS avg_change_pct, max(price) - min(price) AS volatility_index,
       {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM ({REFINED_MARKET_SQL}) AS m GROUP BY symbol
"""

PORTFOLIO_ROWS_SQL = f"""
WITH e AS (
  SELECT client_id, sum(amount) AS total_loan_amount, avg(amount) AS average_loan_amount,
         max(amount) AS max_loan_amount, sum(balance) AS total_balance
  FROM ({REFINED_CREDITS_SQL}) AS cr GROUP BY client_id),
v AS (
  SELECT client_id, sum(value) AS total_collateral_value, count(DISTINCT type) AS collateral_diversification_index
  FROM ({REFINED_COLLATERALS_SQL}) AS co GROUP BY client_id),
j AS (
  SELECT e.*, c.name, c.income, v.total_collateral_value, v.collateral_diversification_index,
         e.total_loan_amount / NULLIF(c.income, 0) AS debt_to_income_ratio,
         v.total_collateral_value / NULLIF(e.total_balance, 0) AS collateral_coverage_ratio
  FROM e LEFT JOIN ({REFINED_CLIENTS_SQL}) AS c ON e.client_id = c.client_id
         LEFT JOIN v ON e.client_id = v.client_id)
SELECT *, CASE WHEN debt_to_income_ratio > 0.5 OR collateral_coverage_ratio < 1 THEN 1 ELSE 0 END AS high_risk_flag
FROM j
"""

CREDIT_PORTFOLIO_SQL = f"""
SELECT client_id, name, total_loan_amount, total_balance, average_loan_amount, max_loan_amount,
       total_collateral_value, collateral_diversification_index, debt_to_income_ratio,
       collateral_coverage_ratio, high_risk_flag, {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM ({PORTFOLIO_ROWS_SQL}) AS p
"""

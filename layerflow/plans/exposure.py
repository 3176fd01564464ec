"""Exposure and risk reports over current loans, clients and collateral.

Loans are always reduced to one row per borrower **before** they meet the
client table, so the join is between two tables with unique keys and a
borrower holding a tenth of all loans costs no more than any other.  Shares
divide by a whole-book total computed as a scalar subquery, which Spark runs
once and broadcasts as a single value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.text import partial_mask, sha256_hex, trim_white
from layerflow.plans import layers, marts
from layerflow.plans.history import (
    LATEST_CLIENT_RECORDS_SQL,
    LATEST_CREDIT_STATE_SQL,
    latest_clients,
    latest_credits,
)
from layerflow.plans.layers import REFINED_CLIENTS_SQL, REFINED_COLLATERALS_SQL, REFINED_CREDITS_SQL
from layerflow.plans.marts import PORTFOLIO_ROWS_SQL
from layerflow.plans.jobs import DEFAULT_AS_OF
from layerflow.sources.schemas import read_source

UNKNOWN = "Unknown"


def refined_source(spark: SparkSession, source_dir: str, name: str, as_of: _dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """A refined table as one lazy plan over its raw source, without writing the layers."""
    parsed_name = layers.REFINED_INPUT[name]
    source = read_source(spark, source_dir, layers.PARSED_SOURCE[parsed_name])
    return layers.refined_frame(name, layers.parsed_frame(parsed_name, source, as_of))


def portfolio_rows(spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Credit portfolio rows, income still attached, from the refined plans."""
    return marts.credit_portfolio_rows(
        refined_source(spark, source_dir, "refined_credits", as_of),
        refined_source(spark, source_dir, "refined_clients", as_of),
        refined_source(spark, source_dir, "refined_collaterals", as_of),
    )


def _share(part: Column, whole: DataFrame) -> Column:
    return F.try_divide(part, whole.scalar())


# Portfolio-derived reports --------------------------------------------------------------

def high_risk_frame(portfolio: DataFrame, debt_threshold: float = 0.5, cover_threshold: float = 1.0) -> DataFrame:
    """Flagged portfolio rows with the trigger that flagged them."""
    return portfolio.where(F.col("high_risk_flag") == 1).select(
        "client_id", "name", "total_loan_amount", "total_balance", "total_collateral_value",
        "debt_to_income_ratio", "collateral_coverage_ratio",
        F.coalesce(F.col("debt_to_income_ratio") > debt_threshold, F.lit(False)).alias("debt_trigger"),
        F.coalesce(F.col("collateral_coverage_ratio") < cover_threshold, F.lit(False)).alias("cover_trigger"),
    )


def high_risk_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    return high_risk_frame(portfolio_rows(spark, source_dir))


# Income bands: lower bounds and labels, in increasing order.
INCOME_BANDS = [
    (0, "under_25k"),
    (25000, "25k_50k"),
    (50000, "50k_100k"),
    (100000, "100k_1m"),
    (1000000, "1m_plus"),
]


def income_band(income: Column) -> Column:
    band = F.when(income.isNull(), F.lit("unknown"))
    for (_, label), (upper, _) in zip(INCOME_BANDS, INCOME_BANDS[1:]):
        band = band.when(income < upper, F.lit(label))
    return band.otherwise(F.lit(INCOME_BANDS[-1][1]))


def income_band_risk_frame(rows: DataFrame) -> DataFrame:
    """Share of flagged portfolio rows within income bands."""
    return (
        rows.withColumn("income_band", income_band(F.col("income")))
        .groupBy("income_band")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("high_risk_flag") == 1).alias("flagged"),
            F.sum("total_loan_amount").alias("total_loan_amount"),
        )
        .select(
            "income_band", "rows", "flagged",
            (F.col("flagged") / F.col("rows")).alias("flagged_share"),
            "total_loan_amount",
        )
    )


def income_band_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return income_band_risk_frame(portfolio_rows(spark, source_dir))


# Refined-layer reports ------------------------------------------------------------------

def collateral_mix_frame(collaterals: DataFrame) -> DataFrame:
    """Pledged value by collateral type code."""
    by_type = collaterals.groupBy("type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("client_id").alias("owners"),
        F.sum("value").alias("total_value"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )
    whole = collaterals.agg(F.sum("value"))
    return by_type.withColumn("value_share", _share(F.col("total_value"), whole))


def collateral_mix_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return collateral_mix_frame(refined_source(spark, source_dir, "refined_collaterals"))


def loan_status_spread_frame(credits: DataFrame) -> DataFrame:
    """Distinct status codes per borrower and how its loan rows split between 0 and 1."""
    return credits.groupBy("client_id").agg(
        F.count_distinct("status").alias("loan_status_count"),
        F.count_if(F.col("status") == 0).alias("status0_rows"),
        F.count_if(F.col("status") == 1).alias("status1_rows"),
    )


def loan_status_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_status_spread_frame(refined_source(spark, source_dir, "refined_credits"))


def balance_over_amount_frame(credits: DataFrame) -> DataFrame:
    """Borrowers with loans whose balance exceeds the amount lent, with the excess."""
    over = credits.where(F.col("balance") > F.col("amount"))
    return over.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("over_rows"),
        F.sum(F.col("balance") - F.col("amount")).alias("excess"),
        F.max(F.try_divide(F.col("balance"), F.col("amount"))).alias("worst_ratio"),
    )


def balance_over_amount_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return balance_over_amount_frame(refined_source(spark, source_dir, "refined_credits"))


def masked_export_frame(clients: DataFrame, visible_chars: int = 1, mask_char: str = "*") -> DataFrame:
    """Client extract fit to share: hash and partial masks only, clear name and address dropped."""
    return clients.select(
        "client_id", "age", "gender", "corporate", "income", "loan_count",
        sha256_hex(F.col("name")).alias("name_hash"),
        sha256_hex(F.col("address")).alias("address_hash"),
        partial_mask(F.col("name"), visible_chars, mask_char).alias("name_hint"),
        partial_mask(F.col("address"), visible_chars, mask_char).alias("address_hint"),
        "ingestion_date",
    )


def masked_client_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return masked_export_frame(refined_source(spark, source_dir, "refined_clients"))


def amount_quantiles_frame(credits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per status, in one pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is one partial aggregation; the rank error is at most ``1/accuracy``
    of the group size and every returned value occurs in the data.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        credits.groupBy("status")
        .agg(F.count("amount").alias("n"), q.alias("q"))
        .select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_quantiles_frame(refined_source(spark, source_dir, "refined_credits"))


# Current-book reports -------------------------------------------------------------------

def loans_per_client(loans: DataFrame) -> DataFrame:
    """Current loans reduced to one row per borrower (map-side combined)."""
    return loans.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").alias("total_amount"),
        F.sum("balance").alias("total_balance"),
    )


def _with_client(per_client: DataFrame, clients: DataFrame, *columns: str) -> DataFrame:
    known = clients.select(F.col("client_id").cast("bigint").alias("_cid"), *columns)
    return per_client.join(known, per_client["client_id"].cast("bigint") == known["_cid"], "left").drop("_cid")


def segment_of(corporate: Column) -> Column:
    trimmed = trim_white(corporate)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(UNKNOWN)).otherwise(trimmed)


def exposure_by_segment_frame(credits: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Current exposure by client segment, plus an ``ALL`` row over every loan."""
    per_client = _with_client(loans_per_client(latest_credits(credits)), latest_clients(borrowers), "corporate")
    tagged = per_client.withColumn("segment", segment_of(F.col("corporate")))
    grouped = tagged.rollup("segment").agg(
        F.count("client_id").alias("borrowers"),
        F.sum("loans").cast("bigint").alias("loans"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("total_balance").alias("total_balance"),
        F.grouping("segment").alias("_all"),
    )
    return grouped.select(
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("segment")).alias("segment"),
        "borrowers", "loans", "total_amount", "total_balance",
    )


def exposure_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return exposure_by_segment_frame(read_source(spark, source_dir, "credits"), read_source(spark, source_dir, "borrowers"))


def city_of(address: Column) -> Column:
    """Text after the last comma, white space trimmed; ``Unknown`` when there is none."""
    city = trim_white(F.substring_index(address, ",", -1))
    has_comma = F.instr(address, ",") > 0
    return F.when(address.isNull() | ~has_comma | (city == ""), F.lit(UNKNOWN)).otherwise(city)


def exposure_by_city_frame(credits: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Current exposure by the city of each borrower's latest address."""
    per_client = _with_client(loans_per_client(latest_credits(credits)), latest_clients(borrowers), "address")
    return (
        per_client.withColumn("city", city_of(F.col("address")))
        .groupBy("city")
        .agg(
            F.count("client_id").alias("borrowers"),
            F.sum("loans").cast("bigint").alias("loans"),
            F.sum("total_balance").alias("total_balance"),
        )
    )


def exposure_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return exposure_by_city_frame(read_source(spark, source_dir, "credits"), read_source(spark, source_dir, "borrowers"))


def borrower_balances(credits: DataFrame) -> DataFrame:
    """Outstanding balance and loan count per borrower over current loans (all-NULL counts as 0)."""
    return latest_credits(credits).groupBy("client_id").agg(
        F.coalesce(F.sum("balance"), F.lit(0.0)).alias("total_balance"),
        F.count(F.lit(1)).alias("loans"),
    )


def top_borrowers_frame(credits: DataFrame, borrowers: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` borrowers by outstanding balance, with their share of the whole book.

    ``orderBy(...).limit(top)`` plans as a per-partition top-k merged on one
    task, so only ``top`` rows per partition ever move.
    """
    balances = borrower_balances(credits)
    whole = balances.agg(F.sum("total_balance"))
    leaders = balances.orderBy(F.col("total_balance").desc(), F.col("client_id").asc()).limit(top)
    named = _with_client(leaders, latest_clients(borrowers), "name")
    ranking = Window.orderBy(F.col("total_balance").desc(), F.col("client_id").asc())
    return named.select(
        F.row_number().over(ranking).cast("int").alias("rank"),
        F.col("client_id").cast("int").alias("client_id"),
        "name", "total_balance", "loans",
        _share(F.col("total_balance"), whole).alias("share"),
    )


def top_borrowers_by_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_borrowers_frame(read_source(spark, source_dir, "credits"), read_source(spark, source_dir, "borrowers"))


def concentration_frame(credits: DataFrame) -> DataFrame:
    """Top-1/10/100 shares and the Herfindahl index of the loan book, in one row.

    The Herfindahl index is ``sum(b^2) / (sum b)^2``, one pass over the
    per-borrower balances; the top shares come from a top-100 merge.
    """
    balances = latest_credits(credits).groupBy("client_id").agg(F.sum("balance").alias("b"))
    ranking = Window.orderBy(F.col("b").desc_nulls_last(), F.col("client_id").asc())
    top = balances.orderBy(F.col("b").desc_nulls_last(), F.col("client_id").asc()).limit(100).withColumn(
        "r", F.row_number().over(ranking)
    )

    tops = top.agg(
        F.struct(
            F.sum(F.when(F.col("r") <= 1, F.col("b"))).alias("t1"),
            F.sum(F.when(F.col("r") <= 10, F.col("b"))).alias("t10"),
            F.sum(F.col("b")).alias("t100"),
        )
    ).scalar()
    totals = balances.agg(
        F.sum("b").alias("total_balance"),
        F.count_distinct("client_id").alias("borrowers"),
        F.sum(F.col("b") * F.col("b")).alias("_sq"),
    )
    total = F.col("total_balance")
    return totals.select(
        "total_balance", "borrowers",
        F.try_divide(tops.getField("t1"), total).alias("top1_share"),
        F.try_divide(tops.getField("t10"), total).alias("top10_share"),
        F.try_divide(tops.getField("t100"), total).alias("top100_share"),
        F.try_divide(F.col("_sq"), total * total).alias("herfindahl"),
    )


def exposure_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return concentration_frame(read_source(spark, source_dir, "credits"))


def loan_to_value_frame(credits: DataFrame, collaterals: DataFrame) -> DataFrame:
    """Outstanding balance against pledged value per borrower with current loans."""
    balances = latest_credits(credits).groupBy("client_id").agg(F.sum("balance").alias("total_balance"))
    pledged = collaterals.distinct().groupBy("client_id").agg(F.sum("value").alias("collateral_value"))
    ltv = F.try_divide(F.col("total_balance"), F.col("collateral_value"))
    return (
        balances.join(pledged, "client_id", "left")
        .withColumn("ltv", ltv)
        .select(
            "client_id", "total_balance", "collateral_value", "ltv",
            (F.col("ltv").isNull() | (F.col("ltv") > 1)).alias("uncovered"),
        )
    )


def loan_to_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_to_value_frame(read_source(spark, source_dir, "credits"), read_source(spark, source_dir, "collaterals"))


# Reference SQL (DuckDB) over the raw sources, used to test these plans.
HIGH_RISK_BORROWERS_SQL = f"""
SELECT client_id, name, total_loan_amount, total_balance, total_collateral_value, debt_to_income_ratio,
       collateral_coverage_ratio, COALESCE(debt_to_income_ratio > 0.5, false) AS debt_trigger,
       COALESCE(collateral_coverage_ratio < 1, false) AS cover_trigger
FROM ({PORTFOLIO_ROWS_SQL}) AS p WHERE high_risk_flag = 1
"""

INCOME_BAND_RISK_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN income IS NULL THEN 'unknown' WHEN income < 25000 THEN 'under_25k'
                 WHEN income < 50000 THEN '25k_50k' WHEN income < 100000 THEN '50k_100k'
                 WHEN income < 1000000 THEN '100k_1m' ELSE '1m_plus' END AS income_band
  FROM ({PORTFOLIO_ROWS_SQL}) AS p)
SELECT income_band, count(*) AS rows, count(*) FILTER (WHERE high_risk_flag = 1) AS flagged,
       count(*) FILTER (WHERE high_risk_flag = 1) / count(*) AS flagged_share,
       sum(total_loan_amount) AS total_loan_amount
FROM b GROUP BY income_band
"""

COLLATERAL_MIX_BY_TYPE_SQL = f"""
WITH c AS ({REFINED_COLLATERALS_SQL})
SELECT type, count(*) AS items, count(DISTINCT client_id) AS owners, sum(value) AS total_value,
       avg(value) AS avg_value, max(value) AS max_value, sum(value) / (SELECT sum(value) FROM c) AS value_share
FROM c GROUP BY type
"""

LOAN_STATUS_SPREAD_SQL = f"""
SELECT client_id, count(DISTINCT status) AS loan_status_count,
       count(*) FILTER (WHERE status = 0) AS status0_rows, count(*) FILTER (WHERE status = 1) AS status1_rows
FROM ({REFINED_CREDITS_SQL}) AS c GROUP BY client_id
"""

BALANCE_OVER_AMOUNT_REPORT_SQL = f"""
SELECT client_id, count(*) AS over_rows, sum(balance - amount) AS excess, max(balance / amount) AS worst_ratio
FROM ({REFINED_CREDITS_SQL}) AS c WHERE balance > amount GROUP BY client_id
"""

MASKED_CLIENT_EXPORT_SQL = f"""
SELECT client_id, age, gender, corporate, income, loan_count, sha256(name) AS name_hash,
       sha256(address) AS address_hash,
       CASE WHEN length(name) <= 1 THEN name ELSE substring(name, 1, 1) || repeat('*', length(name) - 1) END AS name_hint,
       CASE WHEN length(address) <= 1 THEN address
            ELSE substring(address, 1, 1) || repeat('*', length(address) - 1) END AS address_hint,
       ingestion_date
FROM ({REFINED_CLIENTS_SQL}) AS c
"""

_TRIM_SQL = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

_BOOK_SQL = f"""
loans AS ({LATEST_CREDIT_STATE_SQL}),
clients AS ({LATEST_CLIENT_RECORDS_SQL}),
per_client AS (
  SELECT client_id, count(*) AS loans, sum(amount) AS total_amount, sum(balance) AS total_balance
  FROM loans GROUP BY client_id),
tagged AS (
  SELECT p.*, c.corporate, c.address, c.name
  FROM per_client AS p LEFT JOIN clients AS c ON CAST(p.client_id AS BIGINT) = c.client_id)
"""

EXPOSURE_BY_SEGMENT_SQL = f"""
WITH {_BOOK_SQL},
seg AS (
  SELECT *, CASE WHEN corporate IS NULL OR {_TRIM_SQL.format(x='corporate')} = '' THEN 'Unknown'
                 ELSE {_TRIM_SQL.format(x='corporate')} END AS segment FROM tagged)
SELECT segment, count(DISTINCT client_id) AS borrowers, CAST(sum(loans) AS BIGINT) AS loans,
       sum(total_amount) AS total_amount, sum(total_balance) AS total_balance
FROM seg GROUP BY segment
UNION ALL
SELECT 'ALL', count(DISTINCT client_id), CAST(sum(loans) AS BIGINT), sum(total_amount), sum(total_balance) FROM seg
"""

EXPOSURE_BY_CITY_SQL = f"""
WITH {_BOOK_SQL},
c AS (
  SELECT *, CASE WHEN address IS NULL OR strpos(address, ',') = 0
                   OR {_TRIM_SQL.format(x="regexp_extract(address, ',([^,]*)$', 1)")} = '' THEN 'Unknown'
                 ELSE {_TRIM_SQL.format(x="regexp_extract(address, ',([^,]*)$', 1)")} END AS city
  FROM tagged)
SELECT city, count(DISTINCT client_id) AS borrowers, CAST(sum(loans) AS BIGINT) AS loans,
       sum(total_balance) AS total_balance
FROM c GROUP BY city
"""

TOP_BORROWERS_BY_EXPOSURE_SQL = f"""
WITH {_BOOK_SQL},
b AS (SELECT client_id, COALESCE(total_balance, 0.0) AS total_balance, loans, name FROM tagged)
SELECT CAST(row_number() OVER (ORDER BY total_balance DESC, client_id ASC) AS INTEGER) AS rank,
       CAST(client_id AS INTEGER) AS client_id, name, total_balance, loans,
       total_balance / (SELECT sum(total_balance) FROM b) AS share
FROM b ORDER BY total_balance DESC, client_id ASC LIMIT 100
"""

EXPOSURE_CONCENTRATION_SQL = f"""
WITH loans AS ({LATEST_CREDIT_STATE_SQL}),
b AS (SELECT client_id, sum(balance) AS b FROM loans GROUP BY client_id),
r AS (SELECT b, row_number() OVER (ORDER BY b DESC NULLS LAST, client_id ASC) AS rk FROM b)
SELECT sum(b) AS total_balance, count(*) AS borrowers,
       (SELECT sum(b) FROM r WHERE rk <= 1) / sum(b) AS top1_share,
       (SELECT sum(b) FROM r WHERE rk <= 10) / sum(b) AS top10_share,
       (SELECT sum(b) FROM r WHERE rk <= 100) / sum(b) AS top100_share,
       sum(b * b) / (sum(b) * sum(b)) AS herfindahl
FROM b
"""

LOAN_TO_VALUE_SQL = f"""
WITH loans AS ({LATEST_CREDIT_STATE_SQL}),
b AS (SELECT client_id, sum(balance) AS total_balance FROM loans GROUP BY client_id),
v AS (SELECT client_id, sum(value) AS collateral_value FROM (SELECT DISTINCT * FROM collaterals) AS d GROUP BY client_id)
SELECT b.client_id, total_balance, collateral_value, total_balance / NULLIF(collateral_value, 0) AS ltv,
       (total_balance / NULLIF(collateral_value, 0)) IS NULL OR total_balance / NULLIF(collateral_value, 0) > 1 AS uncovered
FROM b LEFT JOIN v ON b.client_id = v.client_id
"""

"""Each building block of the layer tables as a query of its own over the raw sources.

Scans and sinks, column operators, filters, aggregates, joins, derived
metrics, rule checks and step runners can each be run, inspected and tested
on their own, on the whole source table they are meant for.  Together they
compose into the parsed, refined and curated tables of :mod:`jobs`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import columns, filters
from layerflow.operators.quality import EmptyTableError, count_violations, load_rules, report_frame, run_validations
from layerflow.plans import layers, marts
from layerflow.plans.exposure import refined_source
from layerflow.plans.jobs import DEFAULT_AS_OF, apply_steps, custom_transform
from layerflow.sources.schemas import RULES_TABLE, read_source, source_path
from layerflow.sources.storage import (
    add_date_partitions,
    new_run_dir,
    read_named,
    read_partitioned,
    read_table,
    write_parquet,
    write_partitioned,
)

# Scans and sinks ------------------------------------------------------------------------


def scan_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credits source as stored, schema from the Parquet footers."""
    return read_source(spark, source_dir, "credits")


def named_input_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Side inputs of the portfolio read by alias, with the rows each holds."""
    inputs = read_named(
        spark, {"client": source_path(source_dir, "borrowers"), "collaterals": source_path(source_dir, "collaterals")}
    )
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(alias).alias("alias"), "rows") for alias, df in inputs.items()]
    return reduce(DataFrame.unionByName, counts)


def market_with_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quotes with int ``year``, ``month``, ``day`` of their own load date, as a partitioned write adds them."""
    return add_date_partitions(read_source(spark, source_dir, "market_ticks"))


def market_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write quotes partitioned by load date to a fresh folder; the widened frame that was written."""
    return write_partitioned(read_source(spark, source_dir, "market_ticks"), new_run_dir(spark, "market_ticks"))


def market_partitioned_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quotes read back from a partitioned write, partition columns from the folder names."""
    path = new_run_dir(spark, "market_ticks")
    write_partitioned(read_source(spark, source_dir, "market_ticks"), path)
    return read_partitioned(spark, path)


def credits_parquet_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits written as an unpartitioned Parquet source to a fresh folder and read back."""
    path = new_run_dir(spark, "credits")
    write_parquet(read_source(spark, source_dir, "credits"), path)
    return read_table(spark, path)


# Column operators -----------------------------------------------------------------------


def feed_keys_as_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outside feed's ids and status as truncated 32-bit ints."""
    return columns.parse_int(read_source(spark, source_dir, "credit_feed"), ["credit_id", "client_id", "status"])


def feed_amounts_as_double(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outside feed's amounts as doubles; text that is no number gives NULL."""
    return columns.parse_float(read_source(spark, source_dir, "credit_feed"), ["amount", "balance"])


def collateral_type_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collateral labels recoded to type codes, ``Unknown`` for anything else."""
    return columns.map_values(
        read_source(spark, source_dir, "collaterals"), "type", layers.COLLATERAL_TYPE_CODES, layers.UNKNOWN_TYPE
    )


def credit_amounts_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits with amount and balance rounded to cents, ties away from zero."""
    return columns.round_columns(read_source(spark, source_dir, "credits"), ["amount", "balance"], 2)


def hashed_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers with SHA-256 digests of name and address beside the clear columns."""
    return columns.mask_hash(read_source(spark, source_dir, "borrowers"), ["name", "address"])


def stamped_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers with ``ingestion_date`` replaced by the as-of time."""
    return columns.stamp_ingestion(read_source(spark, source_dir, "borrowers"), DEFAULT_AS_OF)


def borrower_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client id, name and address of every borrower row, in that order."""
    return columns.retain_columns(read_source(spark, source_dir, "borrowers"), ["client_id", "name", "address"])


# Filters --------------------------------------------------------------------------------


def named_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrower rows with a key and a name (NULLs dropped)."""
    return filters.filter_not_null(read_source(spark, source_dir, "borrowers"), ["client_id", "name"])


def borrowers_with_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrower rows whose name and address are not empty."""
    return filters.filter_not_empty(read_source(spark, source_dir, "borrowers"), ["name", "address"])


def borrowers_with_listed_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrower rows whose gender and segment are among the listed codes."""
    return filters.filter_allowed_values(
        read_source(spark, source_dir, "borrowers"), {"gender": [0, 1], "corporate": layers.ALLOWED_SEGMENTS}
    )


# Aggregates, joins and derived metrics over the refined plans ---------------------------


def client_loan_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aggregate_client_loans(refined_source(spark, source_dir, "refined_clients"))


def collateral_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aggregate_collaterals(refined_source(spark, source_dir, "refined_collaterals"))


def credit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aggregate_credits(refined_source(spark, source_dir, "refined_credits"))


def exposure_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aggregate_exposure(refined_source(spark, source_dir, "refined_credits"))


def portfolio_collateral_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aggregate_collaterals(
        refined_source(spark, source_dir, "refined_collaterals"), count_name="collateral_diversification_index"
    )


def market_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aggregate_market(refined_source(spark, source_dir, "refined_market"))


def exposure_with_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.join_clients(exposure_totals(spark, source_dir), refined_source(spark, source_dir, "refined_clients"))


def exposure_with_collateral(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.join_collateral_totals(
        exposure_with_clients(spark, source_dir), refined_source(spark, source_dir, "refined_collaterals")
    )


def client_loan_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.client_loan_ratio(client_loan_totals(spark, source_dir))


def client_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.client_risk_flag(client_loan_ratios(spark, source_dir))


def collateral_diversification(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.diversification_index(collateral_totals(spark, source_dir))


def credit_default_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.default_flag(credit_totals(spark, source_dir))


def market_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.volatility_index(market_totals(spark, source_dir))


def _portfolio_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.portfolio_metrics(exposure_with_collateral(spark, source_dir))


def portfolio_debt_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount lent over income per portfolio row."""
    return _portfolio_metrics(spark, source_dir).select(
        "client_id", "name", "income", "total_loan_amount", "debt_to_income_ratio"
    )


def portfolio_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collateral value over outstanding balance per portfolio row."""
    return _portfolio_metrics(spark, source_dir).select(
        "client_id", "total_collateral_value", "total_balance", "collateral_coverage_ratio"
    )


def portfolio_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The high-risk flag per portfolio row, with both ratios that set it."""
    return _portfolio_metrics(spark, source_dir).select(
        "client_id", "debt_to_income_ratio", "collateral_coverage_ratio", "high_risk_flag"
    )


# Rule checks ----------------------------------------------------------------------------


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each raw source; an empty source is an error."""
    rows = []
    for name in ["borrowers", "collaterals", "credits", "market_ticks"]:
        df = read_source(spark, source_dir, name)
        total = df.count()
        if total == 0:
            raise EmptyTableError(f"{name}: the source is empty")
        rows.append((name, total))
    return spark.createDataFrame(rows, "table_name string, total_rows bigint")


def feed_violation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-write rule counts of the parsed feed, self-referencing repeat rule included; never raises."""
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE)).get("parsed_credit_feed", [])
    parsed = layers.parsed_frame("parsed_credit_feed", read_source(spark, source_dir, "credit_feed"), DEFAULT_AS_OF)
    return report_frame(spark, count_violations(parsed, "parsed_credit_feed", rules, allow_empty=True))


def parsed_credits_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule report of the parsed credits plan; raises when a ``fail`` rule has bad rows."""
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE)).get("parsed_credits", [])
    parsed = layers.parsed_frame("parsed_credits", read_source(spark, source_dir, "credits"), DEFAULT_AS_OF)
    return report_frame(spark, run_validations(parsed, "parsed_credits", rules))


# Composition ----------------------------------------------------------------------------


def parsed_credits_by_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed credits plan from its declared step list, without writing it."""
    return apply_steps(read_source(spark, source_dir, "credits"), layers.PARSED_STEPS["parsed_credits"], DEFAULT_AS_OF)


def portfolio_by_custom_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credit portfolio as a user transform over refined credits and named side tables."""
    return custom_transform(
        refined_source(spark, source_dir, "refined_credits"),
        marts.credit_portfolio,
        client=refined_source(spark, source_dir, "refined_clients"),
        collaterals=refined_source(spark, source_dir, "refined_collaterals"),
    )


# Reference SQL (DuckDB) over the raw sources, used to test these blocks.
_T = layers.AS_OF_SQL
_UTC_PARTS = """CAST(year(timezone('UTC', ingestion_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', ingestion_date)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', ingestion_date)) AS INTEGER) AS day"""

SCAN_CREDITS_SQL = "SELECT * FROM credits"
NAMED_INPUT_ROWS_SQL = (
    "SELECT 'client' AS alias, count(*) AS rows FROM borrowers UNION ALL SELECT 'collaterals', count(*) FROM collaterals"
)
MARKET_WITH_DATE_PARTS_SQL = f"SELECT *, {_UTC_PARTS} FROM market_ticks"
MARKET_PARTITIONED_WRITE_SQL = MARKET_WITH_DATE_PARTS_SQL
MARKET_PARTITIONED_SCAN_SQL = MARKET_WITH_DATE_PARTS_SQL
CREDITS_PARQUET_COPY_SQL = SCAN_CREDITS_SQL

FEED_KEYS_AS_INT_SQL = f"""
SELECT {layers.sql_text_int('credit_id')} AS credit_id, {layers.sql_text_int('client_id')} AS client_id,
       amount, balance, {layers.sql_text_int('status')} AS status, ingestion_date
FROM credit_feed
"""
FEED_AMOUNTS_AS_DOUBLE_SQL = """
SELECT credit_id, client_id, TRY_CAST(trim(amount) AS DOUBLE) AS amount, TRY_CAST(trim(balance) AS DOUBLE) AS balance,
       status, ingestion_date
FROM credit_feed
"""
COLLATERAL_TYPE_CODES_SQL = """
SELECT collateral_id, client_id,
       CASE type WHEN 'Mortgage Registration' THEN 'mortgage_registration' WHEN 'Lombard Loans' THEN 'lombard_loans'
                 WHEN 'Company Equipment' THEN 'company_equipment'
                 WHEN 'Cash Savings/Deposits' THEN 'cash_savings/deposits' ELSE 'Unknown' END AS type,
       value, ingestion_date
FROM collaterals
"""
CREDIT_AMOUNTS_ROUNDED_SQL = f"""
SELECT credit_id, client_id, {layers.sql_round2('amount')} AS amount, {layers.sql_round2('balance')} AS balance,
       status, ingestion_date
FROM credits
"""
HASHED_BORROWERS_SQL = "SELECT *, sha256(name) AS name_masked, sha256(address) AS address_masked FROM borrowers"
STAMPED_BORROWERS_SQL = f"SELECT * REPLACE ({_T} AS ingestion_date) FROM borrowers"
BORROWER_CONTACTS_SQL = "SELECT client_id, name, address FROM borrowers"
NAMED_BORROWERS_SQL = "SELECT * FROM borrowers WHERE client_id IS NOT NULL AND name IS NOT NULL"
BORROWERS_WITH_TEXT_SQL = "SELECT * FROM borrowers WHERE name <> '' AND address <> ''"
BORROWERS_WITH_LISTED_CODES_SQL = (
    "SELECT * FROM borrowers WHERE gender IN (0, 1) AND corporate IN ('Retail', 'SME', 'Corporate', 'Other')"
)

CLIENT_LOAN_TOTALS_SQL = f"""
SELECT client_id, name, income, CAST(sum(loan_count) AS BIGINT) AS total_loans, avg(loan_count) AS average_loan_count
FROM ({layers.REFINED_CLIENTS_SQL}) AS c GROUP BY client_id, name, income
"""
COLLATERAL_TOTALS_SQL = f"""
SELECT client_id, sum(value) AS total_collateral_value, count(DISTINCT type) AS num_collateral_types
FROM ({layers.REFINED_COLLATERALS_SQL}) AS c GROUP BY client_id
"""
CREDIT_TOTALS_SQL = f"""
SELECT client_id, sum(amount) AS total_amount, avg(amount) AS average_payment
FROM ({layers.REFINED_CREDITS_SQL}) AS c GROUP BY client_id
"""
EXPOSURE_TOTALS_SQL = f"""
SELECT client_id, sum(amount) AS total_loan_amount, avg(amount) AS average_loan_amount, max(amount) AS max_loan_amount,
       sum(balance) AS total_balance, count(DISTINCT status) AS loan_status_count
FROM ({layers.REFINED_CREDITS_SQL}) AS c GROUP BY client_id
"""
PORTFOLIO_COLLATERAL_TOTALS_SQL = f"""
SELECT client_id, sum(value) AS total_collateral_value, count(DISTINCT type) AS collateral_diversification_index
FROM ({layers.REFINED_COLLATERALS_SQL}) AS c GROUP BY client_id
"""
MARKET_TOTALS_SQL = f"""
SELECT symbol, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price, avg(change_pct) AS avg_change_pct
FROM ({layers.REFINED_MARKET_SQL}) AS m GROUP BY symbol
"""
EXPOSURE_WITH_CLIENTS_SQL = f"""
SELECT e.*, c.name, c.income
FROM ({EXPOSURE_TOTALS_SQL}) AS e LEFT JOIN ({layers.REFINED_CLIENTS_SQL}) AS c ON e.client_id = c.client_id
"""
EXPOSURE_WITH_COLLATERAL_SQL = f"""
SELECT j.*, v.total_collateral_value, v.collateral_diversification_index
FROM ({EXPOSURE_WITH_CLIENTS_SQL}) AS j LEFT JOIN ({PORTFOLIO_COLLATERAL_TOTALS_SQL}) AS v ON j.client_id = v.client_id
"""
CLIENT_LOAN_RATIOS_SQL = f"SELECT *, total_loans / NULLIF(income, 0) AS debt_to_income_ratio FROM ({CLIENT_LOAN_TOTALS_SQL}) AS t"
CLIENT_RISK_FLAGS_SQL = (
    f"SELECT *, CASE WHEN debt_to_income_ratio > 1 THEN 1 ELSE 0 END AS high_risk_flag FROM ({CLIENT_LOAN_RATIOS_SQL}) AS r"
)
COLLATERAL_DIVERSIFICATION_SQL = f"""
SELECT *, num_collateral_types / NULLIF(total_collateral_value, 0) AS collateral_diversification_index
FROM ({COLLATERAL_TOTALS_SQL}) AS t
"""
CREDIT_DEFAULT_FLAGS_SQL = f"SELECT *, CAST(total_amount > 10000 AS INTEGER) AS default_flag FROM ({CREDIT_TOTALS_SQL}) AS t"
MARKET_VOLATILITY_SQL = f"SELECT *, max_price - min_price AS volatility_index FROM ({MARKET_TOTALS_SQL}) AS t"
PORTFOLIO_DEBT_RATIOS_SQL = f"""
SELECT client_id, name, income, total_loan_amount, debt_to_income_ratio FROM ({marts.PORTFOLIO_ROWS_SQL}) AS p
"""
PORTFOLIO_COVERAGE_SQL = f"""
SELECT client_id, total_collateral_value, total_balance, collateral_coverage_ratio FROM ({marts.PORTFOLIO_ROWS_SQL}) AS p
"""
PORTFOLIO_RISK_FLAGS_SQL = f"""
SELECT client_id, debt_to_income_ratio, collateral_coverage_ratio, high_risk_flag FROM ({marts.PORTFOLIO_ROWS_SQL}) AS p
"""
SOURCE_ROW_COUNTS_SQL = """
SELECT 'borrowers' AS table_name, count(*) AS total_rows FROM borrowers
UNION ALL SELECT 'collaterals', count(*) FROM collaterals
UNION ALL SELECT 'credits', count(*) FROM credits
UNION ALL SELECT 'market_ticks', count(*) FROM market_ticks
"""
PARSED_CREDITS_BY_STEPS_SQL = f"""
SELECT credit_id, client_id, amount, balance, status, ingestion_date FROM ({layers.PARSED_CREDITS_SQL}) AS p
"""
PORTFOLIO_BY_CUSTOM_TRANSFORM_SQL = f"""
SELECT client_id, name, total_loan_amount, total_balance, average_loan_amount, max_loan_amount, total_collateral_value,
       collateral_diversification_index, debt_to_income_ratio, collateral_coverage_ratio, high_risk_flag
FROM ({marts.PORTFOLIO_ROWS_SQL}) AS p
"""

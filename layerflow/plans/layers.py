"""The parsed and refined layers, declared as step lists.

Parsed tables type the raw loads, stamp the job's as-of time and mask or
recode; refined tables drop rows with missing keys, empty text or unlisted
codes.  A step is ``(operator name, arguments)``: a list is positional, a
mapping is keywords, exactly as a table spec read from YAML or JSON would give
it.  :func:`layerflow.plans.jobs.apply_steps` runs a list in order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from layerflow.operators import columns, filters

# Parsed recode of collateral labels to type codes (exact, case- and space-sensitive).
COLLATERAL_TYPE_CODES = {
    "Mortgage Registration": "mortgage_registration",
    "Lombard Loans": "lombard_loans",
    "Company Equipment": "company_equipment",
    "Cash Savings/Deposits": "cash_savings/deposits",
}
UNKNOWN_TYPE = "Unknown"

# Client segments the refined layer keeps (exact text).
ALLOWED_SEGMENTS = ["Retail", "SME", "Corporate", "Other"]

# Operators a step list may name.
STEP_FUNCTIONS = {
    "parse_int": columns.parse_int,
    "parse_float": columns.parse_float,
    "rename_columns": columns.rename_columns,
    "map_values": columns.map_values,
    "round_columns": columns.round_columns,
    "mask_columns": columns.mask_columns,
    "mask_hash": columns.mask_hash,
    "mask_partial": columns.mask_partial,
    "stamp_ingestion": columns.stamp_ingestion,
    "retain_columns": columns.retain_columns,
    "drop_columns": columns.drop_columns,
    "cast_columns": columns.cast_columns,
    "filter_not_null": filters.filter_not_null,
    "filter_not_empty": filters.filter_not_empty,
    "filter_allowed_values": filters.filter_allowed_values,
    "filter_positive": filters.filter_positive,
    "filter_within_reference": filters.filter_within_reference,
}

PARSED_STEPS: dict[str, list[tuple[str, object]]] = {
    "parsed_clients": [
        ("parse_int", [["client_id", "age", "loan_count", "gender", "income"]]),
        ("stamp_ingestion", []),
        ("mask_columns", {"columns": ["name", "address"], "method": "hash"}),
    ],
    "parsed_collaterals": [
        ("parse_int", [["collateral_id", "client_id"]]),
        ("stamp_ingestion", []),
        ("map_values", {"column": "type", "mapping_dict": COLLATERAL_TYPE_CODES, "default": UNKNOWN_TYPE}),
    ],
    "parsed_credits": [
        ("parse_int", [["credit_id", "client_id", "status"]]),
        ("parse_float", [["amount", "balance"]]),
        ("round_columns", {"columns": ["amount", "balance"], "decimals": 2}),
        ("stamp_ingestion", []),
    ],
    "parsed_market": [
        ("parse_int", [["market_id"]]),
        ("stamp_ingestion", []),
        ("parse_float", [["price", "change_pct"]]),
        ("round_columns", {"columns": ["price", "change_pct"], "decimals": 2}),
    ],
    "parsed_credit_feed": [
        ("parse_int", [["credit_id", "client_id", "status"]]),
        ("parse_float", [["amount", "balance"]]),
        ("round_columns", {"columns": ["amount", "balance"], "decimals": 2}),
        ("stamp_ingestion", []),
    ],
}

REFINED_STEPS: dict[str, list[tuple[str, object]]] = {
    "refined_clients": [
        ("filter_not_null", [["client_id", "name"]]),
        ("filter_not_empty", [["name", "address"]]),
        ("filter_allowed_values", {"column_rules": {"gender": [0, 1], "corporate": ALLOWED_SEGMENTS}}),
    ],
    "refined_collaterals": [
        ("filter_not_null", [["collateral_id", "client_id"]]),
        ("filter_allowed_values", {"column_rules": {"type": list(COLLATERAL_TYPE_CODES.values())}}),
    ],
    "refined_credits": [
        ("filter_not_null", [["credit_id", "client_id"]]),
        ("filter_allowed_values", {"column_rules": {"status": [0, 1]}}),
    ],
    "refined_market": [
        ("filter_not_null", [["market_id", "symbol"]]),
        ("filter_not_empty", [["symbol"]]),
    ],
}

# Source table each parsed table reads, and parsed table each refined table reads.
PARSED_SOURCE = {
    "parsed_clients": "borrowers",
    "parsed_collaterals": "collaterals",
    "parsed_credits": "credits",
    "parsed_market": "market_ticks",
    "parsed_credit_feed": "credit_feed",
}
REFINED_INPUT = {
    "refined_clients": "parsed_clients",
    "refined_collaterals": "parsed_collaterals",
    "refined_credits": "parsed_credits",
    "refined_market": "parsed_market",
}


def parsed_frame(name: str, source: DataFrame, as_of: _dt.datetime | None) -> DataFrame:
    """The parsed table ``name`` as a lazy plan over its raw source."""
    from layerflow.plans.jobs import apply_steps

    return apply_steps(source, PARSED_STEPS[name], as_of=as_of)


def refined_frame(name: str, parsed: DataFrame) -> DataFrame:
    """The refined table ``name`` as a lazy plan over its parsed table."""
    from layerflow.plans.jobs import apply_steps

    return apply_steps(parsed, REFINED_STEPS[name])


# Reference SQL (DuckDB) over the raw sources registered as views under their
# names, used to test the layer plans.  The as-of time is the one the ready-made
# table jobs stamp.  Rounding goes through decimal text, which rounds ties away
# from zero on the printed value, as Spark's ``round`` does.
AS_OF_SQL = "TIMESTAMPTZ '2026-10-31 00:00:00+00'"
AS_OF_PARTS_SQL = "CAST(2026 AS INTEGER) AS year, CAST(10 AS INTEGER) AS month, CAST(31 AS INTEGER) AS day"


def sql_int(column: str) -> str:
    return f"TRY_CAST(trunc({column}) AS INTEGER)"


def sql_round2(expr: str) -> str:
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) END"
    )


def sql_text_int(column: str) -> str:
    t = f"trim({column})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]*\\.[0-9]*$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"COALESCE(NULLIF(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) "
        f"WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"
    )


PARSED_CLIENTS_SQL = f"""
SELECT {sql_int('client_id')} AS client_id, name, {sql_int('age')} AS age, {sql_int('gender')} AS gender,
       address, corporate, {sql_int('income')} AS income, {sql_int('loan_count')} AS loan_count,
       {AS_OF_SQL} AS ingestion_date, sha256(name) AS name_masked, sha256(address) AS address_masked,
       {AS_OF_PARTS_SQL}
FROM borrowers
"""

PARSED_COLLATERALS_SQL = f"""
SELECT {sql_int('collateral_id')} AS collateral_id, {sql_int('client_id')} AS client_id,
       CASE type WHEN 'Mortgage Registration' THEN 'mortgage_registration'
                 WHEN 'Lombard Loans' THEN 'lombard_loans'
                 WHEN 'Company Equipment' THEN 'company_equipment'
                 WHEN 'Cash Savings/Deposits' THEN 'cash_savings/deposits'
                 ELSE 'Unknown' END AS type,
       value, {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM collaterals
"""

PARSED_CREDITS_SQL = f"""
SELECT {sql_int('credit_id')} AS credit_id, {sql_int('client_id')} AS client_id,
       {sql_round2('amount')} AS amount, {sql_round2('balance')} AS balance, {sql_int('status')} AS status,
       {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM credits
"""

PARSED_MARKET_SQL = f"""
SELECT {sql_int('market_id')} AS market_id, symbol, {sql_round2('price')} AS price,
       {sql_round2('change_pct')} AS change_pct, {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM market_ticks
"""

PARSED_CREDIT_FEED_SQL = f"""
SELECT {sql_text_int('credit_id')} AS credit_id, {sql_text_int('client_id')} AS client_id,
       {sql_round2('TRY_CAST(trim(amount) AS DOUBLE)')} AS amount,
       {sql_round2('TRY_CAST(trim(balance) AS DOUBLE)')} AS balance,
       {sql_text_int('status')} AS status, {AS_OF_SQL} AS ingestion_date, {AS_OF_PARTS_SQL}
FROM credit_feed
"""

REFINED_CLIENTS_SQL = f"""
SELECT * FROM ({PARSED_CLIENTS_SQL}) AS p
WHERE client_id IS NOT NULL AND name IS NOT NULL AND name <> '' AND address <> ''
  AND gender IN (0, 1) AND corporate IN ('Retail', 'SME', 'Corporate', 'Other')
"""

REFINED_COLLATERALS_SQL = f"""
SELECT * FROM ({PARSED_COLLATERALS_SQL}) AS p
WHERE collateral_id IS NOT NULL AND client_id IS NOT NULL
  AND type IN ('mortgage_registration', 'lombard_loans', 'company_equipment', 'cash_savings/deposits')
"""

REFINED_CREDITS_SQL = f"""
SELECT * FROM ({PARSED_CREDITS_SQL}) AS p
WHERE credit_id IS NOT NULL AND client_id IS NOT NULL AND status IN (0, 1)
"""

REFINED_MARKET_SQL = f"""
SELECT * FROM ({PARSED_MARKET_SQL}) AS p
WHERE market_id IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
"""

"""Streaming jobs over loan loads: typing into the parsed table, current exposure
per borrower, and running rule counts.

Each job reads a landing folder of credit loads as a stream and keeps its
progress and state in a checkpoint folder, so it can be stopped and resumed
at any point without losing or repeating rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.latest import latest_per_key
from layerflow.operators.quality import Rule, count_violations, enforce, load_rules
from layerflow.plans.history import CREDIT_ORDER
from layerflow.plans.jobs import apply_steps
from layerflow.plans.transforms import CREDIT_TYPING
from layerflow.sources.schemas import RULES_TABLE, SOURCE_SCHEMAS, read_source
from layerflow.sources.storage import PARTITION_COLUMNS, add_date_partitions, new_run_dir, read_table
from layerflow.sources.versions import read_current
from layerflow.streaming.runner import (
    compact,
    exact_file,
    log_folder,
    read_stream,
    replace_snapshot,
    run_available,
    write_batch,
)

PARSED_CREDIT_COLUMNS = [
    "credit_id", "client_id", "amount", "balance", "status", "ingestion_date", "year", "month", "day",
]


# Typed credits into a day-partitioned table ---------------------------------------------

def parse_credits_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    rules: Sequence[Rule],
    max_files_per_trigger: int | None = None,
) -> None:
    """Type credit loads as they land and append them to a table partitioned by load day.

    Rows keep their load time, so late rows land in their own day.  Every
    micro-batch is checked against ``rules`` first; its counts are kept in
    ``<table>_rule_counts`` and a violated ``fail`` rule stops the stream
    before the batch is written.
    """
    stream = read_stream(spark, landing, SOURCE_SCHEMAS["credits"], max_files_per_trigger)
    typed = add_date_partitions(apply_steps(stream, CREDIT_TYPING))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            report = count_violations(batch, "parsed_credits", rules, stage=f"batch {batch_id}", allow_empty=True)
            counts = batch.sparkSession.createDataFrame(
                [(r["position"], r["rule_name"], r["severity"], r["failed_rows"], r["total_rows"]) for r in report],
                "position int, rule_name string, severity string, failed_rows bigint, total_rows bigint",
            )
            write_batch(counts, batch_id, f"{table}_rule_counts")
            enforce(report)
            write_batch(batch, batch_id, table, PARTITION_COLUMNS)
        finally:
            batch.unpersist()

    run_available(typed.writeStream.foreachBatch(handle), checkpoint)


def stream_parsed_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-parsed-credits")
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE)).get("parsed_credits", [])
    parse_credits_stream(spark, exact_file(source_dir, "credits"), f"{run}/table", f"{run}/checkpoint", rules)
    return read_table(spark, f"{run}/table").select(*PARSED_CREDIT_COLUMNS)


# Current exposure per borrower ----------------------------------------------------------

def credit_exposure_stream(
    spark: SparkSession, landing: str, log: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the latest state of every loan in streaming state; log each batch's changed loans.

    The streaming aggregate is keyed by ``credit_id`` (a loan has few versions),
    so a borrower holding a tenth of all loans never becomes one hot state key.
    :func:`compact_loans` reduces the log to one row per loan.
    """
    loans = f"{log_folder(spark, log)}/loans"
    stream = read_stream(spark, landing, SOURCE_SCHEMAS["credits"], max_files_per_trigger)
    latest = latest_per_key(stream, "credit_id", CREDIT_ORDER)
    run_available(
        latest.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, i, loans)), checkpoint
    )


def compact_loans(spark: SparkSession, log: str) -> None:
    """Keep only the latest state of every loan in a log; run it between runs of the stream."""
    compact(spark, log, {"loans": lambda loans: latest_per_key(loans, "credit_id", CREDIT_ORDER)})


def exposure_from_log(spark: SparkSession, log: str) -> DataFrame:
    """Per borrower: current loans and the sums of their latest amounts and balances."""
    loans = read_table(spark, f"{log_folder(spark, log)}/loans").drop("batch_id")
    current = latest_per_key(loans, "credit_id", CREDIT_ORDER)
    return current.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").alias("total_amount"),
        F.sum("balance").alias("total_balance"),
    )


def stream_credit_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-credit-exposure")
    credit_exposure_stream(spark, exact_file(source_dir, "credits"), f"{run}/loans", f"{run}/checkpoint")
    return exposure_from_log(spark, f"{run}/loans")


# Running rule counts --------------------------------------------------------------------

def rule_counts_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    rules: Sequence[Rule],
    max_files_per_trigger: int | None = None,
) -> None:
    """Running counts of bad rows per rule, and of all rows, over the raw stream.

    One global streaming aggregate of ``count_if`` per rule; its state is a
    handful of counters, whatever the stream's size. A rule that queries tables
    can't be counted on a stream and raises ``ValueError``.
    """
    querying = [rule.name for rule in rules if re.search(r"\(\s*(select|with|from|table|values)\b", rule.condition, re.IGNORECASE)]
    if querying:
        raise ValueError(f"rules with subqueries can't be counted on a stream: {', '.join(querying)}")
    stream = read_stream(spark, landing, SOURCE_SCHEMAS["credits"], max_files_per_trigger)
    counts = stream.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.expr(rule.condition)).alias(f"rule_{i}") for i, rule in enumerate(rules)],
    )
    run_available(counts.writeStream.outputMode("complete").foreachBatch(replace_snapshot(table)), checkpoint)


def rule_report(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Reshape the one-row counters into one row per rule."""
    entries = [
        F.struct(
            F.lit(rule.position).cast("int").alias("position"),
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.severity).alias("severity"),
            F.col(f"rule_{i}").cast("bigint").alias("failed_rows"),
            F.col("total_rows").cast("bigint").alias("total_rows"),
        )
        for i, rule in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def stream_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-rule-counts")
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE)).get("parsed_credits", [])
    rule_counts_stream(spark, exact_file(source_dir, "credits"), f"{run}/counts", f"{run}/checkpoint", rules)
    return rule_report(read_current(spark, f"{run}/counts"), rules)


# Reference SQL (DuckDB) of the final results over the whole credits table.
STREAM_PARSED_CREDITS_SQL = """
SELECT TRY_CAST(trunc(credit_id) AS INTEGER) AS credit_id, TRY_CAST(trunc(client_id) AS INTEGER) AS client_id,
       CASE WHEN isnan(amount) OR isinf(amount) THEN amount
            ELSE CAST(ROUND(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS amount,
       CASE WHEN isnan(balance) OR isinf(balance) THEN balance
            ELSE CAST(ROUND(CAST(CAST(balance AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS balance,
       TRY_CAST(trunc(status) AS INTEGER) AS status, ingestion_date,
       CAST(year(timezone('UTC', ingestion_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', ingestion_date)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', ingestion_date)) AS INTEGER) AS day
FROM credits
"""

STREAM_CREDIT_EXPOSURE_SQL = """
SELECT client_id, count(*) AS loans, sum(amount) AS total_amount, sum(balance) AS total_balance
FROM (SELECT *, row_number() OVER (PARTITION BY credit_id ORDER BY ingestion_date DESC NULLS LAST,
        balance DESC NULLS LAST, status DESC NULLS LAST, client_id DESC NULLS LAST, amount DESC NULLS LAST) AS rn
      FROM credits) AS l
WHERE rn = 1 GROUP BY client_id
"""

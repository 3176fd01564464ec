"""What was known at the time: loans with the client record that was valid when each was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.plans.servicing import client_history_frame
from layerflow.sources.schemas import read_source

RECORD_FACTS = ["name", "corporate", "income", "loan_count"]
# Loan rows of one borrower that a task may get.
TASK_ROWS = 1_000_000


def loans_with_records(credits: DataFrame, borrowers: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Every distinct loan row with the client record that was valid at its ``ingestion_date``.

    Loan rows without a record at that time, or of unknown clients, stay with NULL facts; a
    later record is never used instead. The loans of a borrower with more than ``task_rows``
    rows are dealt over several tasks, each with a copy of that borrower's few records. The
    list of such borrowers is sent to every task; it has at most one entry per ``task_rows``
    loan rows.
    """
    history = client_history_frame(borrowers).select(
        F.col("client_id").cast("bigint").alias("_client"), *RECORD_FACTS, F.col("valid_from").alias("record_from"), "valid_to"
    )
    rows = credits.groupBy(F.col("client_id").cast("bigint").alias("_owner")).agg(F.count(F.lit(1)).alias("n"))
    large = F.broadcast(rows.where(F.col("n") > task_rows).select("_owner", F.ceil(F.col("n") / task_rows).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    loans = (
        credits.distinct()
        .join(large, F.col("client_id").cast("bigint") == F.col("_owner"), "left")
        .withColumn("_part", F.pmod(F.xxhash64("credit_id", "ingestion_date"), parts).cast("int"))
    )
    records = history.join(large, F.col("_client") == F.col("_owner"), "left").withColumn(
        "_part_of", F.explode(F.sequence(F.lit(0), parts - 1))
    )
    valid = (
        (F.col("client_id").cast("bigint") == F.col("_client"))
        & (F.col("_part") == F.col("_part_of"))
        & (F.col("record_from") <= F.col("ingestion_date"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ingestion_date")))
    )
    return loans.drop("_owner", "_parts").join(records.drop("_owner", "_parts"), valid, "left").select(
        *credits.columns, *RECORD_FACTS, "record_from", F.try_divide("amount", "income").alias("amount_to_income")
    )


def client_at_loan_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was on record about the borrower when each loan was granted or restated."""
    return loans_with_records(read_source(spark, source_dir, "credits"), read_source(spark, source_dir, "borrowers"))


# Reference SQL (DuckDB): the latest record by then, found anew for every loan row.
CLIENT_AT_LOAN_TIME_SQL = """
WITH loads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id, ingestion_date ORDER BY income DESC NULLS LAST, loan_count DESC NULLS LAST,
      address DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST, corporate DESC NULLS LAST) AS rn
    FROM borrowers) AS b WHERE rn = 1),
facts AS (SELECT *, (name, age, gender, address, corporate, income, loan_count) AS f FROM loads),
starts AS (
  SELECT *, f IS DISTINCT FROM lag(f) OVER w OR row_number() OVER w = 1 AS starts FROM facts
  WINDOW w AS (PARTITION BY client_id ORDER BY ingestion_date)),
c AS (SELECT row_number() OVER () AS loan_row, * FROM (SELECT DISTINCT * FROM credits) AS d),
m AS (
  SELECT c.loan_row, max(s.ingestion_date) AS record_from
  FROM c JOIN starts AS s ON c.client_id = s.client_id AND s.starts AND s.ingestion_date <= c.ingestion_date GROUP BY c.loan_row)
SELECT c.credit_id, c.client_id, c.amount, c.balance, c.status, c.ingestion_date, s.name, s.corporate, s.income, s.loan_count,
       m.record_from, c.amount / NULLIF(s.income, 0) AS amount_to_income
FROM c LEFT JOIN m ON c.loan_row = m.loan_row
       LEFT JOIN starts AS s ON s.client_id = c.client_id AND s.ingestion_date = m.record_from
"""

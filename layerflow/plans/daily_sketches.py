"""How many different borrowers had loans loaded in any period, from one small summary per day.

A summary holds the number of rows of a day and a distinct-count sketch of its borrowers, whose
size has a limit. Sketches of several days merge into one, so a borrower with loans on many
days counts once, and no period needs the loads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.time import utc_date
from layerflow.sources.schemas import read_source
from layerflow.sources.storage import gathered_by, new_run_dir, read_table

# 2^16 registers: a standard error of about 0.4%, in at most 64 KB a day.
PRECISION = 16


def store_daily_summaries(credits: DataFrame, path: str) -> None:
    """Summarise every UTC load day in ``credits`` and replace the stored summaries of just these days.

    ``credits`` has to hold all rows of its days; pass a day again when late rows of it arrive.
    """
    days = credits.groupBy(utc_date(F.col("ingestion_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("client_id", PRECISION).alias("borrowers")
    )
    gathered_by(days, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def borrowers_between(summaries: DataFrame) -> DataFrame:
    """Rows and estimated distinct borrowers of every period between two summarised days, both included."""
    days = summaries.where("day IS NOT NULL")
    periods = days.select(F.col("day").alias("from_day")).join(days.withColumnRenamed("day", "to_day"), F.col("from_day") <= F.col("to_day"))
    so_far = Window.partitionBy("from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select(
        "from_day",
        "to_day",
        F.sum("rows").over(so_far).alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("borrowers").over(so_far)).cast("double").alias("borrowers"),
    )


def borrowers_in_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise all load days, then estimate the borrowers of every period from the summaries alone."""
    path = new_run_dir(spark, "daily-borrowers")
    store_daily_summaries(read_source(spark, source_dir, "credits"), path)
    return borrowers_between(read_table(spark, path))

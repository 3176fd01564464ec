"""Streaming jobs over market quotes: running per-symbol statistics, hourly
windows and exactly-once de-duplication.

Re-delivered quotes are identical rows with the same load time, so a copy
always falls on the same load day as its original.  De-duplication therefore
needs no unbounded in-memory state: each micro-batch first drops copies within
itself with a batch ``distinct`` (a hash aggregate combined map-side, so a
group of copies holding a third of a batch never lands whole on one task),
then drops quotes already stored for the load days it touches (an anti join
reading only those day partitions).  Writes replace the batch's own
``batch_id`` partition, so a replayed batch neither loses nor repeats rows,
and no quote is ever dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.text import normal_symbol
from layerflow.functions.time import utc_date
from layerflow.plans import layers, marts
from layerflow.plans.jobs import DEFAULT_AS_OF
from layerflow.sources.schemas import SOURCE_SCHEMAS
from layerflow.sources.storage import new_run_dir, read_table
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

QUOTE_KEY = ["market_id", "ingestion_date", "load_day"]
LATENESS_DAYS = 31


def new_quotes(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Quotes of a micro-batch that are neither repeated within it nor stored by earlier batches."""
    spark = batch.sparkSession
    unique = batch.distinct().withColumn("load_day", utc_date(F.col("ingestion_date")))
    days = [r.load_day for r in unique.select("load_day").distinct().collect()]
    try:
        stored = spark.read.parquet(seen_path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return unique  # nothing stored yet
    earlier = stored.where(F.col("load_day").isin(days) & (F.col("batch_id") != batch_id)).select(*QUOTE_KEY)
    return unique.join(earlier, QUOTE_KEY, "left_anti")


# Running market insights ----------------------------------------------------------------

def market_insights_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Per-symbol price statistics kept up to date in streaming state.

    Rows are typed and filtered as the parsed and refined market tables do;
    the aggregate state holds one entry per symbol.
    """
    stream = read_stream(spark, landing, SOURCE_SCHEMAS["market_ticks"], max_files_per_trigger)
    refined = layers.refined_frame("refined_market", layers.parsed_frame("parsed_market", stream, DEFAULT_AS_OF))
    stats = marts.market_insights(refined)
    run_available(stats.writeStream.outputMode("complete").foreachBatch(replace_snapshot(table)), checkpoint)


def stream_market_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-market-insights")
    market_insights_stream(spark, exact_file(source_dir, "market_ticks"), f"{run}/table", f"{run}/checkpoint")
    return read_current(spark, f"{run}/table")


# Logs of what each new quote adds --------------------------------------------------------

def log_new_quotes(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    partials: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> None:
    """Log the keys of every micro-batch's new quotes, then the ``partials`` they make.

    ``partials`` gets quotes with a symbol, in normal form.
    """
    log = log_folder(spark, log)
    stream = read_stream(spark, landing, SOURCE_SCHEMAS["market_ticks"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fresh = new_quotes(batch, f"{log}/seen", batch_id).persist()
        try:
            write_batch(fresh.select(*QUOTE_KEY), batch_id, f"{log}/seen", ["load_day"])
            named = fresh.withColumn("symbol", normal_symbol(F.col("symbol"))).where("symbol <> ''")
            write_batch(partials(named), batch_id, f"{log}/windows")
        finally:
            fresh.unpersist()
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def compact_quote_log(spark: SparkSession, log: str, merged: Callable[[DataFrame], DataFrame], lateness_days: int) -> None:
    """Merge the partials of a log and forget quotes seen more than ``lateness_days`` before the newest."""

    def recent(seen: DataFrame) -> DataFrame:
        newest = seen.agg(F.max("load_day")).first()[0]
        return seen.where(F.col("load_day").isNull() | (F.col("load_day") >= F.date_sub(F.lit(newest), lateness_days)))

    compact(spark, log, {"seen": recent, "windows": merged}, ["load_day"])


# Hourly windows -------------------------------------------------------------------------

def hourly_quotes_stream(
    spark: SparkSession, landing: str, log: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Hourly windows per cleaned symbol; late quotes count in their own hour.

    Each micro-batch stores the keys of its new quotes (by load day) and the
    partial window aggregates they make (count, sum, min, max per symbol and
    hour); :func:`hourly_quotes` merges the partials.  Window state is thus on
    storage, not held in memory; :func:`compact_hourly_quotes` bounds it.
    """
    log_new_quotes(spark, landing, log, checkpoint, hourly_partials, max_files_per_trigger)


def hourly_partials(quotes: DataFrame) -> DataFrame:
    """Count, sum, least and greatest price per symbol and hour."""
    window_start = F.window("ingestion_date", "1 hour").start.alias("window_start")
    return quotes.where("price IS NOT NULL").groupBy("symbol", window_start).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("total"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )


def windows_from_log(partials: DataFrame) -> DataFrame:
    """Merge the per-batch partial aggregates into one row per (symbol, hour)."""
    return partials.groupBy("symbol", "window_start").agg(
        F.sum("n").cast("bigint").alias("quotes"),
        (F.sum("total") / F.sum("n")).alias("avg_price"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
    )


def hourly_quotes(spark: SparkSession, log: str) -> DataFrame:
    """The windows that a log holds."""
    return windows_from_log(read_table(spark, f"{log_folder(spark, log)}/windows"))


def compact_hourly_quotes(spark: SparkSession, log: str, lateness_days: int = LATENESS_DAYS) -> None:
    """Merge the partial windows of a log and forget quotes seen more than ``lateness_days`` before the newest.

    Run it between runs of the stream, say once a day. A quote that arrives later than that
    still counts in its hour; only a repeat of one is no longer recognised.
    """

    def merged(partials: DataFrame) -> DataFrame:
        return partials.groupBy("symbol", "window_start").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")
        )

    compact_quote_log(spark, log, merged, lateness_days)


def stream_hourly_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-hourly-quotes")
    hourly_quotes_stream(spark, exact_file(source_dir, "market_ticks"), f"{run}/log", f"{run}/checkpoint")
    compact_hourly_quotes(spark, f"{run}/log")
    return hourly_quotes(spark, f"{run}/log")


# Outages ---------------------------------------------------------------------------------

SILENCE = "24 hours"
# Session windows also join what lies exactly their gap apart, which is a silence already.
SESSION_GAP = "23 hours 59 minutes 59 seconds 999 milliseconds 999 microseconds"


def session_partials(quotes: DataFrame) -> DataFrame:
    """First and last time and number of quotes of every stretch without a silence."""
    return quotes.groupBy("symbol", F.session_window("ingestion_date", SESSION_GAP)).agg(
        F.min("ingestion_date").alias("quoted_from"), F.max("ingestion_date").alias("silent_from"), F.count(F.lit(1)).alias("quotes")
    ).drop("session_window")


def merge_stretches(stretches: DataFrame) -> DataFrame:
    """Join stretches of a symbol that overlap or lie less than a silence apart.

    Quotes that arrive late may fill the gap between two stretches of earlier batches.
    """
    in_order = Window.partitionBy("symbol").orderBy("quoted_from", "silent_from")
    reach = F.max("silent_from").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.col("quoted_from") < reach + F.expr(f"INTERVAL {SILENCE}")
    number = F.sum(F.when(joins, 0).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        stretches.withColumn("stretch", number)
        .groupBy("symbol", "stretch")
        .agg(F.min("quoted_from").alias("quoted_from"), F.max("silent_from").alias("silent_from"), F.sum("quotes").alias("quotes"))
        .drop("stretch")
    )


def quote_stretches_stream(
    spark: SparkSession, landing: str, log: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Log the unbroken stretches of quotes that each micro-batch adds; no quote is dropped for being late."""
    log_new_quotes(spark, landing, log, checkpoint, session_partials, max_files_per_trigger)


def compact_quote_stretches(spark: SparkSession, log: str, lateness_days: int = LATENESS_DAYS) -> None:
    """Merge the stretches of a log and forget old quotes, as :func:`compact_hourly_quotes` does."""
    compact_quote_log(spark, log, merge_stretches, lateness_days)


def quote_outages(spark: SparkSession, log: str) -> DataFrame:
    """Unbroken stretches of quotes per symbol, and until when it was silent afterwards."""
    stretches = merge_stretches(read_table(spark, f"{log_folder(spark, log)}/windows").drop("batch_id"))
    following = F.lead("quoted_from").over(Window.partitionBy("symbol").orderBy("quoted_from"))
    return stretches.select("symbol", "quoted_from", "silent_from", following.alias("silent_until"), "quotes")


def stream_quote_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-quote-outages")
    quote_stretches_stream(spark, exact_file(source_dir, "market_ticks"), f"{run}/log", f"{run}/checkpoint")
    return quote_outages(spark, f"{run}/log")


# Exactly-once de-duplication ------------------------------------------------------------

QUOTE_COLUMNS = ["market_id", "symbol", "price", "change_pct", "ingestion_date"]


def dedupe_quotes_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append each quote once to a table partitioned by load day; the table is the memory of seen quotes."""
    stream = read_stream(spark, landing, SOURCE_SCHEMAS["market_ticks"], max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(new_quotes(batch, table, batch_id), batch_id, table, ["load_day"])
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def stream_dedupe_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-dedupe-quotes")
    dedupe_quotes_stream(spark, exact_file(source_dir, "market_ticks"), f"{run}/table", f"{run}/checkpoint")
    return read_table(spark, f"{run}/table").select(*QUOTE_COLUMNS)


# Reference SQL (DuckDB) of the final results over the whole quotes table.
STREAM_MARKET_INSIGHTS_SQL = """
SELECT symbol, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(change_pct) AS avg_change_pct, max(price) - min(price) AS volatility_index
FROM (SELECT symbol,
             CASE WHEN isnan(price) OR isinf(price) THEN price
                  ELSE CAST(ROUND(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS price,
             CASE WHEN isnan(change_pct) OR isinf(change_pct) THEN change_pct
                  ELSE CAST(ROUND(CAST(CAST(change_pct AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS change_pct
      FROM market_ticks WHERE market_id IS NOT NULL AND symbol IS NOT NULL AND symbol <> '') AS m
GROUP BY symbol
"""

STREAM_HOURLY_QUOTES_SQL = """
SELECT symbol, window_start, count(*) AS quotes, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, price,
             timezone('UTC', date_trunc('hour', timezone('UTC', ingestion_date))) AS window_start
      FROM (SELECT DISTINCT * FROM market_ticks) AS d
      WHERE symbol IS NOT NULL AND price IS NOT NULL) AS q
WHERE symbol <> '' GROUP BY symbol, window_start
"""

STREAM_QUOTE_OUTAGES_SQL = """
WITH q AS (
  SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, ingestion_date
  FROM (SELECT DISTINCT * FROM market_ticks) AS d WHERE symbol IS NOT NULL),
s AS (
  SELECT *, COALESCE(ingestion_date - lag(ingestion_date) OVER (PARTITION BY symbol ORDER BY ingestion_date) >= INTERVAL 24 HOUR, TRUE) AS starts
  FROM q WHERE symbol <> ''),
g AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY symbol ORDER BY ingestion_date) AS stretch FROM s),
r AS (SELECT symbol, min(ingestion_date) AS quoted_from, max(ingestion_date) AS silent_from, count(*) AS quotes FROM g GROUP BY symbol, stretch)
SELECT symbol, quoted_from, silent_from, lead(quoted_from) OVER (PARTITION BY symbol ORDER BY quoted_from) AS silent_until, quotes FROM r
"""

STREAM_DEDUPE_QUOTES_SQL = "SELECT DISTINCT * FROM market_ticks"

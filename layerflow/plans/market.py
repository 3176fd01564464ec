"""Market quote reports: daily statistics, volatility, top movers, rolling
prices and approximate medians per cleaned symbol.

Quotes are de-duplicated on ``market_id`` (re-delivered quotes are identical
rows), symbols are normalised (trimmed, upper-cased) and NULL or empty symbols
are left out.  Windows only ever run over per-symbol daily aggregates, whose
size is bounded by symbols times days, never by the number of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.text import normal_symbol
from layerflow.functions.time import utc_date
from layerflow.sources.schemas import read_source


def clean_quotes(market: DataFrame) -> DataFrame:
    """Unique quotes with a normal symbol and a UTC load day.

    Rows sharing a ``market_id`` are re-deliveries of the same quote, so a
    whole-row ``distinct`` keeps one of each; it plans as a hash aggregate,
    combined map-side.
    """
    return (
        market.distinct()
        .withColumn("symbol", normal_symbol(F.col("symbol")))
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .withColumn("day", utc_date(F.col("ingestion_date")))
    )


def usable_change() -> Column:
    return F.col("change_pct").isNotNull() & ~F.isnan(F.col("change_pct"))


def daily_stats_frame(market: DataFrame) -> DataFrame:
    quotes = clean_quotes(market).where(F.col("price").isNotNull())
    return (
        quotes.groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("price_range", F.col("max_price") - F.col("min_price"))
    )


def market_daily_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_stats_frame(read_source(spark, source_dir, "market_ticks"))


def change_volatility_frame(market: DataFrame, extreme: float = 20.0) -> DataFrame:
    """Sample standard deviation of usable percentage changes per symbol."""
    change = F.when(usable_change(), F.col("change_pct"))
    return clean_quotes(market).groupBy("symbol").agg(
        F.count(change).alias("quotes"),
        F.avg(change).alias("mean_change"),
        F.stddev_samp(change).alias("stddev_change"),
        F.count_if(usable_change() & ((F.col("change_pct") < -extreme) | (F.col("change_pct") > extreme))).alias(
            "extreme_changes"
        ),
    )


def market_change_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_volatility_frame(read_source(spark, source_dir, "market_ticks"))


def top_movers_frame(market: DataFrame, top: int = 5, min_quotes: int = 3) -> DataFrame:
    """Per load day, the ``top`` symbols by mean change among those with enough quotes."""
    per_day = (
        clean_quotes(market)
        .where(usable_change())
        .groupBy("day", "symbol")
        .agg(F.avg("change_pct").alias("mean_change"), F.count(F.lit(1)).alias("quotes"))
        .where(F.col("quotes") >= min_quotes)
    )
    ranking = Window.partitionBy("day").orderBy(F.col("mean_change").desc(), F.col("symbol").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(ranking).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "symbol", "mean_change", "quotes")
    )


def market_top_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_movers_frame(read_source(spark, source_dir, "market_ticks"))


def rolling_price_frame(market: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of each symbol's daily mean price over ``days`` calendar days."""
    daily = daily_stats_frame(market).select("symbol", "day", "avg_price")
    trailing = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_date(F.col("day")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "symbol", "day", "avg_price",
        F.avg("avg_price").over(trailing).alias("rolling_avg_price"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("days_in_window"),
    )


def market_rolling_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_price_frame(read_source(spark, source_dir, "market_ticks"))


def median_price_frame(market: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per symbol from a mergeable quantile sketch.

    The rank error is at most ``quotes / accuracy`` and the value returned is a
    quoted price; a symbol holding a third of all quotes is merged from partial
    sketches, never gathered in one task.
    """
    quotes = clean_quotes(market).where(F.col("price").isNotNull())
    return quotes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def approx_median_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return median_price_frame(read_source(spark, source_dir, "market_ticks"))


def daily_borrowers_frame(credits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct borrowers per UTC load day, and over all days.

    HyperLogLog++ sketches (``approx_count_distinct``) are merged map-side, so
    the cost is one pass whatever the number of borrowers.
    """
    per_day = credits.groupBy(utc_date(F.col("ingestion_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("client_id", rsd).cast("double").alias("distinct_borrowers"),
    )
    overall = credits.agg(F.approx_count_distinct("client_id", rsd).cast("double"))
    return per_day.withColumn("all_days_estimate", overall.scalar())


def approx_daily_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_borrowers_frame(read_source(spark, source_dir, "credits"))


# Reference SQL (DuckDB) over the raw quotes, used to test these plans.
_CLEAN_QUOTES_SQL = """
SELECT market_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, price, change_pct,
       CAST(timezone('UTC', ingestion_date) AS DATE) AS day
FROM (SELECT DISTINCT * FROM market_ticks) AS d
WHERE symbol IS NOT NULL AND upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) <> ''
"""

MARKET_DAILY_STATS_SQL = f"""
SELECT symbol, day, count(*) AS quotes, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS price_range
FROM ({_CLEAN_QUOTES_SQL}) AS q WHERE price IS NOT NULL GROUP BY symbol, day
"""

MARKET_CHANGE_VOLATILITY_SQL = f"""
SELECT symbol, count(c) AS quotes, avg(c) AS mean_change, stddev_samp(c) AS stddev_change,
       count(*) FILTER (WHERE c < -20 OR c > 20) AS extreme_changes
FROM (SELECT symbol, CASE WHEN NOT isnan(change_pct) THEN change_pct END AS c FROM ({_CLEAN_QUOTES_SQL}) AS q) AS u
GROUP BY symbol
"""

MARKET_TOP_MOVERS_SQL = f"""
SELECT day, CAST(rk AS INTEGER) AS rank, symbol, mean_change, quotes FROM (
  SELECT day, symbol, mean_change, quotes,
         row_number() OVER (PARTITION BY day ORDER BY mean_change DESC, symbol ASC) AS rk
  FROM (SELECT day, symbol, avg(change_pct) AS mean_change, count(*) AS quotes
        FROM ({_CLEAN_QUOTES_SQL}) AS q WHERE change_pct IS NOT NULL AND NOT isnan(change_pct)
        GROUP BY day, symbol HAVING count(*) >= 3) AS g) AS r
WHERE rk <= 5
"""

MARKET_ROLLING_PRICE_SQL = f"""
WITH d AS (SELECT symbol, day, avg(price) AS avg_price FROM ({_CLEAN_QUOTES_SQL}) AS q
           WHERE price IS NOT NULL GROUP BY symbol, day)
SELECT a.symbol, a.day, a.avg_price, avg(b.avg_price) AS rolling_avg_price,
       CAST(count(*) AS INTEGER) AS days_in_window
FROM d AS a JOIN d AS b ON a.symbol = b.symbol AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.symbol, a.day, a.avg_price
"""

"""Groups of rows that are connected by links, found over the whole cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.sources.storage import new_run_dir


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for both ends of every link ``(a, b)``; a component is named by its smallest node.

    Each round hangs the larger neighbours of every node below its smallest neighbour, then the
    smaller ones, until all links point at the smallest node of their component. The rounds grow
    with the logarithm of the longest path. Every round is stored in the shared folder. Links
    with a NULL end are ignored.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = _stored(ends.select("a").union(ends.select("b")).distinct().withColumnRenamed("a", "node"))
    now = _stored(ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("l"))
        now = _stored(smaller.select("l.a", F.col("l.low").alias("b")).where("a <> b").distinct())
        before, state = state, now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return nodes.join(now.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))

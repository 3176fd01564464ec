"""Bounded units of work for comparing the members of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.stored import stored


def paired_blocks(members: DataFrame, columns: list[str], size: int) -> DataFrame:
    """``(left, right)`` arrays of members, so that all pairs within a ``family`` meet once.

    ``members`` has a ``family`` and a ``node`` beside ``columns``. A family above ``size`` is
    cut into parts of about that many, which meet pair by pair; smaller families share
    blocks. ``right`` is NULL where a block only meets itself.
    """
    members = stored(members, "members")
    sizes = members.groupBy("family").agg(F.count("*").alias("size"))
    rooms = max(1, members.count() // size)
    parts = F.ceil(F.col("size") / size).cast("int")
    dealt = members.join(sizes, "family").select(
        "family",
        "node",
        *columns,
        F.when(parts > 1, F.pmod(F.xxhash64("node"), parts)).otherwise(0).cast("int").alias("part"),
        F.when(parts > 1, F.xxhash64("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(rooms))).alias("room"),
    )
    blocks = stored(
        dealt.groupBy("room", "part").agg(F.collect_list(F.struct("family", "node", *columns)).alias("left")), "blocks"
    )
    right = blocks.select("room", F.col("part").alias("later"), F.col("left").alias("right"))
    alone = blocks.select("left", F.lit(None).cast(blocks.schema["left"].dataType).alias("right"))
    across = blocks.join(right, "room").where("part < later").select("left", "right")
    return alone.union(across).repartition(rooms + 1)

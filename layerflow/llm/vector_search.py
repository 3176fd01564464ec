"""Approximate nearest neighbours from one small-world graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.small_world import SmallWorld, build, level_lengths, search
from layerflow.llm.stored import stored
from layerflow.llm.vectors import matrix, usable_vectors

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
SHARDS_TOGETHER = 16
BEAM = 160

GRAPH_SCHEMA = "shard int, nodes array<long>, vectors binary, place array<int>, sizes array<int>, links array<int>, neighbours binary"


def _graphs(batches: Iterator[pa.RecordBatch], width: int, longest: float) -> Iterator[pa.RecordBatch]:
    """Build the graph of each shard and lay it out as flat arrays."""
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch.column("members")[row].values
            vectors = matrix(members.field("vector"), width)
            graph = build(level_lengths(vectors, longest))
            values = [
                (batch.column("shard")[row].as_py(), pa.int32()),
                (members.field("node").to_pylist(), pa.list_(pa.int64())),
                (vectors.astype(np.float32).tobytes(), pa.binary()),
                (graph.order.tolist(), pa.list_(pa.int32())),
                ([len(layer) for layer in graph.layers], pa.list_(pa.int32())),
                ([layer.shape[1] for layer in graph.layers], pa.list_(pa.int32())),
                (b"".join(layer.astype(np.int32).tobytes() for layer in graph.layers), pa.binary()),
            ]
            names = ["shard", "nodes", "vectors", "place", "sizes", "links", "neighbours"]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values], names=names)


def _searched(batches: Iterator[pa.RecordBatch], width: int, longest: float, count: int, beam: int) -> Iterator[pa.RecordBatch]:
    """The best nodes for each query over the shards that a batch brings; partial results merge later."""
    for batch in batches:
        found = [_shard_hits(batch, row, width, longest, count, beam) for row in range(batch.num_rows)]
        if found:
            query, node, score = (np.concatenate(part) for part in zip(*found, strict=True))
            order = np.lexsort([node, -score, query])
            query, node, score = query[order], node[order], score[order]
            _, first, size = np.unique(query, return_index=True, return_counts=True)
            best = np.arange(len(query)) - np.repeat(first, size) < count
            yield pa.RecordBatch.from_arrays(
                [pa.array(query[best]), pa.array(node[best]), pa.array(score[best])], names=["query_id", "node", "score"]
            )


def _shard_hits(batch: pa.RecordBatch, row: int, width: int, longest: float, count: int, beam: int):
    """Query ids, nodes and scores of what one block of queries finds in one shard."""
    shard = {name: batch.column(name)[row].as_py() for name in ("nodes", "vectors", "place", "sizes", "links", "neighbours")}
    vectors = np.frombuffer(shard["vectors"], dtype=np.float32).reshape(-1, width).astype(np.float64)
    flat, layers, start = np.frombuffer(shard["neighbours"], dtype=np.int32), [], 0
    for size, links in zip(shard["sizes"], shard["links"], strict=True):
        layers.append(flat[start : start + size * links].reshape(size, links).astype(np.int64))
        start += size * links
    place = np.array(shard["place"])
    graph = SmallWorld(level_lengths(vectors, longest)[place].astype(np.float32), place, layers)
    members = batch.column("queries")[row].values
    queries = matrix(members.field("vector"), width)
    found = search(graph, np.column_stack([queries, np.zeros(len(queries))]), count, beam)
    query, rank = np.nonzero(found >= 0)
    hit = found[query, rank]
    ids = members.field("query_id").to_numpy(zero_copy_only=False)
    return ids[query], np.array(shard["nodes"], dtype=np.int64)[hit], np.einsum("ij,ij->i", queries[query], vectors[hit])


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, count: int = 20, shard_vectors: int = SHARD_VECTORS, beam: int = BEAM
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest of ``vectors`` for each query, itself aside.

    Both tables have ``(vec_id, embedding)``. Nearness is the largest inner product, computed in
    double precision on the vectors as given; ties go to the smaller id. NULL, empty and zero
    vectors and those with NULL or non-finite components take no part; shorter ones count as
    filled up with zeros. A query gets fewer rows only if there are fewer candidates. Rows that
    repeat an id count once.

    Equal vectors are indexed once, under their smallest id, and told apart at the end. Shards
    of about ``shard_vectors`` get a hierarchical navigable small-world graph each, stored as
    flat arrays. A task takes a block of queries through several shards and passes on only
    the best of them all. Searching a shard takes little longer when it is larger, but building
    its graph does. A wider ``beam`` finds more and takes longer: the default finds about 98%
    in random 64-dimensional vectors.
    """
    usable = stored(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    asked = usable_vectors(queries).dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("query_id"), "vector")
    by_code = Window.partitionBy("code", "code2").orderBy("vec_id")
    # One more copy than asked for, as the query may be among them.
    copies = usable.select("vec_id", "code", "code2").withColumn("copy", F.row_number().over(by_code)).where(F.col("copy") <= count + 1)
    copies = stored(copies.withColumn("node", F.first("vec_id").over(by_code)), "copies")
    longest, width, total = usable.agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))),
        F.max(F.size("vector")),
        F.count("*"),
    ).first()
    longest, width = (longest or 1.0) ** 0.5, width or 1
    shards = max(1, -(-total // shard_vectors))
    nodes = copies.where("copy = 1").select("vec_id").join(usable, "vec_id")
    index = stored(
        nodes.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
        .agg(F.collect_list(F.struct(F.col("vec_id").alias("node"), "vector")).alias("members"))
        .repartition(shards)
        .mapInArrow(lambda batches: _graphs(batches, width, longest), GRAPH_SCHEMA),
        "small-worlds",
    )
    asked = stored(asked, "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    groups = -(-shards // SHARDS_TOGETHER)
    work = (
        asked.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    hits = (
        work.join(index, "shard")
        .withColumn("together", F.col("shard") % groups)
        .repartition(4 * groups * blocks, "block", "together")
        .mapInArrow(
            lambda batches: _searched(batches, width, longest, count + 1, beam), "query_id long, node long, score double"
        )
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    merged = hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        merged.join(copies.select("node", "vec_id"), "node")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)

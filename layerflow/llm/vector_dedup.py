"""Near-duplicate embeddings by repeated splits around vectors of the table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.blocks import paired_blocks
from layerflow.llm.components import connected_components, star_links
from layerflow.llm.stored import stored
from layerflow.llm.vectors import matrix, usable_vectors

#: Passes over tables of up to ``PASS_ROWS`` vectors; their number grows with the fourth root of the rows.
PASSES = 10
PASS_ROWS = 50_000
#: Times the members of a cell are dealt into leaves, and the most vectors of a leaf.
REPEATS = 3
LEAF = 1024
#: Vectors a cell holds on average, as long as there are at most ``MOST_CELLS``, and those cells are drawn from.
CELL = 16_384
MOST_CELLS = 1024
POOL = 4096
BLOCK = 512


def passes_for(rows: int) -> int:
    """Passes that keep the chance to miss a link about level while the table grows."""
    return int(np.ceil(PASSES * max(1.0, rows / PASS_ROWS) ** 0.25))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pivots(rows: np.ndarray, count: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions from the centre of some rows to ``count`` of them, and the centre's own place along each."""
    centre = rows.mean(axis=0)
    ways = rows[rng.choice(len(rows), min(count, len(rows)), replace=False)] - centre
    ways = (ways / np.maximum(np.linalg.norm(ways, axis=1, keepdims=True), 1e-9)).T
    return ways, centre @ ways


def _deal(batches: Iterator[pa.RecordBatch], width: int, pivots: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per pass and vector, with the cell of the pivot it lies furthest towards."""
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            part = batch.slice(first, 2000)
            rows = _unit(matrix(part.column("vector"), width)).astype(np.float32)
            for i, (ways, centre) in enumerate(pivots):
                cells = (rows @ ways - centre).argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(part.num_rows, i, dtype=np.int32)), pa.array(cells), part.column("node"), part.column("vector")],
                    names=["pass", "cell", "node", "vector"],
                )


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pass and cell, from batches sorted by them."""
    held, last = [], None
    for batch in batches:
        keys = (batch.column("pass").to_numpy().astype(np.int64) << 32) + batch.column("cell").to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for first, end in pairwise(borders if len(keys) else []):
            if held and keys[first] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = keys[first]
    if held:
        yield pa.Table.from_batches(held)


def _leaves(rows: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Deal rows to pivots drawn among them, again and again around the centre of each part, until parts are small."""
    parts = [np.arange(len(rows))]
    while parts:
        at = parts.pop()
        if len(at) <= LEAF:
            yield at
            continue
        some = rows[at]
        ways, centre = _pivots(some[rng.choice(len(at), min(len(at), 4 * LEAF), replace=False)], min(64, -(-3 * len(at) // (2 * LEAF))), rng)
        nearest = (some @ ways - centre).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        split = np.split(at[order], np.flatnonzero(np.diff(nearest[order])) + 1)
        # Vectors of one direction cannot be told apart, so they are dealt at random.
        parts += split if len(split) > 1 else np.array_split(rng.permutation(at), -(-len(at) // LEAF))


def _leaf_links(rows: np.ndarray, exact: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as all pairs with a cosine of at least ``threshold``."""
    cosine = rows @ rows.T
    a, b = np.divmod(np.flatnonzero(cosine >= threshold - 1e-4), len(rows))
    close = np.flatnonzero((cosine[a, b] < threshold + 1e-4) & (a < b))  # too close to call in single precision
    linked = a < b
    for i in range(0, len(close), 100_000):
        at = close[i : i + 100_000]
        linked[at] = np.einsum("ij,ij->i", exact[a[at]], exact[b[at]]) >= threshold
    a, b = a[linked], b[linked]
    if len(a) <= 8 * len(rows):
        return a, b
    near = np.zeros(cosine.shape, dtype=bool)
    near[a, b] = near[b, a] = True
    np.fill_diagonal(near, True)
    first = near.argmax(axis=1)
    root = first
    while (root[root] != root).any():
        root = root[root]
    a, b = np.nonzero(near & (root[:, None] != root))
    own = np.flatnonzero(first != np.arange(len(rows)))
    return np.concatenate([own, a]), np.concatenate([first[own], b])


def _cell_links(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links between the vectors that share a leaf of their cell."""
    for cell in _cells(batches):
        exact = _unit(matrix(cell.column("vector"), width))
        rows, nodes = exact.astype(np.float32), cell.column("node").to_numpy()
        rng = np.random.default_rng([cell.column("pass")[0].as_py(), cell.column("cell")[0].as_py()])
        links = []
        for _ in range(REPEATS if len(rows) > LEAF else 1):
            for at in _leaves(rows, rng):
                a, b = _leaf_links(rows[at], exact[at], threshold)
                links.append((nodes[at[a]], nodes[at[b]]))
        stars = star_links(*(np.concatenate(x) for x in zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars], names=["a", "b"])


def _count_links(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """How many vectors each member of two blocks is linked with, copies counted each."""
    for batch in batches:
        for row in range(batch.num_rows):
            sides = [batch.column(name)[row].values for name in ("left", "right")]
            blocks = []
            for side in sides:
                if side is not None:
                    vectors = matrix(side.field("vector"), width)
                    blocks.append((side, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
            (left, x), (right, y) = blocks[0], blocks[-1]
            families = [side.field("family").to_numpy() for side in (left, right)]
            linked = (x @ y.T >= threshold) & (families[0][:, None] == families[1])
            if len(blocks) == 1:
                np.fill_diagonal(linked, False)
            counts = [(left, linked @ right.field("copies").to_numpy())]
            if len(blocks) == 2:
                counts.append((right, left.field("copies").to_numpy() @ linked))
            for side, links in counts:
                yield pa.RecordBatch.from_arrays([side.field("node"), pa.array(links.astype(np.int64))], names=["node", "links"])


def vector_links(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link when their cosine, in double precision, is at least ``threshold``;
    ``component_id`` is the smallest id reachable by links and ``kept`` marks that vector.
    NULL, empty and zero vectors and those with NULL or non-finite components link with
    nothing. Shorter vectors count as filled up with zeros. Repeated rows are vectors of
    their own.

    Equal vectors are compared once. Each pass draws pivots from the table, so dense regions get
    more of them, and sorts all vectors by the pivot they lie furthest towards. Such cells are
    split further around their own centres, and all pairs in a leaf are compared; the pairs
    found in any pass join components. A link can be missed where every pass parts its two
    vectors, so the number of passes grows with the table. Links are then counted exactly within each component, block by block.
    """
    usable = stored(usable_vectors(vectors), "vectors")
    codes = ["code", "code2"]
    distinct = usable.groupBy(*codes).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    nodes = stored(
        usable.join(distinct.select("node", "copies", F.col("code").alias("c"), F.col("code2").alias("c2")),
                    (F.col("vec_id") == F.col("node")) & (F.col("code") == F.col("c")) & (F.col("code2") == F.col("c2")))
        .dropDuplicates(["node"])
        .select("node", "copies", "vector"),
        "distinct-vectors",
    )
    rows = nodes.count()
    cells = min(MOST_CELLS, -(-rows // CELL)) or 1
    drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < (1 << 30) * min(1.0, POOL / max(1, rows))
    pool = matrix(nodes.where(drawn).select("node", "vector").toArrow().sort_by("node")["vector"], width)
    rng = np.random.default_rng(7)
    pivots = [_pivots(_unit(pool).astype(np.float32), cells, rng) for _ in range(passes_for(rows) if rows > LEAF else 1)] if len(pool) else []
    keyed = nodes.select("node", "vector").mapInArrow(
        lambda batches: _deal(batches, width, pivots), "pass int, cell long, node long, vector array<float>"
    )
    links = (
        stored(keyed, "cells")
        .repartitionByRange("pass", "cell")
        .sortWithinPartitions("pass", "cell", "node")
        .mapInArrow(lambda batches: _cell_links(batches, width, threshold), "a long, b long")
    )
    components = stored(connected_components(links), "components")
    members = nodes.join(components, "node").withColumnRenamed("component", "family")
    counts = (
        paired_blocks(members, ["vector", "copies"], BLOCK)
        .mapInArrow(lambda batches: _count_links(batches, width, threshold), "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    found = distinct.join(counts, "node", "left").join(components, "node", "left")
    by_vector = usable.select("vec_id", *codes).join(found, codes).select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    alone = vectors.select("vec_id").exceptAll(usable.select("vec_id"))
    rest = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return by_vector.union(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, component and whether to keep it, for every vector of the embeddings table."""
    return vector_links(spark.read.parquet(f"{source_dir}/embeddings.parquet"))

"""Connected components of a distributed link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.stored import stored

#: Links that one task joins in memory.
TASK_LINKS = 2_000_000


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some links with the smallest node it reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, end, low)
            np.minimum.at(root, before[end], low)
        root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by stars."""
    parts = [(x.column(0).to_numpy(), x.column(1).to_numpy()) for x in batches]
    if parts:
        nodes, roots = star_links(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["a", "b"])


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, named by its smallest node.

    Each round first joins links inside bounded tasks, which leaves a star around the
    smallest node each task knows. While there is more than one task, every node then
    points at its first neighbour or itself, in a random order, and links are contracted
    along those pointers, which shrinks any graph by a constant factor. A link of a node to
    itself names the node but joins nothing; NULL ends are ignored.
    """
    links = stored(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct(), "links")
    pointers: list[DataFrame] = []
    while (left := links.count()) or not pointers:
        tasks = -(-left // task_links) or 1
        stars = stored(links.coalesce(tasks).mapInArrow(_joined, "a long, b long"), "stars")
        if tasks == 1:
            pointers.append(stars.select(F.col("a").alias("node"), F.col("b").alias("root")))
            break
        seed = F.lit(len(pointers))
        sides = stars.union(stars.select("b", "a"))
        best = sides.groupBy("a").agg(F.min_by("b", F.xxhash64("b", seed)).alias("b"))
        nearer = F.xxhash64("a", seed) < F.xxhash64("b", seed)
        pointer = stored(best.select(F.col("a").alias("node"), F.when(nearer, F.col("a")).otherwise(F.col("b")).alias("root")), "pointers")
        pointers.append(pointer)
        links = stored(
            stars.join(pointer.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(pointer.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
            .distinct(),
            "links",
        )
    found = pointers[0]
    for pointer in pointers[1:]:
        step = pointer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    if len(pointers) == 1:
        return found.withColumnRenamed("root", "component")
    found = stored(found, "roots")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")

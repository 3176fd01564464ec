"""Near-duplicate documents by BagMinHash signatures over five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.bagminhash import element_weights, signatures
from layerflow.llm.blocks import paired_blocks
from layerflow.llm.components import connected_components
from layerflow.llm.stored import stored
from layerflow.llm.words import mix, shingles_of, text_slices, words_of

BANDS = 25
ROWS = 5
SIGNATURE = BANDS * ROWS
BLOCK = 192

_MARKED = pa.schema([("node", pa.int64()), ("copy", pa.string()), ("keys", pa.list_(pa.int64())), ("marks", pa.binary())])
_SETS = pa.schema(
    [("family", pa.int64()), ("node", pa.int64()), ("marks", pa.binary()), ("elements", pa.binary()), ("counts", pa.binary())]
)


def _with_node(docs: DataFrame) -> DataFrame:
    """``node`` identifies a document: its id, or a hash of its text where the id is NULL."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns({"node": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)), "copy": F.md5(text)})


def _mark(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Band keys and a short form of the signature of every text."""
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            elements = element_weights(*shingles_of(words_of(texts), texts.count, size))
            times = signatures(*elements, texts.count, SIGNATURE)
            points = mix(times.view(np.uint64))
            key = np.zeros((texts.count, BANDS), dtype=np.uint64) + band
            for row in range(ROWS):
                key = mix(key * np.uint64(31) + points[:, row::ROWS])
            wordless = np.isinf(times[:, 0])
            offsets = np.concatenate([[0], np.cumsum(np.where(wordless, 0, BANDS))]).astype(np.int32)
            marks = (points >> np.uint64(48)).astype(np.uint16)
            rows = slice(texts.first, texts.first + texts.count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node")[rows],
                    batch.column("copy")[rows],
                    pa.ListArray.from_arrays(offsets, key[~wordless].view(np.int64).ravel()),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                ],
                schema=_MARKED,
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The sorted distinct shingles of every text with their occurrences."""
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            elements, doc, counts = element_weights(*shingles_of(words_of(texts), texts.count, size))
            ends = np.searchsorted(doc, np.arange(texts.count + 1))
            rows = slice(texts.first, texts.first + texts.count)
            spans = list(zip(ends[:-1], ends[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("family")[rows],
                    batch.column("node")[rows],
                    batch.column("marks")[rows],
                    pa.array([elements[i:j].tobytes() for i, j in spans], pa.binary()),
                    pa.array([counts[i:j].astype(np.int32).tobytes() for i, j in spans], pa.binary()),
                ],
                schema=_SETS,
            )


class _Block:
    """The members of one or two blocks, their shingles laid end to end."""

    def __init__(self, members: list[dict]):
        self.nodes = np.array([x["node"] for x in members])
        self.family = np.array([x["family"] for x in members])
        self.marks = np.frombuffer(b"".join(x["marks"] for x in members), dtype=np.uint16).reshape(-1, SIGNATURE)
        self.elements = np.frombuffer(b"".join(x["elements"] for x in members), dtype=np.uint64)
        self.counts = np.frombuffer(b"".join(x["counts"] for x in members), dtype=np.int32).astype(np.int64)
        self.ends = np.cumsum([len(x["elements"]) // 8 for x in members])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.totals = np.add.reduceat(self.counts, self.starts)

    def similarity(self, i: int, others: np.ndarray) -> np.ndarray:
        """Exact weighted Jaccard similarity of member ``i`` with each of ``others``."""
        own, own_counts = self.elements[self.starts[i] : self.ends[i]], self.counts[self.starts[i] : self.ends[i]]
        sizes = self.ends[others] - self.starts[others]
        offsets = np.cumsum(sizes) - sizes
        take = np.arange(sizes.sum()) + np.repeat(self.starts[others] - offsets, sizes)
        elements = self.elements[take]
        place = np.minimum(np.searchsorted(own, elements), len(own) - 1)
        both = np.where(own[place] == elements, np.minimum(own_counts[place], self.counts[take]), 0)
        shared = np.add.reduceat(both, offsets)
        return shared / (self.totals[i] + self.totals[others] - shared)


def _verified_links(left: list[dict], right: list[dict] | None, threshold: float) -> list[tuple[int, int]]:
    """Links that join what two blocks (or one, with itself) hold of a family.

    Every pair whose signatures allow the threshold is compared exactly, unless links
    found before already connect it.
    """
    block = _Block(left + (right or []))
    least = threshold - 4 * np.sqrt(threshold * (1 - threshold) / SIGNATURE)
    group = np.arange(len(block.nodes))
    links = []
    for i in range(len(left)):
        start = len(left) if right else i + 1
        others = np.flatnonzero((block.family[start:] == block.family[i]) & (group[start:] != group[i])) + start
        others = others[(block.marks[others] == block.marks[i]).mean(axis=1) >= least]
        if len(others):
            for j in others[block.similarity(i, others) >= threshold].tolist():
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    links.append((int(block.nodes[i]), int(block.nodes[j])))
    return links


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            left, right = one.column("left")[0].as_py(), one.column("right")[0].as_py()
            links = _verified_links(left, right, threshold)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``(doc_id, node, copy, class_id, kept)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when the multisets of their five-word shingles have a
    weighted Jaccard similarity of at least ``threshold``, or their texts are equal;
    classes are what links connect. ``class_id`` is the smallest id of the class and
    ``kept`` marks its rows of that id.

    NULL and empty texts are equal to each other and near nothing else; a text of fewer
    than five words has one shingle. Rows that share an id count as one document; a row
    without an id is named by a hash of its text. Other columns are not read.

    Signatures of 25 bands x 5 rows propose pairs (a pair at 0.8 is missed once in 20,000
    times). Documents that share bands form families; only their shingles are shuffled, in
    blocks of about 200 texts, and each pair of blocks of a family is one unit of work.
    """
    marked = stored(
        _with_node(docs.select("doc_id", "text"))
        .select("node", "copy", "text")
        .mapInArrow(lambda batches: _mark(batches, shingle_words), "node long, copy string, keys array<long>, marks binary"),
        "marks",
    )
    texts = marked.groupBy("copy").agg(F.min("node").alias("node"))
    first = stored(marked.join(texts, ["copy", "node"], "left_semi").dropDuplicates(["copy"]), "texts")
    banded = first.select("node", F.explode("keys").alias("key"))
    heads = banded.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(heads, "key").select(F.col("node").alias("a"), F.col("head").alias("b"))
    families = stored(connected_components(candidates).withColumnRenamed("component", "family"), "families")
    links = _links_within(docs, first, families, threshold, shingle_words)
    same_text = marked.select("node", "copy").join(texts.withColumnRenamed("node", "first"), "copy")
    links = links.union(same_text.where("node <> first").select("node", "first"))
    classes = connected_components(links)
    return (
        marked.select("node", "copy")
        .join(classes, "node", "left")
        .select("node", "copy", F.coalesce("component", "node").alias("class_id"))
        .withColumn("kept", F.col("node") == F.col("class_id"))
    )


def _links_within(docs: DataFrame, first: DataFrame, families: DataFrame, threshold: float, size: int) -> DataFrame:
    """Verified links between the members of each family."""
    members = first.select("node", "copy", "marks").join(families, "node")
    sets = (
        _with_node(docs.select("doc_id", "text"))
        .select("node", "copy", "text")
        .join(members, ["node", "copy"])
        .dropDuplicates(["node", "copy"])
        .select("family", "node", "marks", "text")
        .mapInArrow(
            lambda batches: _shingle_sets(batches, size),
            "family long, node long, marks binary, elements binary, counts binary",
        )
    )
    work = paired_blocks(sets, ["marks", "elements", "counts"], BLOCK)
    return work.mapInArrow(lambda batches: _compare(batches, threshold), "a long, b long")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id``, ``class_id`` and whether it is the one to keep."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_classes(docs).select(F.col("node").alias("doc_id"), "class_id", "kept")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, columns unchanged."""
    classes = near_duplicate_classes(docs, threshold).where("kept").select("node").distinct()
    kept = _with_node(docs).join(classes, "node")
    return kept.dropDuplicates(["node"]).select(*[F.col(f"`{c}`") for c in docs.columns])

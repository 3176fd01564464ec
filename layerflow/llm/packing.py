"""Packing documents into training sequences along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.tokens import binary_column, piece_tokenizer, with_end_ids
from layerflow.llm.words import text_slices, words_of

DIMENSIONS = 3
BITS = 12
SEQUENCE = 1024


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of points with integer coordinates below 2**bits.

    ``points`` has one row per dimension; (rows x bits) may be up to 63.
    """
    x = points.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(dims):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def _curve_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the curve place of each text's hashed word vector under a random sign projection."""
    for batch in batches:
        places = []
        for texts in text_slices(batch.column("text")):
            words = words_of(texts, fold_case=True)
            total = np.maximum(np.bincount(words.doc, minlength=texts.count), 1)
            signs = [np.bincount(words.doc[(words.hashes >> np.uint64(i)) & np.uint64(1) == 1], minlength=texts.count) for i in range(DIMENSIONS)]
            mean = np.stack(signs) / total
            places.append(hilbert_keys(np.minimum(mean * (1 << BITS), (1 << BITS) - 1), BITS))
        place = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*batch.schema.names, "place"])


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str | None, length: int) -> Iterator[pa.RecordBatch]:
    """Lay the ids of a task's documents end to end and cut them into sequences."""
    encoder = piece_tokenizer(tokenizer)
    first_sequence = TaskContext.get().partitionId() << 40
    laid = 0
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            ids, bounds = with_end_ids(*encoder.encode(texts))
            ends = laid + bounds
            cuts = np.arange(-(-laid // length) * length, ends[-1], length)
            edges = np.union1d(ends, cuts)
            doc = np.searchsorted(ends, edges[:-1], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc + texts.first)),
                    pa.array(edges[:-1] - ends[doc]),
                    pa.array(np.diff(edges)),
                    pa.array(np.diff(ends)[doc]),
                    pa.array(first_sequence + edges[:-1] // length),
                    pa.array(edges[:-1] % length),
                    binary_column(ids, edges - laid),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            laid = int(ends[-1])


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of ``length`` ids, similar documents side by side.

    Each text becomes a vector of hashed words, projected to three dimensions and placed on
    a Hilbert curve; documents are sorted by place, so neighbours share language and
    wording. Every task lays its stretch of the curve end to end and cuts it each
    ``length`` ids, so only its last sequence can be short.

    One row per piece: the ids ``start`` to ``start + length`` of a document lie at
    ``offset`` of ``sequence_id``. ``ids`` are little-endian unsigned 32-bit integers;
    ``doc_tokens`` counts the document's ids with the closing 0. NULL and empty texts have
    only that id. Repeated rows are packed each; a NULL document id stays NULL.
    """
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _curve_places, "doc_id long, text string, place long"
    )
    return (
        placed.repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
        .mapInArrow(
            lambda batches: _pieces(batches, tokenizer, length),
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

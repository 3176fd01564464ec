"""Token-id files: concatenated ids with Elias-Fano coded document bounds.

A folder of token files is a Parquet table with one row per shard, so it can lie in
any store Spark reaches and a lost task never leaves half a shard. A shard holds the
ids of consecutive documents (``ids``, little-endian unsigned integers of ``width``
bytes) and the end of each document among them (``count``, ``low_bits``, ``low``,
``high``, ``samples``, see ``elias_fano``). ``part`` and ``shard`` order the shards by
document id, and ``before`` counts the ids ahead of a shard in its part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.llm.elias_fano import Bounds
from layerflow.llm.tokens import binary_column, piece_tokenizer, with_end_ids
from layerflow.llm.words import text_slices
from layerflow.sources.storage import new_run_dir

SHARD_SCHEMA = (
    "part int, shard int, before long, doc_ids array<long>, n_ids long, width int, "
    "count int, low_bits int, low binary, high binary, samples binary, ids binary"
)
SHARD_IDS = 1_000_000


def _shard(part: int, shard: int, before: int, doc_ids: list, sizes: list, chunks: list, width: int) -> pa.RecordBatch:
    ids = np.concatenate(chunks)
    bounds = Bounds.encode(np.cumsum(np.concatenate(sizes)))
    row = {
        "part": part,
        "shard": shard,
        "before": before,
        "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
        "n_ids": len(ids),
        "width": width,
        **bounds._asdict(),
        "ids": ids.astype(f"<u{width}").tobytes(),
    }
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str | None, shard_ids: int) -> Iterator[pa.RecordBatch]:
    pieces = piece_tokenizer(tokenizer)
    width = 2 if len(pieces.opens) <= 65_536 else 4
    part = TaskContext.get().partitionId()
    shard = before = held = 0
    doc_ids, sizes, chunks = [], [], []
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            ids, bounds = with_end_ids(*pieces.encode(texts))
            doc_ids.append(batch.column("doc_id").slice(texts.first, texts.count))
            sizes.append(np.diff(bounds))
            chunks.append(ids)
            held += len(ids)
            if held >= shard_ids:
                yield _shard(part, shard, before, doc_ids, sizes, chunks, width)
                shard, before, held = shard + 1, before + held, 0
                doc_ids, sizes, chunks = [], [], []
    if chunks:
        yield _shard(part, shard, before, doc_ids, sizes, chunks, width)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs(doc_id, text)`` in ascending order of id and write the ids to a new folder.

    Each document ends with id 0; NULL and empty texts have only that id. Rows without a
    document id come first, and rows that share one follow each other, ordered by text.
    """
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(lambda batches: _shards(batches, tokenizer, shard_ids), SHARD_SCHEMA)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = Bounds(*(row[name] for name in Bounds._fields)).decode()
            bounds = np.concatenate([[0], ends])
            ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first"] + row["before"] + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    binary_column(ids, bounds),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. Only one number per writing task is added up outside the shards.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return shards.join(F.broadcast(firsts), "part").mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as read back from freshly written token files, with a checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

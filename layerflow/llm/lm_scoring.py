"""Scoring texts with an attention model over subwords and corpus-wide word counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.attention import (
    CLASSES,
    SUMS,
    AttentionModel,
    Stream,
    classes_of,
    first_model,
    learn,
    log_chances,
    pair_counts,
    stream_of,
    updated,
)
from layerflow.llm.stored import stored
from layerflow.llm.tokens import piece_tokenizer, with_end_ids
from layerflow.llm.words import TextSlice, text_slices, words_of

#: Most frequent words whose counts every task holds; the counts of others are joined.
HELD_WORDS = 500_000
#: How often the attention model goes over all training texts.
PASSES = 1
#: Part of a word's probability that comes from its own frequency, the rest from its subwords.
WORD_SHARE = 0.6
#: Stands for the end of a text in the word counts.
END_WORD = 0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Counts(NamedTuple):
    """Counts of frequent words by hash, how often texts end, and the size of the training corpus."""

    words: np.ndarray
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Add-one probability of words that occur ``counts`` times."""
        return (counts + 1) / (self.tokens + self.distinct + 1)


def _lower(texts: TextSlice) -> TextSlice:
    return texts._replace(data=_LOWER[texts.data])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [words_of(texts, fold_case=True).hashes for texts in text_slices(batch.column("text"))]
        words, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]), return_counts=True)
        words, counts = np.append(words.view(np.int64), END_WORD), np.append(counts, batch.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])


def _held_counts(words: DataFrame, held_words: int) -> Counts:
    """The counts of at most ``held_words`` words, cut at a count so that ties are treated alike."""
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = words.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
    least, held = 100_001, 0
    for level in levels:
        held += level.words
        if held > held_words:
            break
        least = level.n
    table = words.where((F.col("n") >= least) & (F.col("word") != END_WORD)).toArrow().sort_by("word")
    ends = words.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return Counts(table["word"].to_numpy(), table["n"].to_numpy(), ends, tokens, distinct)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str | None, code: str) -> Iterator[pa.RecordBatch]:
    """Adds the subwords of every text, closed by the end id."""
    encoder = piece_tokenizer(tokenizer)
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            ids, bounds = with_end_ids(*encoder.encode(_lower(texts)))
            ids = ids.astype(code)
            places = pa.py_buffer((bounds * ids.itemsize).astype(np.int32))
            column = pa.Array.from_buffers(pa.binary(), texts.count, [None, places, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*batch.slice(texts.first, texts.count).columns, column], names=[*batch.schema.names, "ids"])


def _subwords(column: pa.Array, code: str) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of some texts end to end, and where each text starts and ends."""
    column = column.cast(pa.large_binary())
    _, places, data = column.buffers()
    places = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    ids = np.frombuffer(data, dtype=np.uint8)[places[0] : places[-1]].view(code)
    return ids, (places - places[0]) // ids.itemsize


def _streams(batches: Iterator[pa.RecordBatch], code: str, size: int = 1 << 18) -> Iterator[Stream]:
    """All texts of a task, about ``size`` subwords at a time."""
    for batch in batches:
        first = 0
        ids, bounds = _subwords(batch.column("ids"), code) if batch.num_rows else (None, None)
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
            yield stream_of(ids[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            first = last


def _added_up(encoded: DataFrame, size: int, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The total over all tasks of the ``size`` numbers that ``part`` makes of a task's texts."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = part(batches)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(sums[at].astype(np.float64))], names=["at", "n"])

    found = encoded.mapInArrow(cells, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def train_model(encoded: DataFrame, passes: int, vocabulary: int, code: str) -> AttentionModel:
    """Learn the attention model from the subwords ``ids`` of all texts.

    Subwords and their pairs are counted first. Then every pass lets each task learn from its
    own texts, starting from the same model, and joins what the tasks have learnt. Only sums of
    a fixed size leave the tasks.
    """
    def subwords(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.bincount(s.next_ids, minlength=vocabulary) for s in _streams(batches, code)), np.zeros(vocabulary))

    counts = _added_up(encoded, vocabulary, subwords)
    kind = classes_of(counts)

    def pairs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((pair_counts(kind, s) for s in _streams(batches, code)), np.zeros(2 * CLASSES * CLASSES))

    model = first_model(counts, _added_up(encoded, 2 * CLASSES * CLASSES, pairs))
    for _ in range(passes):
        model = updated(model, _added_up(encoded, SUMS, lambda batches, model=model: learn(model, _streams(batches, code))))
    return model


def _score(
    batches: Iterator[pa.RecordBatch], model: AttentionModel, known: Counts, tokenizer: str | None, code: str
) -> Iterator[pa.RecordBatch]:
    """Sums over the words each task knows, and what remains to be joined."""
    spelled_bytes = piece_tokenizer(tokenizer).sizes
    row = TaskContext.get().partitionId() << 40
    end_base = float(known.base(np.array(known.ends)))
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            texts = _lower(texts)
            words = words_of(texts)
            ids, bounds = _subwords(batch.column("ids").slice(texts.first, texts.count), code)
            chances = log_chances(model, stream_of(ids, bounds))
            sizes = spelled_bytes[ids]
            sizes[bounds[1:] - 1] = 0
            word = np.searchsorted(words.starts, np.cumsum(sizes) - 1, side="right") - 1
            doc = np.repeat(np.arange(texts.count), np.diff(bounds))
            first = np.searchsorted(words.doc, np.arange(texts.count + 1))
            word = np.maximum(word, first[doc])  # white space before a text's first word goes with it
            closing = word >= first[doc + 1]  # and with the end where there is no word
            closing[bounds[1:] - 1] = True
            spelled = np.bincount(word[~closing], weights=chances[~closing], minlength=len(words.hashes))
            end = np.bincount(doc[closing], weights=chances[closing], minlength=texts.count)
            hashes = words.hashes.view(np.int64)
            slot = np.minimum(np.searchsorted(known.words, hashes), max(0, len(known.words) - 1))
            held = known.words[slot] == hashes if len(known.words) else np.zeros(len(hashes), dtype=bool)
            base = known.base(known.counts[slot[held]])
            mixed = np.log10(WORD_SHARE * base + (1 - WORD_SHARE) * 10.0 ** spelled[held])
            has_end = int(known.ends > 0)
            rest = np.flatnonzero(~held)
            offsets = pa.array(np.searchsorted(words.doc[rest], np.arange(texts.count + 1)).astype(np.int32))

            def per_doc(values: np.ndarray, at=words.doc[held], count=texts.count) -> np.ndarray:
                return np.bincount(at, weights=values, minlength=count)

            columns = {
                "row": pa.array(row + np.arange(texts.count)),
                "doc_id": batch.column("doc_id").slice(texts.first, texts.count),
                "n_tokens": pa.array(np.diff(first) + 1),
                "n_known": pa.array(per_doc(np.ones(int(held.sum()))).astype(np.int64) + has_end),
                "base_score": pa.array(per_doc(np.log10(base)) + np.log10(end_base)),
                "score": pa.array(per_doc(mixed) + np.log10(WORD_SHARE * end_base + (1 - WORD_SHARE) * 10.0**end)),
                "rare": pa.ListArray.from_arrays(offsets, pa.array(hashes[rest])),
                "spelled": pa.ListArray.from_arrays(offsets, pa.array(spelled[rest].astype(np.float32))),
            }
            row += texts.count
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def score_texts(
    docs: DataFrame,
    learn: Column,
    held_words: int = HELD_WORDS,
    passes: int = PASSES,
    tokenizer: str | None = None,
) -> DataFrame:
    """log10 probability of every text of ``docs(doc_id, text)``, learning from the rows where ``learn`` holds.

    Letters A-Z count as a-z; a text is its words and an end. ``base_score`` adds up the
    add-one frequencies of the words in all training texts (``train_tokens``); ``n_known`` of
    the ``n_tokens`` occur there. ``score`` mixes that frequency of each word with the
    probability of its subwords under a causal attention model, which goes ``passes`` times over
    all training texts and reads every text in overlapping windows.

    NULL and empty texts hold only the end. Repeated rows are scored each. The counts of the
    most frequent words travel with the tasks; other words meet theirs in a join.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), learn.alias("learn"))
    vocabulary = len(piece_tokenizer(tokenizer).opens)
    code = np.min_scalar_type(vocabulary).str
    words = stored(
        docs.where("learn").select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    known = _held_counts(words, held_words)
    encoded = stored(
        docs.mapInArrow(lambda batches: _encoded(batches, tokenizer, code), "doc_id long, text string, learn boolean, ids binary"), "subwords"
    )
    model = train_model(encoded.where("learn").select("ids"), passes, vocabulary, code)
    scored = stored(
        encoded.select("doc_id", "text", "ids").mapInArrow(
            lambda batches: _score(batches, model, known, tokenizer, code),
            "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
            "rare array<long>, spelled array<float>",
        ),
        "text-scores",
    )
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("x")).select("row", "x.rare", "x.spelled")
    count = F.coalesce("n", F.lit(0))
    base = (count + 1) / F.lit(float(known.tokens + known.distinct + 1))
    added = (
        rare.join(words.withColumnRenamed("word", "rare"), "rare", "left")
        .select("row", (count > 0).cast("long").alias("known"), base.alias("base"), F.pow(F.lit(10.0), F.col("spelled").cast("double")).alias("chance"))
        .groupBy("row")
        .agg(
            F.sum("known").alias("more_known"),
            F.sum(F.log10("base")).alias("more_base"),
            F.sum(F.log10(WORD_SHARE * F.col("base") + (1 - WORD_SHARE) * F.col("chance"))).alias("more"),
        )
    )
    return scored.drop("rare", "spelled").join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )


def held_out_of_training(doc_id: str = "doc_id") -> Column:
    """One document in seven, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    scores = score_texts(docs, F.coalesce(~held_out_of_training(), F.lit(True)))
    return scores.select("doc_id", held_out_of_training().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

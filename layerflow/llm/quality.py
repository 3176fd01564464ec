"""Document quality from a conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.words import TextSlice, text_slices, words_of

#: Labelled documents the model is fitted on, and the longest text among them.
FIT_DOCUMENTS = 6000
FIT_CHARS = 20_000

_CLASSES = 9
_CLASS = np.full(256, 8, dtype=np.int64)
for _k, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".,;:", b"!?", b"'\"()-")):
    _CLASS[list(_bytes)] = _k
_CLASS[0x80:] = 7
FEATURES = _CLASSES * _CLASSES + 4


class Lines(NamedTuple):
    """Features and byte length of every line, and how many lines each text has."""

    features: np.ndarray
    length: np.ndarray
    per_doc: np.ndarray


def line_features(texts: TextSlice) -> Lines:
    """Shares of neighbouring character classes, length, repeated words and repeated lines."""
    data = texts.data
    ends_line = data == 0x0A
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[1:] = ends_line
    filled = np.diff(texts.offsets) > 0
    opens[texts.offsets[:-1][filled]] = True
    opens = opens[:-1]
    starts = np.flatnonzero(opens)
    per_doc = np.diff(np.searchsorted(starts, texts.offsets))
    count = len(starts)
    if count == 0:
        return Lines(np.zeros((0, FEATURES), dtype=np.float32), np.zeros(0), per_doc)
    length = np.diff(np.append(starts, len(data))).astype(np.float64)
    line = np.repeat(np.arange(count), length.astype(np.int64))
    kind = _CLASS[data]
    inner = ~opens[1:] & ~ends_line[1:]
    pairs = (line[1:] * (_CLASSES * _CLASSES) + kind[:-1] * _CLASSES + kind[1:])[inner]
    shares = np.bincount(pairs, minlength=count * _CLASSES * _CLASSES).reshape(count, -1) / length[:, None]
    words = words_of(texts)
    word_line = np.searchsorted(starts, words.starts, side="right") - 1
    n_words = np.bincount(word_line, minlength=count)
    keys = np.sort((word_line.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    distinct = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    repeated = 1 - np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=count) / np.maximum(n_words, 1)
    bag = np.bincount(word_line, weights=(words.hashes >> np.uint64(32)).astype(np.float64), minlength=count)
    doc = np.repeat(np.arange(texts.count), per_doc)
    _, group, sizes = np.unique(np.stack([doc.astype(np.float64), bag]), axis=1, return_inverse=True, return_counts=True)
    extra = np.column_stack([np.log1p(length) / 5, np.log1p(n_words) / 5, repeated, (sizes[group.ravel()] > 1) & (n_words > 0)])
    return Lines(np.hstack([np.sqrt(shares), extra]).astype(np.float32), length, per_doc)


class LineField(NamedTuple):
    """A two-state linear chain: ``weights`` for a line, the one before and the one after it."""

    weights: np.ndarray
    bias: float
    stay: np.ndarray
    prior: float

    def evidence(self, lines: Lines) -> np.ndarray:
        """Log odds that a line is good, from its own and its neighbours' features."""
        own, before, after = (lines.features @ self.weights).T.astype(np.float64)
        first = np.cumsum(lines.per_doc) - lines.per_doc
        odds = own + self.bias
        odds[1:] += before[:-1]
        odds[:-1] += after[1:]
        heads = first[lines.per_doc > 0]
        odds[heads[1:]] -= before[heads[1:] - 1]
        odds[heads[1:] - 1] -= after[heads[1:]]
        return odds

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected share of each transition."""
        good = np.exp(np.clip(self.evidence(lines), -30, 30))
        keep_bad, keep_good = 1 / (1 + np.exp(-self.stay))
        first = np.cumsum(lines.per_doc) - lines.per_doc
        order = np.argsort(-lines.per_doc, kind="stable")
        sizes = lines.per_doc[order]
        steps = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(steps), side="left")
        forward, backward = np.zeros(len(good)), np.full(len(good), 0.5)
        for step in range(steps):
            at = first[order[: active[step]]] + step
            seen = forward[at - 1] if step else np.full(len(at), 0.5)
            up = seen * keep_good + (1 - seen) * (1 - keep_bad) if step else seen
            forward[at] = good[at] * up / (good[at] * up + 1 - up)
        for step in range(steps - 2, -1, -1):
            at = first[order[: active[step + 1]]] + step
            later = backward[at + 1] * good[at + 1]
            bad = 1 - backward[at + 1]
            up, down = keep_good * later + (1 - keep_good) * bad, (1 - keep_bad) * later + keep_bad * bad
            backward[at] = up / (up + down)
        joint = forward * backward
        marginal = joint / (joint + (1 - forward) * (1 - backward))
        linked = np.ones(len(good), dtype=bool)
        linked[first[lines.per_doc > 0]] = False
        at = np.flatnonzero(linked)
        left, right, odds = forward[at - 1], backward[at], good[at]
        ways = np.stack(
            [
                (1 - left) * keep_bad * (1 - right),
                (1 - left) * (1 - keep_bad) * odds * right,
                left * (1 - keep_good) * (1 - right),
                left * keep_good * odds * right,
            ]
        )
        transitions = np.zeros((4, len(good)))
        transitions[:, at] = ways / ways.sum(axis=0)
        return marginal, transitions

    def scores(self, lines: Lines) -> np.ndarray:
        """Length-weighted share of good lines; a text without lines gets the share of good documents."""
        marginal, _ = self.marginals(lines)
        doc = np.repeat(np.arange(len(lines.per_doc)), lines.per_doc)
        total = np.bincount(doc, weights=lines.length, minlength=len(lines.per_doc))
        good = np.bincount(doc, weights=lines.length * marginal, minlength=len(lines.per_doc))
        return np.where(total > 0, good / np.maximum(total, 1), self.prior)


def fit_line_field(lines: Lines, labels: np.ndarray, steps: int = 250, penalty: float = 1e-4) -> LineField:
    """Fit the chain so that all lines of a labelled document carry its label."""
    prior = float(labels.mean()) if len(labels) else 0.5
    spread = lines.features.std(axis=0) + 0.02 if len(lines.features) else np.ones(FEATURES)
    scaled = lines._replace(features=(lines.features / spread).astype(np.float32))
    count = max(1, len(labels))
    doc = np.repeat(np.arange(len(lines.per_doc)), lines.per_doc)
    target = labels[doc].astype(np.float64)
    starts = np.zeros(len(doc), dtype=bool)
    starts[(np.cumsum(lines.per_doc) - lines.per_doc)[lines.per_doc > 0]] = True
    ends = np.append(starts[1:], True) if len(starts) else starts
    theta = np.zeros(FEATURES * 3 + 3)
    theta[-2:] = 1.0
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if len(doc) else 1):
        field = LineField(theta[:-3].reshape(FEATURES, 3).astype(np.float32), theta[-3], theta[-2:], prior)
        marginal, transitions = field.marginals(scaled)
        error = (marginal - target) / count
        before, after = np.roll(error, -1) * ~ends, np.roll(error, 1) * ~starts
        slope = np.empty_like(theta)
        slope[:-3] = (scaled.features.T @ np.column_stack([error, before, after]).astype(np.float32)).ravel()
        slope[:-3] += penalty * theta[:-3]
        slope[-3] = error.sum()
        keep = 1 / (1 + np.exp(-theta[-2:]))
        from_bad, from_good = ((1 - target) * ~starts).sum(), (target * ~starts).sum()
        expected = transitions.sum(axis=1)
        slope[-2] = (expected[0] - (expected[0] + expected[1]) * keep[0] - from_bad * (1 - keep[0])) / count
        slope[-1] = (expected[3] - (expected[2] + expected[3]) * keep[1] - from_good * (1 - keep[1])) / count
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        theta = theta - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        theta[-2:] = np.clip(theta[-2:], -4, 4)
    return LineField((theta[:-3].reshape(FEATURES, 3) / spread[:, None]).astype(np.float32), theta[-3], theta[-2:], prior)


def _packed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            lines = line_features(texts)
            edges = np.concatenate([[0], np.cumsum(lines.per_doc)])
            spans = list(zip(edges[:-1], edges[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("quality").slice(texts.first, texts.count),
                    pa.array([lines.features[i:j].tobytes() for i, j in spans], pa.binary()),
                    pa.array([lines.length[i:j].tobytes() for i, j in spans], pa.binary()),
                ],
                names=["quality", "features", "length"],
            )


def fit_quality(
    docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS, fit_chars: int = FIT_CHARS
) -> LineField:
    """Fit the line model on a sample of ``labels(doc_id, quality)``, quality 0 or 1.

    At most ``fit_documents`` labelled documents of at most ``fit_chars`` characters reach the
    session's own process. Labels other than 0 and 1 are left out; without any, every
    document scores one half.
    """
    sample = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("labelled"), "labelled", "quality")
        .limit(fit_documents)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= fit_chars)
    rows = (
        texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
        .select("quality", "text")
        .mapInArrow(_packed_lines, "quality int, features binary, length binary")
        .limit(fit_documents)
        .collect()
    )
    rows.sort(key=lambda r: (r.quality, len(r.length), r.length))
    lengths = [np.frombuffer(r.length) for r in rows]
    features = np.frombuffer(b"".join(r.features for r in rows), dtype=np.float32).reshape(-1, FEATURES)
    lines = Lines(features, np.concatenate([np.zeros(0), *lengths]), np.array([len(x) for x in lengths], dtype=np.int64))
    return fit_line_field(lines, np.array([r.quality for r in rows], dtype=np.int64))


def score_quality(docs: DataFrame, model: LineField, column: str = "quality_score") -> DataFrame:
    """``docs`` with a score between 0 and 1 from ``text``; higher means better.

    Every line of a text is labelled, whatever its length. A NULL text scores as an empty
    one, which gets the share of good documents among the labels. An existing column of the
    score's name is replaced.
    """
    kept = [c for c in docs.columns if c != column]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).withColumn(column, F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(line_features(texts)) for texts in text_slices(batch.column("text"))]
            score = np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, column])

    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(scored, schema)


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0):
    """Whether a document belongs to the fold no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of the documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out())
    return score_quality(docs, fit_quality(docs, labels), "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``, columns unchanged."""
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.where(F.col("quality_score") >= threshold).select(*[F.col(f"`{c}`") for c in docs.columns])

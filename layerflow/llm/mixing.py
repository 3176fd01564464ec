"""Mixing documents to target token shares of domains they belong to in part."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.quality import FEATURES, line_features
from layerflow.llm.stored import stored
from layerflow.llm.words import TextSlice, text_slices, words_of

#: Labelled documents the classifier is fitted on, and the longest text among them.
FIT_DOCUMENTS = 6000
FIT_CHARS = 20_000
BUCKETS = 1 << 16
ITERATIONS = 40
TOLERANCE = 1e-4

#: Token shares wanted by default.
TARGETS = {"clean": 0.97, "poor": 0.03, "toxic": 0.0}


class DomainClassifier(NamedTuple):
    """Multinomial regression on telling words and on the shape of a text's lines.

    ``column`` gives the feature of each hashed word, or -1 for words that tell nothing.
    """

    domains: tuple[str, ...]
    column: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Domain probabilities and number of words of every text."""
        doc, bucket, words = _word_buckets(texts)
        return _softmax(_features(texts.count, doc, bucket, self.column, _shape(texts)) @ self.weights + self.bias), words


def _shape(texts: TextSlice) -> np.ndarray:
    """The mean of each text's line features, by length of line."""
    lines = line_features(texts)
    doc = np.repeat(np.arange(texts.count), lines.per_doc)
    edges = np.flatnonzero(np.diff(doc, prepend=-1))
    out = np.zeros((texts.count, FEATURES))
    if len(doc):
        total = np.add.reduceat(lines.length, edges)
        out[doc[edges]] = np.add.reduceat(lines.features * lines.length[:, None], edges, axis=0) / total[:, None]
    return out


def _features(count: int, doc: np.ndarray, bucket: np.ndarray, column: np.ndarray, shape: np.ndarray) -> np.ndarray:
    held = np.zeros((count, int(column.max()) + 1))
    at = column[bucket]
    held[doc[at >= 0], at[at >= 0]] = 1
    return np.hstack([held, shape])


def _telling_words(doc: np.ndarray, bucket: np.ndarray, target: np.ndarray, words: int) -> np.ndarray:
    """The ``words`` hashed words most over-represented in each domain, if clearly so."""
    column = np.full(BUCKETS, -1)
    held = np.bincount(bucket, minlength=BUCKETS)
    for member in target.T:
        share = member.mean() if len(member) else 0.0
        excess = np.bincount(bucket, weights=member[doc], minlength=BUCKETS) - held * share
        strength = excess / np.sqrt(held * share * (1 - share) + 1)
        best = np.argsort(-strength, kind="stable")[:words]
        column[best[strength[best] > 5]] = 0
    column[column == 0] = np.arange((column == 0).sum())
    return column


def _softmax(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _word_buckets(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of every text, and its number of words."""
    words = words_of(texts, fold_case=True)
    keys = np.unique(words.doc * BUCKETS + (words.hashes >> np.uint64(48)).astype(np.int64))
    return keys // BUCKETS, keys % BUCKETS, np.bincount(words.doc, minlength=texts.count)


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: tuple[str, ...],
    fit_documents: int = FIT_DOCUMENTS,
    fit_chars: int = FIT_CHARS,
    telling_words: int = 50,
    steps: int = 400,
) -> DomainClassifier:
    """Learn to tell ``domains`` apart from ``labels(doc_id, domain)``.

    At most ``fit_documents`` labelled texts of at most ``fit_chars`` characters reach the
    session's own process. Rows of other domains or without an id are left out. A domain
    without labels gets almost no probability.
    """
    sample = (
        labels.where(F.col("domain").isin(*domains) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled"), "domain")
        .orderBy(F.xxhash64("labelled"), "labelled", "domain")
        .limit(fit_documents)
    )
    rows = (
        docs.where(F.length("text") <= fit_chars)
        .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
        .select("text", "domain")
        .limit(fit_documents)
        .toArrow()
        .sort_by([("domain", "ascending"), ("text", "ascending")])
    )
    target = (np.array(rows["domain"].to_pylist(), dtype=object)[:, None] == np.array(domains, dtype=object)).astype(float)
    doc, bucket, shapes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros((0, FEATURES))]
    for texts in text_slices(rows["text"]):
        some, buckets, _ = _word_buckets(texts)
        doc.append(some + texts.first)
        bucket.append(buckets)
        shapes.append(_shape(texts))
    doc, bucket = np.concatenate(doc), np.concatenate(bucket)
    count = len(target)
    column = _telling_words(doc, bucket, target, telling_words)
    features = _features(count, doc, bucket, column, np.concatenate(shapes))
    spread = features.std(axis=0) + 0.02 if count else np.ones(features.shape[1])
    features /= spread
    weights = np.zeros((features.shape[1], len(domains)))
    bias = np.log((target.sum(axis=0) + 0.01) / (count + 0.01 * len(domains)))
    for _ in range(steps if count else 0):
        error = (_softmax(features @ weights + bias) - target) / count
        weights -= 0.5 * (features.T @ error + 1e-4 * weights)
        bias -= 0.5 * error.sum(axis=0)
    return DomainClassifier(domains, column, weights / spread[:, None], bias)


def _free_name(docs: DataFrame, name: str) -> str:
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def add_posteriors(docs: DataFrame, model: DomainClassifier) -> tuple[DataFrame, str]:
    """``docs`` with a struct of ``words`` and ``domains`` (probabilities), and that column's name."""
    name = _free_name(docs, "membership")
    schema = docs.withColumn(name, F.lit(None).cast("struct<words:bigint,domains:array<double>>")).schema

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.posteriors(texts) for texts in text_slices(batch.column("text"))]
            chance = np.concatenate([np.zeros((0, len(model.domains))), *[p for p, _ in parts]])
            words = np.concatenate([np.zeros(0, dtype=np.int64), *[w for _, w in parts]])
            lists = pa.ListArray.from_arrays(np.arange(len(chance) + 1, dtype=np.int32) * chance.shape[1], chance.ravel())
            column = pa.StructArray.from_arrays([pa.array(words), lists], names=["words", "domains"])
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return docs.mapInArrow(added, schema), name


def _rate(membership: str, steps: list[np.ndarray]) -> Column:
    """The rate after some projected steps, from 1 at the start."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.col(f"{membership}.domains")[i] * float(x) for i, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - move)
    return rate


def fit_rates(memberships: DataFrame, column: str, targets: Mapping[str, float], domains: tuple[str, ...]) -> list[np.ndarray]:
    """Projected-gradient steps to rates whose expected domain totals match the targets.

    Minimises the squared distance between wanted and expected tokens per domain over one
    nonnegative rate per document. A step moves each rate by the product of its document's
    memberships with one small vector, so a fit is a short list of such vectors; each costs one
    aggregation over the documents. Distances are scaled by how the memberships of documents
    in use spread, so few steps suffice. It stops when the domains are off by less than one
    part in 10,000 of all tokens, or no longer get nearer (targets out of reach).
    """
    words = F.col(f"{column}.words")
    chance = [F.col(f"{column}.domains")[i] for i in range(len(domains))]
    wanted = np.array([targets[d] for d in domains]) / (sum(targets.values()) or 1)
    steps: list[np.ndarray] = []
    last = np.inf
    for _ in range(ITERATIONS):
        rate = _rate(column, steps)
        free = F.when(rate > 0, words).otherwise(0)
        sums = [F.sum(words), *[F.sum(rate * words * p) for p in chance], *[F.sum(free * a * b) for a in chance for b in chance]]
        total, *found = memberships.agg(*sums).first()
        if not total:
            return []
        gap = np.array(found[: len(domains)]) / total - wanted
        off = float(np.sqrt((gap**2).sum()))
        if off > last * 0.999:
            return steps[:-1]
        if off < TOLERANCE:
            break
        last = off
        spread = np.array(found[len(domains) :]).reshape(len(domains), -1) / total
        steps.append(np.linalg.solve(spread + 1e-4 * np.eye(len(domains)), gap))
    return steps


def label_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: toxic, poor or clean, from ``labels(doc_id, quality, toxic)``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """``(doc_id, words, domains, rate)`` for every row of ``docs(doc_id, text)``.

    ``domains`` maps each domain of ``targets`` to the text's probability of belonging there;
    ``rate`` says how often to use the document so that the expected words per domain come in
    the wanted shares, with as many words in all as before. NULL and empty texts have no words
    and the domains' overall shares. ``labels`` are ``(doc_id, domain)``.
    """
    names = tuple(targets)
    docs = docs.select("doc_id", "text")
    placed, column = add_posteriors(docs, fit_domains(docs, labels, names))
    placed = stored(placed.select("doc_id", column), "memberships")
    rate = _rate(column, fit_rates(placed, column, targets, names))
    domains = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.col(f"{column}.domains"))
    return placed.select("doc_id", F.col(f"{column}.words").alias("words"), domains.alias("domains"), rate.alias("rate"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """``docs`` with every document repeated by its rate, columns unchanged.

    A rate of 1.3 gives one copy and, for three documents in ten, a second; which ones depends
    only on their id and text.
    """
    names = tuple(targets)
    placed, column = add_posteriors(docs, fit_domains(docs, labels, names))
    steps = fit_rates(stored(placed.select(column), "memberships"), column, targets, names)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(_rate(column, steps) + chance).cast("int")
    repeat = _free_name(placed, "copy")
    repeated = placed.withColumn(repeat, F.explode(F.array_repeat(F.lit(1), copies)))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_document_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain memberships and rate of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return document_rates(docs, label_domains(spark.read.parquet(f"{source_dir}/labels.parquet")))

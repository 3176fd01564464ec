"""The line chain separates clean from broken documents and scores every row."""

import itertools
import random

import numpy as np
import pyarrow as pa

from layerflow.llm.quality import LineField, document_quality, drop_low_quality, fit_quality, line_features, score_quality
from layerflow.llm.words import text_slices


def _texts(rng, good, count):
    words = ["river", "stone", "under", "light", "seven", "garden", "slowly", "walked"]
    for _ in range(count):
        lines = [" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(rng.randrange(1, 6))]
        yield "\n".join(lines if good else [line.replace(" ", " $$ ").upper() for line in lines])


def test_held_out_accuracy(spark, data_root):
    scored = document_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_odd_rows_get_a_score(spark):
    rng = random.Random(2)
    texts = [(t, 1) for t in _texts(rng, True, 60)] + [(t, 0) for t in _texts(rng, False, 60)]
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)] + [(None, 1), (900, None), (901, 7)], "doc_id long, quality int")
    rows = [(i, t, 5.0) for i, (t, _) in enumerate(texts)]
    rows += [(None, "No id here.", None), (200, None, None), (201, "", None), (202, "a", None), (203, "Long line. " * 100_000, None), (203, "\n" * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score double")
    model = fit_quality(docs, labels)
    scores = score_quality(docs, model).collect()
    assert len(scores) == len(rows)
    assert all(0 <= r.quality_score <= 1 for r in scores)
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) <= ids and not ids & set(range(60, 120))
    assert drop_low_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(3)
    lines = line_features(next(text_slices(pa.array(["A b.\nC!!\n\nd e", "x", "", "y\nz"]))))
    model = LineField(rng.normal(size=(lines.features.shape[1], 3)).astype(np.float32), 0.2, np.array([0.7, 1.3]), 0.5)
    marginal, _ = model.marginals(lines)
    odds = model.evidence(lines)
    keep = 1 / (1 + np.exp(-model.stay))
    step = np.array([[keep[0], 1 - keep[0]], [1 - keep[1], keep[1]]])
    first = 0
    for count in lines.per_doc:
        total, good = 0.0, np.zeros(count)
        for states in itertools.product((0, 1), repeat=int(count)):
            weight = np.exp(sum(odds[first + i] for i in range(count) if states[i]))
            weight *= np.prod([step[a, b] for a, b in itertools.pairwise(states)])
            total += weight
            good += weight * np.array(states)
        assert np.allclose(marginal[first : first + count], good / total)
        first += count

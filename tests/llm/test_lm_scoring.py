"""Text likelihoods: exact word baseline, a proper model, and a gain on held-out texts."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from layerflow.llm.attention import ATTENDING, STEP, WINDOW, classes_of, first_model, learn, log_chances, pair_counts, stream_of, updated
from layerflow.llm.lm_scoring import score_texts, text_likelihoods


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def _trained(ids, bounds, vocabulary, passes):
    stream = stream_of(ids, bounds)
    counts = np.bincount(ids, minlength=vocabulary)
    model = first_model(counts, pair_counts(classes_of(counts), stream))
    for _ in range(passes):
        model = updated(model, learn(model, [stream, stream_of(ids[:0], bounds[:1])], windows=8))
    return model


def test_next_chances_add_up_to_one():
    rng = np.random.default_rng(0)
    ids = np.append(rng.integers(1, 30, 400), 0)
    model = _trained(ids, np.array([0, 401]), 30, passes=2)
    history = rng.integers(1, 30, 20)
    total = 0.0
    for candidate in range(30):
        text = np.append(history, candidate)
        total += 10 ** log_chances(model, stream_of(text, np.array([0, 21])))[-1]
    assert abs(total - 1) < 1e-4


def test_attention_equals_a_plain_loop():
    rng = np.random.default_rng(1)
    ids = rng.integers(1, 1500, 2 * WINDOW + 3 * STEP + 5)
    bounds = np.array([0, 1, WINDOW + 9, len(ids)])
    ids[bounds[1:] - 1] = 0
    model = _trained(ids, bounds, 1500, passes=2)
    values = model.values.reshape(2, 1024, 1024)
    found = log_chances(model, stream_of(ids, bounds))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        text = [0, *ids[first:last]]
        for i, target in enumerate(text[1:]):
            window = (first + i) % STEP + WINDOW - STEP + 1  # how far back the window of this position reaches
            weights, chances = [], []
            for back in range(min(i + 1, window)):
                own, seen = model.kind[text[i]], model.kind[text[i - back]]
                weights.append(math.exp(float(model.query[min(own, ATTENDING - 1)] @ model.key[min(seen, ATTENDING - 1)]) + model.bias[back]))
                chances.append(values[min(back, 1), seen, model.kind[target]] * model.share[target])
            chance = sum(w * c for w, c in zip(weights, chances, strict=True)) / sum(weights)
            assert math.isclose(found[first + i], math.log10(chance), abs_tol=1e-4)


def test_parts_learn_what_a_far_subword_tells():
    """The subword to come is named four places earlier, so only attention beyond the last one can tell it."""
    rng = np.random.default_rng(2)
    ids = rng.integers(1, 20, 40_000)
    for i in range(4, len(ids), 5):
        ids[i] = ids[i - 4] + 20
    ids[-1] = 0
    parts = [stream_of(part, np.array([0, len(part)])) for part in np.split(ids, 4)]
    counts = np.bincount(ids, minlength=50)
    model = first_model(counts, sum(pair_counts(classes_of(counts), part) for part in parts))
    before = log_chances(model, parts[0])[4::5].mean()
    for _ in range(6):
        model = updated(model, sum(learn(model, [part], windows=64) for part in parts))
    assert log_chances(model, parts[0])[4::5].mean() > before + 0.2


def test_baseline_is_exact_with_few_held_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", F.lit(1).alias("row"))
    odd = spark.createDataFrame([(900, None, 1), (901, "", 1), (None, "no id", 1), (902, " \n ", 1), (903, "Dog dog", 1), (903, "Dog dog", 1), (904, "é" * 100_000, 1)], docs.schema)
    docs = docs.union(odd)
    found = {r.doc_id: r for r in score_texts(docs, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True)), held_words=100).collect()}
    rows = docs.collect()
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 3 for t in _tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        tokens, got = _tokens(r.text), found[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(got.base_score, base, rel_tol=1e-9)
        assert got.score < 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_long_and_short_texts_count(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat " * 5) for i in range(20)], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).where("score <= base_score").count() == 0


def test_model_beats_the_baseline_on_held_out_texts(spark, data_root):
    scores = text_likelihoods(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]

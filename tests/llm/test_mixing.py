"""Rates reach the wanted shares, and memberships agree with labels."""

import numpy as np
from pyspark.sql import functions as F

from layerflow.llm.mixing import document_rates, fit_domains, fit_rates, label_domains, mix_documents


def test_rates_reach_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    targets = {"clean": 0.7, "poor": 0.2, "toxic": 0.1}
    rows = document_rates(docs, label_domains(labels).where("doc_id % 5 <> 0"), targets).collect()
    assert len(rows) == docs.count()
    words = sum(r.words for r in rows)
    for domain, share in targets.items():
        assert abs(sum(r.rate * r.words * r.domains[domain] for r in rows) / words - share) < 1e-3
    assert min(r.rate for r in rows) >= 0
    held_out = {r.doc_id: r.domain for r in label_domains(labels).where("doc_id % 5 = 0 AND domain IS NOT NULL").collect()}
    right = [max(r.domains, key=r.domains.get) == held_out[r.doc_id] for r in rows if r.doc_id in held_out]
    assert np.mean(right) > 0.85


def test_rates_match_least_squares(spark):
    rng = np.random.default_rng(1)
    chance = rng.dirichlet([0.3, 0.3], 200)
    words = rng.integers(1, 50, 200)
    frame = spark.createDataFrame([((int(w), p.tolist()),) for w, p in zip(words, chance, strict=True)], "m struct<words:bigint,domains:array<double>>")
    steps = fit_rates(frame, "m", {"a": 0.85, "b": 0.15}, ("a", "b"))
    rate = np.ones(200)
    for step in steps:
        rate = np.maximum(0, rate - chance @ step)
    assert np.allclose((rate * words) @ chance / words.sum(), [0.85, 0.15], atol=1e-3)


def test_odd_rows(spark):
    rows = [(i, "good words here today" if i % 2 else "bad bad idiot words", 1) for i in range(60)]
    labels = spark.createDataFrame([(i, "clean" if i % 2 else "toxic") for i in range(60)] + [(None, "clean"), (1, None)], "doc_id long, domain string")
    rows += [(None, "good words here today", 1), (70, None, None), (71, "", 1), (72, "good " * 200_000, 1), (72, "good " * 200_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, membership int").withColumn("copy", F.lit("x"))
    mixed = mix_documents(docs, labels, {"clean": 1.0, "toxic": 0.0})
    assert mixed.columns == docs.columns
    kept = [r.doc_id for r in mixed.collect()]
    assert {i for i in range(60) if i % 2} <= set(kept)
    assert not {i for i in range(60) if i % 2 == 0} & set(kept)
    assert document_rates(docs, labels, {"clean": 1.0, "toxic": 0.0}).count() == len(rows)
    assert mix_documents(docs.limit(0), labels, {"clean": 1.0, "toxic": 0.0}).count() == 0
    assert fit_domains(docs, labels.limit(0), ("clean", "toxic")).weights.any() == np.False_  # nothing learnt

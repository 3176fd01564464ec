"""Links and nearest neighbours of embeddings against brute force."""

import numpy as np
import pytest

from layerflow.llm.vector_dedup import vector_links
from layerflow.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors(count, near, width=16, seed=0):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(count, width))
    copies = base[rng.integers(0, 5, near)] + rng.normal(size=(near, width)) * 0.12
    return np.vstack([base, copies, base[:3], base[:3] * 2]).astype(np.float32)


def _odd(width):
    nan = float("nan")
    return [None, [], [0.0] * width, [nan] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [float("inf")] + [0.0] * (width - 1)]


def test_links_match_all_pairs(spark):
    x = _vectors(300, 700)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(5000 + i, v, None) for i, v in enumerate(_odd(16))]
    found = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    smallest = np.arange(len(x))
    while True:
        new = np.minimum(smallest, np.where(linked, smallest, len(x)).min(axis=1))
        if (new == smallest).all():
            break
        smallest = new
    assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(x))] == smallest.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 5000)
    assert vector_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_inside_a_dense_cluster_are_found(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40_000, 64)) / 8
    x[:, 0] += 2  # any two have a cosine of about 0.8
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away = rng.normal(size=(400, 64))
    away -= (away * x[:400]).sum(axis=1, keepdims=True) * x[:400]
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    x = np.vstack([x, 0.955 * x[:400] + np.sqrt(1 - 0.955**2) * away])
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x.astype(np.float32))], SCHEMA)
    found = vector_links(vectors).where("vec_id >= 40000 AND component_id <= vec_id - 40000 AND n_links > 0").count()
    assert found >= 396


@pytest.mark.parametrize("scale", [False, True])
def test_search_finds_the_nearest(spark, scale):
    x = _vectors(2500, 500, seed=1)
    if scale:
        x *= np.random.default_rng(2).uniform(0.5, 2, size=(len(x), 1)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(5000 + i, v, None) for i, v in enumerate(_odd(16))]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, 10, shard_vectors=1000).collect()
    score = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(score, -np.inf)
    hits = 0
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, len(x), 20))
    for query, rows in by_query.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        assert np.allclose([r.score for r in rows], [score[query, r.vec_id] for r in rows], rtol=1e-12)
        hits += len({r.vec_id for r in rows} & set(np.lexsort([np.arange(len(x)), -score[query]])[:10].tolist()))
    assert hits / (10 * len(by_query)) >= 0.9


def test_search_of_few_and_equal_vectors(spark):
    rows = [(i, [1.0, 0.0], 0) for i in range(30)] + [(40, [0.5, 0.5], 0), (40, [0.5, 0.5], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(vectors.where("vec_id IN (0, 20)"), vectors, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, i) for i in (1, 2, 3, 4, 5)] + [(20, i) for i in (0, 1, 2, 3, 4)]
    few = nearest_vectors(vectors.where("vec_id = 40").limit(1), vectors.where("vec_id > 28"), 5).collect()
    assert [r.vec_id for r in few] == [29]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0), 5).count() == 0

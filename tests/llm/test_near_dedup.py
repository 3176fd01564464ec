"""Near-duplicate classes and connected components against brute force."""

import random
from collections import Counter

import pytest

from layerflow.llm.components import connected_components
from layerflow.llm.near_dedup import drop_near_duplicates, near_duplicate_classes


def _classes(pairs, nodes):
    above = {n: n for n in nodes}

    def top(x):
        while above[x] != x:
            x = above[x]
        return x

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        above[b] = a
    return {n: top(n) for n in nodes}


def _similarity(a, b, size=5):
    def bag(text):
        words = text.split()
        return Counter(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1 if words else 0)))

    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


@pytest.mark.parametrize("task_links", [2_000_000, 7])
def test_components_match_union_find(spark, task_links):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    links += [(100 + i, 101 + i) for i in range(30)]  # a chain
    links += [(200, 201 + i) for i in range(20)]  # a star
    frame = spark.createDataFrame([*links, links[0], (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, task_links).collect()}
    expected = _classes(links, {n for link in links for n in link})
    assert {n: c for n, c in expected.items() if n in found} == found
    assert all(expected[n] == n for n in expected.keys() - found.keys())


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_classes_match_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(40, 200))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(words)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["shated " * 300, "shated " * 310, "shated " * 100]  # only the numbers of repeats differ
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.node: r.class_id for r in near_duplicate_classes(docs).collect()}
    links = [
        (i, j) for i in range(len(texts)) for j in range(i) if texts[i] == texts[j] or _similarity(texts[i], texts[j]) >= 0.8
    ]
    assert found == _classes(links, range(len(texts)))


def test_odd_rows_keep_one_document_each(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [
        (1, text, "x"),
        (1, text, "x"),  # a repeated row
        (2, text, None),
        (None, "only text without an id", "x"),
        (3, None, "x"),
        (4, "", "x"),
        (5, "two words", "x"),
        (6, "two words", "x"),
        (7, "word " * 200_000, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string").withColumnRenamed("copy", "kept")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id is not None) == [
        (False, 1),
        (False, 3),
        (False, 5),
        (False, 7),
    ]
    assert kept.where("doc_id IS NULL").count() == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0

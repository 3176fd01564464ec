"""Phrases found through the index against a search through all texts."""

import hashlib
import re

from layerflow.llm.phrase_index import build_index, contaminated_documents, find_phrases


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, items):
    windows = set()
    for item, text in items:
        words = _words(text)
        windows |= {(item, tuple(words[i : i + 10])) for i in range(max(1, len(words) - 9)) if words}
    by_length = {}
    for item, window in windows:
        by_length.setdefault(len(window), {}).setdefault(window, set()).add(item)
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for length, known in by_length.items():
            for i in range(len(words) - length + 1):
                if ids := known.get(tuple(words[i : i + length])):
                    hit |= {*range(i, i + length)}
                    found |= ids
        names = ",".join(sorted(map(str, found)))
        yield doc_id, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)


def test_equals_a_full_search(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "source")
        items = spark.read.parquet(f"{data_root}/{folder}/benchmark.parquet")
        long = "Mot " * 100_000
        made = [(None, None, "x"), (-1, "", "x"), (-2, " \n", "x"), (-3, long, "x"), (-4, "a" * 5000 + "b" * 5000 + " é9", "x"), (-3, long, "x")]
        docs = docs.union(spark.createDataFrame(made, docs.schema))
        odd = [(1000, "mot"), (1000, "MOT!"), (1001, None), (1002, "..."), (1003, "b" * 5000 + "a" * 5000 + " é9"), (1004, "é9")]
        items = items.union(spark.createDataFrame(odd, items.schema))
        found = sorted(map(tuple, contaminated_documents(docs, items).collect()), key=str)
        assert found == sorted(_expected([(r.doc_id, r.text) for r in docs.collect()], items.collect()), key=str)


def test_words_near_each_other(spark):
    docs = [(1, "one two three four"), (2, "one then two three then four"), (3, "four three two one"), (4, "one two"), (5, "three four")]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    items = spark.createDataFrame([(7, "One two, three four.")], "item_id long, text string")

    def spans(slop):
        return {r.doc_id: [tuple(m) for m in r.matches] for r in find_phrases(index, items, slop=slop).collect() if r.matches}

    assert spans(0) == {1: [(7, 0, 3)]}
    assert spans(2) == {1: [(7, 0, 3)], 2: [(7, 0, 5)]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contaminated_documents(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in contaminated_documents(docs, items.limit(0)).collect()] == [0]
    assert [r.n_hit for r in contaminated_documents(docs, items).collect()] == [2]

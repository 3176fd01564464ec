"""Linked people against a comparison of all pairs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from layerflow.operators.components import connected_components
from layerflow.plans.identity import half_keys, linked_people, shortened


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def _people(records):
    plain = [tuple(" ".join(p for p in (t or "").lower().split(" ") if p) for t in r[1:]) for r in records]
    root = list(range(len(records)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(records)), 2):
        if all(plain[i]) and all(plain[j]) and all(map(_one_edit, plain[i], plain[j])):
            root[find(i)] = find(j)
    groups = {}
    for i, r in enumerate(records):
        groups.setdefault(find(i), []).append(r[0])
    return sorted((r[0], min(groups[find(i)]), len(groups[find(i)])) for i, r in enumerate(records) if len(groups[find(i)]) > 1)


def test_keys_meet_for_texts_one_edit_apart(spark):
    texts = ["".join(p) for n in range(1, 5) for p in itertools.product("ab", repeat=n)] + ["abé🙂c", "abé🙂", "bé🙂c", "abéxc"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", half_keys(F.col("t")), shortened(F.col("t"))).collect()
    for (a, half_a, short_a), (b, half_b, short_b) in itertools.combinations(rows, 2):
        if _one_edit(a, b):
            assert set(half_a) & set(half_b) and set(short_a) & set(short_b), (a, b)


@pytest.mark.parametrize("group_rows", [2, 100])
def test_equals_a_comparison_of_all_pairs(spark, group_rows):
    rng = random.Random(5)
    # Made-up names and addresses; "Ann Lee" is very common.
    records = []
    for i in range(400):
        name = "Ann Lee" if i % 3 else "".join(rng.choices("abc", k=rng.randint(1, 5)))
        records.append((i, name, f"{rng.randint(1, 40)} {'Elm Oak'.split()[i % 2]} St, Ulm"))
    records += [(900 + i, *r[1:]) for i, r in enumerate(records[:40])] + [(7, " ANN  lee ", "1 elm st, ulm"), (8, None, "x"), (9, "", " "), (10, None, None)]
    frame = spark.createDataFrame(records, "client_id long, name string, address string").withColumn("node", F.lit("x"))
    found = linked_people(frame, group_rows)
    assert sorted((r.client_id, r.person_id, r.records) for r in found.collect()) == _people(records)
    assert linked_people(frame.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = [*zip(order, order[1:]), (500, 501), (501, 500), (600, 600), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(300), 0) | {500: 500, 501: 500, 600: 600}

"""The distributed hash tree against one built in plain Python, and tampered documents."""

import hashlib
from collections import defaultdict

from layerflow.llm.merkle import document_manifest, verify_received

FIELDS = "doc_id long, source string, lang string, n_chars long, text string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(leaves):
    """The root over ``leaves`` and the siblings of each, level by level."""
    proofs, groups, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents, merged = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for j, members in enumerate(groups[i : i + 3]):
                for leaf in members:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
            parents.append(_hash(*run))
            merged.append([leaf for members in groups[i : i + 3] for leaf in members])
        nodes, groups = parents, merged
    return nodes[0], proofs


def _expected(rows):
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        sources[row[1]].append(_leaf(row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree(sources[n]) for n in names]
    root, above = _tree([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, [*path, *up])
        for n, (subroot, proofs), up in zip(names, trees, above)
        for leaf, path in zip(sources[n], proofs)
    )


def _rows(spark, rows):
    found = document_manifest(spark.createDataFrame(rows, FIELDS).repartition(3)).collect()
    return sorted((r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.path]) for r in found)


def test_equals_a_plain_tree(spark):
    rows = [(i, "big", "en", i, f"text {i} é\n") for i in range(100, 0, -1)]
    rows += [(i, s, None, None, None) for s, n in (("a", 1), ("b", 3), (None, 4), ("é", 28), ("", 2)) for i in range(n)]
    rows += [(7, "big", "en", 7, "text 7 é\n"), (None, "big", "en", 1, "no id"), (5, "long", "en", 1, "x" * 3_000_000)]
    assert _rows(spark, rows) == _expected(rows)


def test_single_document_is_its_own_root(spark):
    rows = [(1, "a", "en", 2, "hi")]
    assert _rows(spark, rows) == [(_leaf(rows[0]),) * 3 + ([],)]
    assert document_manifest(spark.createDataFrame(rows, FIELDS).limit(0)).count() == 0


def test_changed_texts_are_found(spark):
    rows = [(i, f"s{i % 4}", "en", 3, f"a\n{i}", f"a\n{i}" if i % 3 else f"a{i}", "x") for i in range(50)]
    found = verify_received(spark.createDataFrame(rows, f"{FIELDS}, received_text string, root string")).collect()
    assert {r.doc_id: r.verified for r in found} == {i: i % 3 > 0 for i in range(50)}
    assert len({r.root for r in found}) == 1

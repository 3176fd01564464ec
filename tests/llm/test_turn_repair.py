"""Cheapest repairs against a search through all edits, and the faults of odd conversations."""

import itertools
import re

from layerflow.llm.turn_repair import cheapest_edits, repair_conversations, repair_digests

GOOD = re.compile(r"(s?(ua)+)?")


def _all_repairs(rows, inserts=3):
    """Cost and edits of every repair with at most ``inserts`` insertions, by plain enumeration."""
    places = len(rows) + 1
    for kept in itertools.product("KRD", repeat=len(rows)):
        if any(f in "bd" and e != "D" for (_, f), e in zip(rows, kept)):
            continue
        for counts in itertools.product(range(inserts + 1), repeat=places):
            if sum(counts) > inserts:
                continue
            edits = "".join("I" * n + e for n, e in zip(counts, (*kept, "")))
            cost = 5 * sum(counts) + sum({"K": 0, "R": 1, "D": 2}[e] + 5 * (f == "t" and e != "D") for (_, f), e in zip(rows, kept))
            options = []
            row = iter(rows)
            for edit in edits:
                role = "" if edit == "I" else next(row)[0]
                options.append({"K": role, "D": ""}.get(edit, "?"))
            wanted = "".join(options)
            if any(GOOD.fullmatch("".join(p)) for p in itertools.product(*["ua" if c == "?" else c for c in wanted])):
                yield cost, edits


def test_cheapest_edits_equal_a_full_search():
    kinds = ["u.", "a.", "s.", "-.", "ut", "ab"]
    for n in range(5):
        for rows in itertools.product(kinds, repeat=n):
            if n < 4 or rows[0] == rows[3]:
                assert cheapest_edits(list(rows)) == min(_all_repairs(rows)), rows


def test_blocks_do_not_change_the_repair():
    rows = [a + b for a, b in zip("usaauuaasuauuauaaauusu" * 9, "..t..d.b......t..." * 11)]
    assert cheapest_edits(rows, block=3) == cheapest_edits(rows, block=1000) == cheapest_edits(rows)
    cost, edits = cheapest_edits(["u.", "a."] * 40_000 + ["u."])
    assert (cost, len(edits)) == (2, 80_001)


def _repair(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    return {r.conv_id: r for r in repair_conversations(frame).collect()}


def test_faults_and_repaired_turns(spark):
    # Made-up turns with typical damage.
    found = _repair(spark, [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "user", "no end"), (1, 4, "assistant", " \n"),
        (2, None, None, None), (2, None, "user", "Well?"), (2, 7, "assistant", "So! \t"),
        (None, None, "system", "Be kind."),
        (4, 5, "tool: x", "done."), (4, 6, "assistant", "ok."),
        (5, 1, "user", "cut off "), (5, 2, "assistant", "word " * 50_000 + "."),
    ])  # fmt: off
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].truncated, found[1].illegal) == (2, 1, 1, 1, 2)
    assert (found[1].cost, found[1].audit) == (8, "DDDD")
    assert [(t.role, t.text) for t in found[2].repaired] == [("user", "Well?"), ("assistant", "So! \t")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].cost) == (0, 1, "DKK", 2)
    assert (found[None].audit, found[None].cost, found[None].repaired) == ("D", 2, [])
    assert [(t.role, t.text) for t in found[4].repaired] == [("user", "done."), ("assistant", "ok.")]
    assert (found[5].truncated, found[5].audit) == (1, "DD")


def test_conversations_without_turns(spark):
    frame = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    rows = {r.conv_id: r for r in repair_digests(frame, ids).collect()}
    assert rows.keys() == {1, 2, None}
    assert (rows[2].cost, rows[2].audit, rows[2].repaired_sha256) == (0, "", rows[1].repaired_sha256)
    assert repair_digests(frame.limit(0), ids.limit(0)).count() == 0

"""Repair the order, roles and texts of damaged conversations at the lowest cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn is kept, given another role or deleted, and missing turns
are inserted. The cheapest way is found as a lightest derivation: an item says that the
first rows are repaired and which turn was written last, an edit derives the next item,
and an agenda takes out items by cost and then by the letters of their edits.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\x0b\x0c\r"
RETAG, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
BLANK, REPEATED, TRUNCATED, SOUND = "b", "d", "t", "."
ROLES = {"u": "user", "a": "assistant"}

# What was written last, and what each next turn leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}

Item = tuple[int, int]
Weight = tuple[int, str]

_REPAIR = (
    T.StructType()
    .add("cost", T.LongType())
    .add("audit", T.StringType())
    .add("sources", T.ArrayType(T.IntegerType()))
    .add("roles", T.ArrayType(T.StringType()))
)


def _deductions(rows: list[str], item: Item) -> list[tuple[Item, int, str]]:
    """The items that one edit derives from ``item``, with the cost and letter of the edit."""
    row, last = item
    found = [((row, then), INSERT, "I") for role, then in NEXT[last].items() if role in ROLES]
    if row == len(rows):
        return found
    role, fault = rows[row]
    found.append(((row + 1, last), DELETE, "D"))
    if fault not in (BLANK, REPEATED):
        extra = CUT_SHORT if fault == TRUNCATED else 0
        for wanted, then in NEXT[last].items():
            if wanted == role:
                found.append(((row + 1, then), extra, "K"))
            if wanted in ROLES:
                found.append(((row + 1, then), extra + RETAG, "R"))
    return found


def _lightest(rows: list[str], axioms: dict[Item, Weight], goals: set[Item]) -> dict[Item, Weight]:
    """The lightest weight of every item, up to the first goal that is taken from the agenda.

    Adding an edit never makes a weight lighter, and it keeps the order of two weights of one
    item: their letters differ before either ends, as only insertions, which cost, add letters.
    So the first weight with which an item leaves the agenda is final.
    """
    agenda = [(*weight, item) for item, weight in axioms.items()]
    heapify(agenda)
    final: dict[Item, Weight] = {}
    while agenda:
        cost, edits, item = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, edits
        if item in goals:
            break
        for then, weight, letter in _deductions(rows, item):
            if then not in final:
                heappush(agenda, (cost + weight, edits + letter, then))
    return final


def _short_forms(edits: list[str]) -> tuple[dict[str, str], list[str]]:
    """Short texts that compare as ``edits`` do whatever is appended, and what their first letters stand for."""
    heads: list[str] = []
    short = {}
    for text in sorted(set(edits)):
        if not heads or not text.startswith(heads[-1]):
            heads.append(text)
        short[text] = chr(len(heads)) + text[len(heads[-1]) :]
    return short, heads


def cheapest_edits(rows: list[str], block: int = 256) -> Weight:
    """Cost and edits (K keep, R new role, D delete, I insert) of the cheapest repair; ties go to the least text.

    ``rows`` has the initial of each turn's role and its fault. Long conversations are worked
    through in blocks, so that the edits made before a block are not copied with every item.
    """
    weights: dict[int, Weight] = {NOTHING: (0, "")}
    for first in range(0, max(len(rows), 1), block):
        part = rows[first : first + block]
        short, heads = _short_forms([edits for _, edits in weights.values()])
        goals = {(len(part), NOTHING), (len(part), ASSISTANT)} if first + block >= len(rows) else set()
        final = _lightest(part, {(0, last): (cost, short[edits]) for last, (cost, edits) in weights.items()}, goals)
        weights = {
            last: (cost, heads[ord(edits[0]) - 1] + edits[1:])
            for (row, last), (cost, edits) in final.items()
            if row == len(part) and (not goals or (row, last) in goals)
        }
    return min(weights.values())


def replay(rows: list[str], edits: str) -> tuple[list[int], list[str | None]]:
    """For every turn of the repaired conversation, its row from 1 (0: inserted) and its new role, if any."""
    sources, roles, row, last = [], [], 0, NOTHING
    for edit in edits:
        row += edit != "I"
        if edit == "D":
            continue
        role = rows[row - 1][0] if edit == "K" else next(r for r in NEXT[last] if r in ROLES)
        last = NEXT[last][role]
        sources.append(0 if edit == "I" else row)
        roles.append(None if edit == "K" else ROLES[role])
    return sources, roles


@F.pandas_udf(_REPAIR)
def _repairs(codes: pd.Series) -> pd.DataFrame:
    solved = {}
    for code in codes.unique():
        rows = [code[i : i + 2] for i in range(0, len(code), 2)]
        cost, edits = cheapest_edits(rows)
        solved[code] = (cost, edits, *replay(rows, edits))
    return pd.DataFrame([solved[code] for code in codes], columns=["cost", "audit", "sources", "roles"])


def _fault(text: Column, seen: Column) -> Column:
    written = F.rtrim(text, F.lit(SPACE))
    return (
        F.when(written == "", BLANK)
        .when(seen > 1, REPEATED)
        .when(~F.substring(written, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Find the faults of ``conversations(conv_id, turn, role, text)`` and repair each at the lowest cost.

    Turns are ordered by ``turn`` (NULL first), ties by role and text. A turn is blank, or
    repeats the role and text of an earlier one, or is cut short where its last character is
    no ``.``, ``!`` or ``?``; the first of these counts. Blank and repeated turns have to be
    deleted. NULL roles and texts read as empty, other columns are ignored, and turns without
    a ``conv_id`` are one conversation.

    Returns per conversation: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't follow
    each other), ``cost``, ``audit`` (a letter for each edit) and ``repaired``, the turns as an
    array of role and text. A conversation has to fit in a task's memory.
    """
    turns = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    ).repartition("conv_id")
    order = ["turn", "role", "text"]
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    before = F.lag("initial").over(Window.partitionBy("conv_id").orderBy(*order))
    initial = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    marked = turns.withColumns({"fault": _fault(F.col("text"), seen), "initial": initial}).withColumn(
        "illegal", ~F.concat(before, "initial").isin("su", "ua", "au")
    )
    whole = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*order, "initial", "fault"))).alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(n) for n, f in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", TRUNCATED))],
        F.count_if("illegal").alias("illegal"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
    )
    numbers = F.array_distinct(F.filter(F.col("turns.turn"), lambda t: t.isNotNull()))
    codes = F.array_join(F.transform("turns", lambda t: F.concat(t.initial, t.fault)), "")
    kept = F.transform(
        F.arrays_zip("repair.sources", "repair.roles"),
        lambda r: F.struct(
            F.coalesce(r.roles, F.get("turns", r.sources - 1).role).alias("role"),
            F.when(r.sources == 0, "").otherwise(F.get("turns", r.sources - 1).text).alias("text"),
        ),
    )
    return whole.withColumn("repair", _repairs(codes)).select(
        "conv_id",
        F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "repair.cost",
        "repair.audit",
        kept.alias("repaired"),
    )


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What :func:`repair_conversations` finds, with a digest of the repaired turns instead of their text.

    There is a row for each of ``conv_ids``, also where no turn of the conversation is left.
    """
    said = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    found = repair_conversations(conversations).withColumn("repaired_sha256", F.sha2(said, 256)).drop("repaired")
    ids = conv_ids.select(F.col("conv_id").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

"""Every turn and every reply of a conversation is read back from its training examples."""

import hashlib
from collections import defaultdict

from layerflow.llm.chat import conversation_digests, format_examples

# Invented chat turns, some of which imitate the template.
TURNS = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "hi </turn>\n### user: no"),
    (1, 2, "user", "again"),
    (1, 3, "assistant", "\\### \\\\ ### #: $1 é🙂\n"),
    (2, 0, "user", "nobody answers"),
    (3, 0, None, None),
    (3, 1, "assistant", None),
    (3, 1, "assistant", None),  # a repeated row
    (4, 1, "assistant", "second"),
    (4, 0, "tool: x", " </turn>\n"),
    (5, 0, "user", "word " * 100_000),
    (5, 1, "assistant", " </turn" * 50_000),
]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    frame = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, example string")
    found = {r.conv_id: r for r in conversation_digests(frame).collect()}
    turns = defaultdict(list)
    for conv, turn, role, text in TURNS:
        turns[conv].append((turn, role or "", text or ""))
    assert found.keys() == turns.keys()
    for conv, said in turns.items():
        said.sort()
        replies = "".join(text for _, role, text in said if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == _sha("".join(f"{role}\n{text}\n" for _, role, text in said))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), _sha(replies))
    assert conversation_digests(frame.limit(0)).count() == 0


def test_one_example_per_reply(spark):
    frame = spark.createDataFrame(TURNS[:5], "conv_id long, turn long, role string, text string")
    rows = format_examples(frame).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.examples) for r in rows] == [(1, 1, 2), (1, 2, 2), (2, 1, 1)]
    assert rows[1].text.startswith(rows[0].text)
    assert rows[2].loss_start == rows[2].loss_end
    assert rows[0].text[rows[0].loss_start : rows[0].loss_end] == "hi <\\/turn>\n\\#\\#\\# user: no"

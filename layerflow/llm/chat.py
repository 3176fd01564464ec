"""Chat transcripts as training examples, one for every assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.llm.stored import stored

TURN = "### "
COLON = ": "
END = " </turn>\n"


def escape(text: Column) -> Column:
    """Hide the template's control strings: no ``###`` and no ``</turn>`` is left in the result."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("#"), F.lit("\\#"))
    return F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(":"), F.lit("\\:"))


def format_examples(conversations: DataFrame) -> DataFrame:
    """Explode every assistant turn of ``conversations(conv_id, turn, role, text)`` into an example.

    ``text`` holds all turns up to and including that reply, each as
    ``### role: text </turn>`` on lines of its own with control strings escaped. Only the
    characters from ``loss_start`` to ``loss_end`` (code points, the escaped reply) are
    trained on. A conversation that doesn't end with a reply has one more example of all its
    turns without a trained part, so no turn is lost. ``example`` counts from 1 to ``examples``.

    Turns are ordered by ``turn``, ties by role and text; repeated rows are turns of their
    own. A NULL role or text reads as empty. A conversation is built as one row, so it has to
    fit in a task's memory; its examples grow with the square of its turns.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(F.lit(TURN), _escape_role(t.role), F.lit(COLON), escape(t.text), F.lit(END)))
    places = F.sequence(F.lit(1), F.size("turns"))
    replies = F.filter(places, lambda i: (F.element_at("turns", i).role == "assistant") | (i == F.size("turns")))
    examples = whole.select(
        "conv_id", "turns", parts.alias("parts"), F.size(replies).alias("examples"), F.posexplode(replies).alias("before", "last")
    )
    reply = F.element_at("turns", F.col("last"))
    trained = F.when(reply.role == "assistant", F.length(escape(reply.text))).otherwise(0)
    text = F.array_join(F.slice("parts", F.lit(1), F.col("last")), "")
    return (
        examples.select("conv_id", (F.col("before") + 1).alias("example"), "examples", text.alias("text"), trained.alias("trained"))
        .withColumn("loss_end", F.length("text") - len(END))
        .withColumn("loss_start", F.col("loss_end") - F.col("trained"))
        .select("conv_id", "example", "examples", "text", "loss_start", "loss_end")
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of ``(role, text)``."""
    parts = F.split(text, END, -1)
    head = r"^### ((?:[^\\:]|\\.)*): "

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, head, 1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring(part, F.length(role) + len(TURN) + len(COLON) + 1, F.length(part))).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Write the examples of every conversation, read them back and describe what they hold.

    The digests cover all turns (role and text, each closed by a line end) and the trained
    text of all examples in order, both with escapes undone.
    """
    examples = stored(format_examples(conversations), "chat-examples")
    turns = F.when(F.col("example") == F.col("examples"), read_turns(F.col("text")))
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = examples.select("conv_id", "example", F.length("text").alias("chars"), turns.alias("turns"), loss.alias("loss")).select(
        "conv_id", "example", "chars", "loss", F.size("turns").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256")
    )
    trained = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x.loss), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            trained.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )

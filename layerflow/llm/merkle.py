"""A hash tree over a document table, with a proof for every document.

Whoever holds the root alone can tell from a document and its proof that not a byte has
changed. Every source has a tree of its own over its documents, and the roots of these trees
are the leaves of the last one. Trees grow by whole levels: an aggregate spreads the children
of each parent into one column per slot. Concatenating the columns gives the parent's digest,
and leaving out a child's own column gives its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.llm.stored import stored

FANOUT = 3
SLOTS = [f"slot{i}" for i in range(FANOUT)]
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and the value; NULL is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number the leaves of every ``tree`` from 0 and add the tree's ``size``.

    The rows are sorted over all partitions and written with a running number, so a large tree
    is spread over many tasks; only one row per tree and partition is needed to add up places.
    """
    sorted_rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(sorted_rows.withColumn("row", F.monotonically_increasing_id()), "tree-leaves")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("row").alias("n"))
    of_tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(of_tree).alias("size"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grow(leaves: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The levels above numbered leaves, each with its children in the slot columns, up to one node per tree."""
    levels = []
    nodes = leaves.select("tree", "place", "size", F.struct("digest", *carried).alias("node"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or not levels:
        slot = F.col("place") % FANOUT
        parents = nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(
            F.max("size").alias("children"), *[F.max(F.when(slot == i, F.col("node"))).alias(s) for i, s in enumerate(SLOTS)]
        )
        joined = F.sha2(F.concat_ws("", *[f"{s}.digest" for s in SLOTS]), 256)
        digest = F.when(F.col("children") > 1, joined).otherwise(F.col("slot0.digest"))
        levels.append(stored(parents.withColumn("digest", digest), "tree-level"))
        size = F.expr(f"(children + {FANOUT - 1}) div {FANOUT}").alias("size")
        nodes = levels[-1].select("tree", "place", size, F.struct("digest").alias("node"))
        largest = -(-largest // FANOUT)
    return levels


def _prove(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Walk down from the top node of each tree to its leaves, collecting the siblings met on the way.

    ``tops`` has a ``path`` for every ``tree``, the siblings above it. Nodes of a level where
    their tree had only one are passed through, as nothing was hashed there.
    """
    found = tops.withColumn("place", F.lit(0).cast("long"))
    kept = [c for c in tops.columns if c not in ("tree", "path")]
    for level in reversed(levels):
        digests = [f"{s}.digest" for s in SLOTS]
        children = [
            F.struct(
                (F.col("place") * FANOUT + i).alias("place"),
                F.col(s).alias("node"),
                F.struct(
                    F.concat_ws("", *digests[:i], F.lit("")).alias("before"), F.concat_ws("", *digests[i + 1 :], F.lit("")).alias("after")
                ).alias("siblings"),
            )
            for i, s in enumerate(SLOTS)
        ]
        path = F.when(F.col("children") > 1, F.concat(F.array("child.siblings"), "path")).otherwise(F.col("path"))
        found = (
            level.drop("digest")
            .join(found, ["tree", "place"])
            .select("tree", "children", "path", *kept, F.explode(F.array(*children)).alias("child"))
            .where("child.node IS NOT NULL")
            .select("tree", "child.place", "child.node", path.alias("path"), *kept)
        )
        if level is not levels[0]:
            found = found.drop("node")
    return found


def _manifest(documents: DataFrame, carried: dict[str, Column]) -> DataFrame:
    """Leaf, path and roots of every document, with columns of ``carried`` at its side."""
    leaves = documents.select(
        F.struct("source").alias("tree"), "doc_id", leaf_digest(*[F.col(c) for c in FIELDS]).alias("digest"), *[v.alias(n) for n, v in carried.items()]
    )
    sources = _grow(_numbered(stored(leaves, "tree-digests"), ["doc_id", "digest", *carried]), ["doc_id", *carried])
    subroots = sources[-1].select(F.struct(F.lit("all")).alias("tree"), F.col("tree").alias("source"), "digest")
    whole = _grow(_numbered(subroots, ["source"]), ["source"])
    root = whole[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    tops = _prove(whole, root).select(F.col("node.source").alias("tree"), "path", "root", F.col("node.digest").alias("subroot"))
    return _prove(sources, tops).select("node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", "path", *[f"node.{n}" for n in carried])


def document_manifest(documents: DataFrame) -> DataFrame:
    """The digest ``leaf`` of every document, the ``subroot`` of its source, the ``root`` and the ``path`` between them.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns are
    not covered. Documents are ordered by ``doc_id`` (NULL first) within their source, NULL
    being a source too, and rows with one ``doc_id`` by their digests, so the root doesn't
    depend on the order of files. ``path`` lists, from the leaf up, the digests of the siblings
    before and after the node. An empty table has no rows and no root.
    """
    return _manifest(documents, {})


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def verify_received(documents: DataFrame) -> DataFrame:
    """Check texts that came back (``received_text``) against the manifest of ``documents``.

    A document is ``verified`` if its received text leads to the root. Only the text is taken
    from what was received. ``proof_sha256`` identifies the path.
    """
    received = leaf_digest(*[F.col(c) for c in FIELDS[:-1]], F.col("received_text"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s.before, s.after)), "")
    found = _manifest(documents, {"received": received}).withColumn("folded_root", fold(F.col("received"), F.col("path")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

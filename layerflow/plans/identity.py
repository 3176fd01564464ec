"""People who are on record more than once although their names and addresses are spelled differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.operators.components import connected_components
from layerflow.sources.storage import new_run_dir

# Spellings whose addresses are alike; larger groups are split by their names.
GROUP_ROWS = 100


def plain_text(text: Column) -> Column:
    """Lower case, without surrounding spaces, inner runs of spaces as one; NULL where nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(text)), " +", " "), F.lit(""))


def half_keys(text: Column) -> Column:
    """Keys of which two texts share one at least if a single edit turns one into the other.

    Cut the shorter text in the middle: one edit leaves one of its halves intact, at the start or
    at the end of the other text. So each text gives its halves, and those it would have to
    share with a text that is one character shorter.
    """
    size = F.length(text)

    def halves(of: Column) -> list[Column]:
        head = F.floor(of / 2).cast("int")
        return [F.concat_ws("|", of, F.lit("<"), F.substring(text, F.lit(1), head)), F.concat_ws("|", of, F.lit(">"), F.substring(text, size - (of - head) + 1, of - head))]

    return F.array_distinct(F.array(*halves(size), *halves(size - 1)))


def shortened(text: Column) -> Column:
    """The text and all it gives without one character; texts one edit apart share an entry."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), cut))


def _alike_in_name(groups: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of rows of ``groups(node, name, key)`` that share a key and have names at most one edit apart."""
    left, right = (groups.select("key", F.col("node").alias(end), F.col("name").alias(f"name_{end}")) for end in "ab")
    return left.join(right, "key").where((F.col("a") < F.col("b")) & (F.levenshtein("name_a", "name_b", 1) >= 0)).select("a", "b")


def near_spellings(spellings: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` between rows of ``spellings(node, name, address)`` with both texts at most one edit apart."""
    # Whole addresses tell people apart far better than parts of names and addresses, which are common.
    keys = spellings.select("node", "name", F.explode(shortened(F.col("address"))).alias("of_address"))
    keys = keys.select("node", "name", F.xxhash64("of_address").alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(sizes, "key")
    # Halves of names make fewer rows, but in a very large group many names share one.
    name_keys = F.when(F.col("n") <= group_rows**2, half_keys(F.col("name"))).otherwise(shortened(F.col("name")))
    split = shared.where(F.col("n") > group_rows).select("node", "name", "key", F.explode(name_keys).alias("of_name"))
    groups = [shared.where(F.col("n") <= group_rows), split.select("node", "name", F.xxhash64("key", "of_name").alias("key"))]
    pairs = reduce(DataFrame.union, [_alike_in_name(group) for group in groups])
    left, right = (
        spellings.select(F.col("node").alias(end), F.col("name").alias(f"name_{end}"), F.col("address").alias(f"address_{end}")) for end in "ab"
    )
    return (
        pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
        .where((F.levenshtein("name_a", "name_b") <= 1) & (F.levenshtein("address_a", "address_b") <= 1))
        .select("a", "b")
    )


def linked_people(records: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Rows of ``records(client_id, name, address, ...)`` whose person is on record more than once.

    Two records are linked if their names, and also their addresses, differ by one inserted,
    deleted or replaced character at most, whatever case and spaces; links chain. Adds
    ``person_id``, the smallest ``client_id`` of the person's records, and ``records``, their
    number. Records without a name or an address link to nothing. Equal spellings are compared
    once, so a group of copies of any size costs one comparison, and common names don't bring
    all their bearers together, as an address has to fit too.
    """
    spark = records.sparkSession
    plain = records.withColumns({"_name": plain_text(F.col("name")), "_address": plain_text(F.col("address"))})
    known = plain.where("_name IS NOT NULL AND _address IS NOT NULL")
    path = new_run_dir(spark, "spellings")
    distinct = known.select(F.col("_name").alias("name"), F.col("_address").alias("address")).distinct()
    distinct.withColumn("node", F.monotonically_increasing_id()).write.parquet(path)
    spellings = spark.read.parquet(path)
    people = connected_components(near_spellings(spellings, group_rows))
    named = spellings.join(people, "node", "left").select(
        F.col("name").alias("_name"), F.col("address").alias("_address"), F.coalesce("component", "node").alias("_person")
    )
    found = known.join(named, ["_name", "_address"])
    groups = found.groupBy("_person").agg(F.min("client_id").alias("person_id"), F.count(F.lit(1)).alias("records")).where("records > 1")
    return found.join(groups, "_person").select(*records.columns, "person_id", "records")

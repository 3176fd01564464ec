"""Clean, deduplicate, pseudonymise, mix and pack a document collection, stage by stage.

Every stage takes the documents its predecessor kept, is written as Parquet to the
session's shared folder and read back, so a stage can be repeated on its own and a
lost executor costs no more than its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow.llm.mixing import label_domains, mix_documents
from layerflow.llm.near_dedup import drop_near_duplicates
from layerflow.llm.packing import pack_documents
from layerflow.llm.pseudonyms import replace_personal_data
from layerflow.llm.quality import drop_low_quality
from layerflow.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents whose lines are mostly broken, as the quality labels mark them."""
    return drop_low_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms of the same format."""
    return replace_personal_data(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Use documents as often as their domains' target shares ask for; toxic ones go."""
    return mix_documents(docs, label_domains(spark.read.parquet(f"{source_dir}/labels.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents into training sequences, similar ones side by side."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("personal_data", hide_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs

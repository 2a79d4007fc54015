"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it left, and the folder of
the tables. Its result is written as Parquet and read again for the next stage, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsledger.llm import mixing, near_duplicates, packing, queries, repeated_passages, weak_labels
from obsledger.session import new_run_dir, use_utc


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the weakly supervised classifier doesn't reject."""
    return weak_labels.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of over 50 words, or of 400 bytes, that recur in the corpus."""
    return repeated_passages.without_repeated_passages(docs, words=51)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in sequences of 2048."""
    return packing.pack_documents(docs, queries.vocabulary(queries.BYTE_VOCABULARY))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    use_utc(spark)
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs

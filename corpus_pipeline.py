"""A training corpus from raw documents: clean, identify languages, remove near copies, pack.

Each stage takes (spark, docs, root) and returns a DataFrame, which is stored and read again
as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.llm import language_id, minhash, packing, quality_rules
from depotflow.llm.tokens import default_vocabulary
from depotflow.session import work_dir


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the line-first quality rules, without their failed lines."""
    return quality_rules.clean_documents(docs)


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones have."""
    return language_id.known_language(docs, language_id.train(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the least id, of each group sharing most five-word passages."""
    return minhash.one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of token ids with their places in training sequences."""
    return packing.pack_documents(docs, default_vocabulary(), end_id=2)


STAGES = [("quality rules", clean), ("language ID", identify_languages),
          ("near duplicates", remove_near_copies), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` below ``root``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

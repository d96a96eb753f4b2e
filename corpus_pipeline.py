"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the session, the documents that the stage before has kept and
the data folder. Its result is written and read again before the next stage.
Every stage passes on whole texts and all columns of `documents`, and an empty
table gives an empty one. Repeated rows are one group to the third stage, which
keeps all rows of the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import line_rules, packing, passages, quality, simhash
from clickpulse.llm.jobs import corpus_table
from clickpulse.llm.tables import small_batches, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null texts count as empty."""
    small_batches(spark)
    return quality.good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def apply_line_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that lose too much text. Null and empty texts go."""
    small_batches(spark)
    return line_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    small_batches(spark)
    return simhash.without_near_duplicates(docs)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds. Documents with nothing left go."""
    small_batches(spark)
    return passages.without_shared_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences, tokens included."""
    small_batches(spark)
    return packing.pack_documents(spark, docs, packing.default_tokenizer())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_quality),
    ("quality rules", apply_line_rules),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", drop_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

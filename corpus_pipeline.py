"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is written as Parquet and read
again as the next stage's documents, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trackscope.llm import exact_dedup, jobs, packing, quality_classifier, quality_rules, simhash
from trackscope.session import stored_path


def score_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the learned quality score rejects."""
    return quality_classifier.keep_good(docs, jobs.quality_model(spark, tables_dir))


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", score_quality),
    ("quality rules", apply_rules),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every run stores its tables in a new folder."""
    docs = jobs.documents(spark, tables_dir)
    folder = stored_path(spark, tables_dir, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

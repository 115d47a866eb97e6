"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)`` and reads ``<table>.parquet`` files there.  Documents are held
out from learning by a checksum of their id, so the same ones stay unseen in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.llm import (
    bpe_codec,
    decontamination,
    exact_dedup,
    html_text,
    language,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    ranked_search,
    simhash,
    token_counts,
    whitening,
)
from trackscope.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into the given part of ``parts``."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part).alias("held_out")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def with_held_out(result: DataFrame, parts: int, part: int) -> DataFrame:
    first, *rest = result.columns
    return result.select(first, held_out(parts, part), *rest)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return quality_rules.judge(documents(spark, tables_dir))


def quality_model(spark: SparkSession, tables_dir: str) -> quality_classifier.QualityModel:
    """Quality model learned from the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(4, 2))
    return quality_classifier.fit(documents(spark, tables_dir), labels)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    scored = quality_classifier.score(documents(spark, tables_dir), quality_model(spark, tables_dir))
    return with_held_out(scored, 4, 2)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = documents(spark, tables_dir)
    return with_held_out(language.identify(docs, language.fit(docs.where(~held_out(5, 0)))), 5, 0)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read_table(spark, tables_dir, "pages"))


def encode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_codec.digest_round_trip(documents(spark, tables_dir))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licenses.scan(documents(spark, tables_dir))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(documents(spark, tables_dir))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts that every document belongs to, and the document that stays."""
    return exact_dedup.deduplicate(documents(spark, tables_dir))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark texts."""
    return decontamination.contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding projected onto the 16 largest principal components, with unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    return ranked_search.rank(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))

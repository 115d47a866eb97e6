"""Cleaning job and data-quality reports over the raw track export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators import clean as cl
from trackscope.operators.profile import column_profile as profile_columns
from trackscope.operators.profile import describe, text_column_types
from trackscope.operators.recordings import same_recordings as find_same_recordings
from trackscope.plans.common import cleaned, complete, raw_tracks, store_as_current, store_cleaned
from trackscope.sources.tables import EXPORT_SCHEMAS, read_export_text, read_table


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw export into the typed track table and store it as the current one."""
    return spark.read.parquet(store_cleaned(spark, tables_dir))


def import_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load the catalogue's five exports: clean and store the tracks, and store the typed summaries."""
    for name in ("year_summary", "genre_summary", "artist_summary", "artist_genres"):
        store_as_current(spark, read_table(spark, exports_dir, name), exports_dir, name, name)
    return clean_tracks(spark, exports_dir)


def invalid_track_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw numeric texts that cleaning could not read; stored beside the cleaned table."""
    invalid = cl.invalid_values(raw_tracks(spark, tables_dir))
    return spark.read.parquet(store_as_current(spark, invalid, tables_dir, "invalid_values", "raw_tracks"))


def track_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered in more than one differing version."""
    return cl.id_conflicts(raw_tracks(spark, tables_dir))


def distinct_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table without exact repeated deliveries."""
    return cl.distinct_rows(cleaned(spark, tables_dir))


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track labels carried by several distinct ids."""
    return cl.label_collisions(cleaned(spark, tables_dir))


def same_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that stand for one recording: same name and artist, nearly the same duration."""
    return find_same_recordings(raw_tracks(spark, tables_dir))


def release_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows whose year disagrees with their release date."""
    return cl.release_year_mismatch(cleaned(spark, tables_dir))


def complete_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with every field present, with their display labels."""
    return complete(spark, tables_dir)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of each cleaned column."""
    return profile_columns(cleaned(spark, tables_dir))


def preview_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the cleaned table."""
    return cleaned(spark, tables_dir).limit(5)


def describe_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each numeric column, with approximate quartiles."""
    return describe(cleaned(spark, tables_dir), cl.NUMERIC_FIELDS, exact=False)


def describe_tracks_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each numeric column, with exact discrete quartiles."""
    return describe(cleaned(spark, tables_dir), cl.NUMERIC_FIELDS, exact=True)


def csv_column_types(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The type that the values of each column really have, for every CSV export in a folder."""
    types = [
        text_column_types(read_export_text(spark, f"{exports_dir.rstrip('/')}/{name}.csv")).select(F.lit(name).alias("export"), "position", "column", "type")
        for name in EXPORT_SCHEMAS
    ]
    return reduce(DataFrame.union, types)

"""Keep the cleaned track table current as raw deliveries land.

Raw rows are cleaned with the same projection as the batch job and appended through
Spark's file sink, whose commit log makes every micro-batch land exactly once: a stop and
restart at any point neither loses nor duplicates a delivered row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.operators.clean import clean_tracks
from trackscope.plans.common import make_current, output_path, table_path
from trackscope.session import code_version
from trackscope.sources.tables import RAW_TRACK_SCHEMA
from trackscope.streaming.sources import parquet_stream


def run_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every delivery available now at ``source`` into ``target``, then stop."""
    raw = parquet_stream(spark, source, RAW_TRACK_SCHEMA, max_files_per_trigger)
    query = (
        clean_tracks(raw).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def ingest_tracks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw export into the cleaned table, which all later jobs then read."""
    target = output_path(spark, tables_dir, "stream", code_version(), "tracks_cleaned")
    checkpoint = output_path(spark, tables_dir, "stream", code_version(), "ingest_progress")
    run_ingest(spark, table_path(tables_dir, "raw_tracks"), target, checkpoint)
    make_current(spark, tables_dir, "tracks", target, "raw_tracks")
    return spark.read.parquet(target)

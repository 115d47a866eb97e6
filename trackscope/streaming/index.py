"""Make new tracks recommendable as they are delivered.

Each delivery is cleaned, and its complete rows are projected and assigned to a cluster with the
stored model, which stays as it was fitted.  Index rows are appended through Spark's file sink, so a
restart neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from trackscope.operators.clean import clean_tracks, complete_tracks
from trackscope.operators.features import feature_frame
from trackscope.plans.common import output_path, table_path
from trackscope.plans.recommender import index_signature, place_in_index, stored_model
from trackscope.sources.tables import RAW_TRACK_SCHEMA
from trackscope.streaming.sources import parquet_stream


def run_indexing(spark: SparkSession, source: str, model: PipelineModel, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Index every delivery available now at ``source`` into ``target``, then stop."""
    raw = parquet_stream(spark, source, RAW_TRACK_SCHEMA, max_files_per_trigger)
    rows = place_in_index(feature_frame(complete_tracks(clean_tracks(raw))), model)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def index_tracks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw export into an index of its own under the stored model; returns that index."""
    base = output_path(spark, tables_dir, "stream", "index", index_signature(spark, tables_dir))
    run_indexing(spark, table_path(tables_dir, "raw_tracks"), stored_model(spark, tables_dir), f"{base}/rows", f"{base}/progress")
    return spark.read.schema("id string, label string, vector array<double>, cluster int").parquet(f"{base}/rows")

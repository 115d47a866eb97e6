"""Keep the current-document table up to date from the fetch log, read as a stream.

Each micro-batch becomes one batch of the table (:mod:`trackscope.sources.current_docs`), named by
its number.  A restart that replays a micro-batch replaces its own batch, whole or half written, so
a stop at any point gives the same table in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.plans.common import make_current, output_path, table_path
from trackscope.session import code_version
from trackscope.sources.current_docs import add_batch, read_current_docs
from trackscope.sources.tables import TRACK_DOC_SCHEMA
from trackscope.streaming.sources import parquet_stream


def run_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Merge every fetch available now at ``source`` into ``target``, then stop."""
    log = parquet_stream(spark, source, TRACK_DOC_SCHEMA, max_files_per_trigger)
    query = (
        log.writeStream.foreachBatch(lambda batch, number: add_batch(batch, target, number))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def track_docs_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetch log into the current-document table, which all document jobs then read."""
    base = output_path(spark, tables_dir, "stream", code_version(), "documents")
    run_upsert(spark, table_path(tables_dir, "track_docs"), f"{base}/table", f"{base}/checkpoint")
    make_current(spark, tables_dir, "documents", f"{base}/table", "track_docs")
    return read_current_docs(spark, f"{base}/table")

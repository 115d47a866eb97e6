"""Tracks that are suddenly asked for, from the request log read as a stream.

The stream keeps one small table: how often each seed was requested on each day.  Every micro-batch
adds a folder of its own, which a replay replaces, and request ids are remembered, so restarts and
repeated deliveries add nothing.  Windows are worked out from the daily numbers whenever they are read,
so a late request corrects every window that holds its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators.ranking import top_k_per_group
from trackscope.operators.seeds import resolve_seeds
from trackscope.plans.common import complete, input_path, input_signature, is_stored, output_path, table_path
from trackscope.session import path_exists, splittable
from trackscope.sources.tables import SEED_REQUEST_SCHEMA, write_parquet
from trackscope.streaming.sources import parquet_stream

SECONDS_PER_DAY = 86_400
_DAILY = "seed_id string, day bigint, requests bigint, batch bigint"


def daily_requests(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """(seed_id, day, requests) for requests that name a known track; days count from 1970 in UTC."""
    seeds = resolve_seeds(requests, candidates).select("request_id", "seed_id")
    day = F.floor(F.unix_seconds("requested_at") / SECONDS_PER_DAY).alias("day")
    return requests.select("request_id", day).join(seeds, "request_id").groupBy("seed_id", "day").agg(F.count(F.lit(1)).alias("requests"))


def trending(daily: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """(window_start, rank, seed_id, requests, previous): the k largest rises of every window.

    A window covers ``days`` days and one starts every day; ``previous`` counts the same number of days
    before it.  ``daily`` may hold several rows for a seed and day.
    """
    totals = daily.groupBy("seed_id", "day").agg(F.sum("requests").alias("requests"))
    shifts = F.explode(F.sequence(F.lit(1 - days), F.lit(days))).alias("shift")
    counted = totals.select("seed_id", "day", "requests", shifts).groupBy((F.col("day") + F.col("shift")).alias("first"), "seed_id").agg(
        F.coalesce(F.sum(F.when(F.col("shift") <= 0, F.col("requests"))), F.lit(0)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("shift") > 0, F.col("requests"))), F.lit(0)).alias("previous"),
    )
    rising = counted.where("requests > previous").withColumn("rise", F.col("requests") - F.col("previous"))
    best = top_k_per_group(rising, ["first"], [F.desc("rise"), F.desc("requests"), F.asc("seed_id")], k)
    return best.select(F.timestamp_seconds(F.col("first") * SECONDS_PER_DAY).alias("window_start"), "rank", "seed_id", "requests", "previous")


def run_daily_counts(spark: SparkSession, source: str, candidates: DataFrame, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Count every request available now at ``source`` into ``target``, then stop.

    ``candidates`` (id, label) are the tracks a seed text may name, fixed for the life of the query.
    """

    def count(batch: DataFrame, number: int) -> None:
        daily_requests(batch, candidates).write.mode("overwrite").parquet(f"{target}/batch={number}")

    query = (
        parquet_stream(spark, source, SEED_REQUEST_SCHEMA, max_files_per_trigger)
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_trending(spark: SparkSession, target: str) -> DataFrame:
    """The rising tracks of all windows by the requests counted so far."""
    daily = spark.read.schema(_DAILY).parquet(target) if path_exists(spark, target) else spark.createDataFrame([], _DAILY)
    return trending(splittable(daily))


def trending_seeds_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request log into daily counts and return the rising tracks of every weekly window."""
    catalogue = input_signature(spark, input_path(spark, tables_dir, "raw_tracks"))
    base = output_path(spark, tables_dir, "stream", "trends", catalogue)
    if not is_stored(spark, f"{base}/candidates"):
        write_parquet(complete(spark, tables_dir).select("id", "label"), f"{base}/candidates")
    candidates = spark.read.parquet(f"{base}/candidates")
    run_daily_counts(spark, table_path(tables_dir, "seed_requests"), candidates, f"{base}/daily", f"{base}/checkpoint")
    return read_trending(spark, f"{base}/daily")

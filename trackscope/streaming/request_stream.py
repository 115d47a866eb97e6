"""Answer recommendation requests continuously, once per request.

Requests are deduplicated by ``request_id`` in Spark's state store (so a repeated delivery,
even days later, adds nothing) and each micro-batch is answered against the fixed stored
index.  A batch's answers are written to their own ``batch`` folder, so a batch replayed after a crash replaces its own partial output instead of
adding to it.  Late requests are answered like any other: nothing is dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackscope.operators.neighbours import PreparedSearch
from trackscope.operators.recommend import prepare_index
from trackscope.plans.common import complete, is_stored, make_current, output_path, table_path
from trackscope.plans.recommender import (
    ANSWER_COLUMNS,
    ANSWER_INPUTS,
    RESULTS,
    index_signature,
    recommend_for_requests,
    stored_index,
    stored_search,
)
from trackscope.session import path_exists
from trackscope.sources.tables import SEED_REQUEST_SCHEMA, write_parquet
from trackscope.streaming.sources import parquet_stream

_ANSWERS = "request_id bigint, seed_id string, rank int, id string, label string, distance double, batch bigint"


def read_answers(spark: SparkSession, target: str) -> DataFrame:
    """The answers given so far; none if no request has named a known track."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], _ANSWERS).select(*ANSWER_COLUMNS)
    return spark.read.schema(_ANSWERS).parquet(target).select(*ANSWER_COLUMNS)


def run_request_stream(spark: SparkSession, source: str, index: DataFrame, candidates: DataFrame,
                       target: str, checkpoint: str, k: int = RESULTS,
                       max_files_per_trigger: int | None = None,
                       prepared: PreparedSearch | None = None) -> None:
    """Answer every request available now at ``source`` into ``target``, then stop.

    ``candidates`` (id, label) are the tracks a seed text may name; ``index`` is the
    searchable index.  Both are fixed for the life of the query.

    Every request id ever answered is remembered, so a repeat is ignored and a late request is
    answered however late it comes.
    """
    requests = parquet_stream(spark, source, SEED_REQUEST_SCHEMA, max_files_per_trigger)
    fresh = requests.dropDuplicates(["request_id"])
    # The index is fixed for the life of the query: prepare its search once (or reuse the
    # stored one).
    prepared = prepared or prepare_index(index, k)

    def answer(batch: DataFrame, batch_id: int) -> None:
        recs = recommend_for_requests(batch, candidates, index, k, prepared=prepared)
        recs.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (
        fresh.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def recommend_requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request log through the recommender and return every answer so far.

    The stream answers against one fixed index; its answers and progress live in a folder
    named after that index, so refitting the index starts a new stream rather than mixing
    answers from two indexes.
    """
    index = stored_index(spark, tables_dir)
    base = output_path(spark, tables_dir, "stream", "requests", index_signature(spark, tables_dir))
    candidates_path = f"{base}/seed_candidates"
    if not is_stored(spark, candidates_path):
        write_parquet(complete(spark, tables_dir).select("id", "label"), candidates_path)
    target = f"{base}/answers"
    run_request_stream(
        spark,
        table_path(tables_dir, "seed_requests"),
        index,
        spark.read.parquet(candidates_path),
        target,
        f"{base}/checkpoint",
        prepared=stored_search(spark, tables_dir),
    )
    answers = read_answers(spark, target)
    if not answers.isEmpty():
        make_current(spark, tables_dir, "recommendations", target, *ANSWER_INPUTS)
    return answers

"""Streams stopped and restarted between deliveries end with the batch result, exactly."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import same_rows
from trackscope.operators.clean import clean_tracks
from trackscope.plans import catalog
from trackscope.plans.common import complete
from trackscope.plans.recommender import ANSWER_COLUMNS, recommend_for_requests, stored_index
from trackscope.sources.tables import RAW_TRACK_COLUMNS
from trackscope.streaming.ingest import ingest_tracks_stream, run_ingest
from trackscope.streaming.request_stream import read_answers, run_request_stream


def _deliver(folder: str, name: str, table: pa.Table) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _same(a, b) -> bool:
    return same_rows(a.collect(), b.collect())


def test_ingest_survives_restarts(spark, odd, scratch):
    raw = pq.read_table(os.path.join(odd, "raw_tracks.parquet")).select(RAW_TRACK_COLUMNS)
    n = raw.num_rows
    parts = [raw.slice(0, n // 3), raw.slice(n // 3, n // 3), raw.slice(2 * (n // 3))]
    inbox, target, ckpt = f"{scratch}/inbox", f"{scratch}/tracks", f"{scratch}/ckpt"
    delivered = []
    for i, part in enumerate(parts):
        _deliver(inbox, f"d{i}", part)
        delivered.append(part)
        run_ingest(spark, inbox, target, ckpt)
        run_ingest(spark, inbox, target, ckpt)  # a restart with nothing new adds nothing
    # The first delivery arrives a second time under a new name: its rows count twice.
    _deliver(inbox, "again", parts[0])
    delivered.append(parts[0])
    run_ingest(spark, inbox, target, ckpt)
    expected = clean_tracks(spark.createDataFrame(pa.concat_tables(delivered).to_pandas()))
    got = spark.read.parquet(target)
    assert got.count() == sum(p.num_rows for p in delivered)
    assert _same(got.select(*expected.columns), expected)


def test_request_stream_answers_each_request_once(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    requests = pq.read_table(os.path.join(tables, "seed_requests.parquet"))
    n = requests.num_rows
    parts = [requests.slice(0, n // 2), requests.slice(n // 2), requests.slice(0, 20)]
    index = stored_index(spark, tables)
    candidates = complete(spark, tables).select("id", "label")
    inbox, target, ckpt = f"{scratch}/inbox", f"{scratch}/answers", f"{scratch}/ckpt"
    for i, part in enumerate(parts):
        _deliver(inbox, f"d{i}", part)
        run_request_stream(spark, inbox, index, candidates, target, ckpt)
    got = read_answers(spark, target)
    expected = recommend_for_requests(spark.read.parquet(os.path.join(tables, "seed_requests.parquet")),
                                      candidates, index)
    assert got.groupBy("request_id", "rank").count().where(F.col("count") > 1).count() == 0
    assert _same(got, expected.select(*ANSWER_COLUMNS))


def test_streamed_deliveries_reach_the_reports(spark, odd, scratch):
    raw = pq.read_table(os.path.join(odd, "raw_tracks.parquet")).select(RAW_TRACK_COLUMNS)
    inbox = f"{scratch}/raw_tracks.parquet"
    _deliver(inbox, "d0", raw.slice(0, 500))
    before = sum(r[1] for r in catalog.tracks_per_year(spark, scratch).collect())
    _deliver(inbox, "d1", raw.slice(500, 300))
    assert ingest_tracks_stream(spark, scratch).count() == 800
    after = sum(r[1] for r in catalog.tracks_per_year(spark, scratch).collect())
    dated = clean_tracks(spark.read.parquet(inbox)).where("year is not null")
    assert after == dated.count() > before > 0

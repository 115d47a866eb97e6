"""Jobs on libraries, requests and artists, against reference SQL and plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import diff
from trackscope.functions.text import distinct_list_elements
from trackscope.operators.artists import connected_artists
from trackscope.operators.popularity import estimate_popularity
from trackscope.plans.common import complete
from trackscope.sources.tables import read_raw_tracks
from trackscope.streaming.trends import read_trending, run_daily_counts, trending_seeds_stream

TABLES = ["raw_tracks", "artist_summary", "artist_genres", "track_docs", "seed_requests", "saved_tracks"]


def test_scores_of_connected_artists_equal_a_long_power_iteration(spark, sf001):
    raw = read_raw_tracks(spark, sf001)
    tracks = {(r[0], frozenset(r[1])) for r in raw.where("artists is not null").select("id", distinct_list_elements("artists")).collect()}
    pairs = {(a, b, track) for track, names in tracks for a in names for b in names if a != b}
    weights = Counter((a, b) for a, b, _ in pairs)
    names = sorted({a for a, _ in weights})
    at = {name: i for i, name in enumerate(names)}
    walk = np.zeros((len(names), len(names)))
    for (a, b), weight in weights.items():
        walk[at[a], at[b]] = weight
    partners = (walk > 0).sum(1)
    walk /= walk.sum(1, keepdims=True)
    score = np.full(len(names), 1 / len(names))
    for _ in range(250):
        score = 0.85 * score @ walk + 0.15 / len(names)
    found = {r["artist"]: r for r in connected_artists(raw).collect()}
    assert sorted(found) == names
    assert [found[n]["partners"] for n in names] == partners.tolist()
    assert np.allclose([found[n]["score"] for n in names], score, rtol=1e-9)


def test_no_credits_no_connections(spark):
    raw = spark.createDataFrame([("1", "['A']"), ("2", None), ("3", "[]")], "id string, artists string")
    assert connected_artists(raw).collect() == []


def test_late_and_repeated_requests_correct_windows_across_restarts(spark, scratch):
    schema = "request_id long, requested_at timestamp, seed_text string, client string"
    tracks = spark.createDataFrame([("t1", "A - x"), ("t2", "B - y")], "id string, label string")

    def deliver(rows):
        rows = spark.createDataFrame(rows, "request_id long, at string, seed_text string").selectExpr(
            "request_id", "cast(at as timestamp) requested_at", "seed_text", "'web' client")
        rows.select(*(c.split()[0] for c in schema.split(", "))).write.mode("append").parquet(f"{scratch}/in")
        run_daily_counts(spark, f"{scratch}/in", tracks, f"{scratch}/daily", f"{scratch}/checkpoint")
        return {(str(r["window_start"])[:10], r["seed_id"]): (r["rank"], r["requests"], r["previous"]) for r in read_trending(spark, f"{scratch}/daily").collect()}

    first = deliver([(1, "2026-01-10 12:00:00", "A - x"), (2, "2026-01-10 00:00:00", "t2"), (3, "2026-01-11 00:00:00", "B - y"), (4, "2026-01-10 01:00:00", "?")])
    assert first["2026-01-10", "t2"] == (1, 2, 0) and first["2026-01-10", "t1"] == (2, 1, 0)
    assert ("2026-01-11", "t2") not in first and len(first) == 14
    later = deliver([(1, "2026-01-10 12:00:00", "A - x"), (5, "2026-01-09 23:59:59", "A - x"), (6, "2026-01-16 00:00:00", "A - x")])
    assert later["2026-01-10", "t1"] == (2, 2, 1) and later["2026-01-09", "t1"] == (1, 2, 0)


def test_no_estimate_learns_from_the_same_id(spark, sf001):
    """A made-up change of one track's popularity moves the estimates of others, never its own."""
    rows = complete(spark, sf001).dropDuplicates(["id"]).orderBy("id").limit(400).coalesce(1).cache()
    one = rows.first()["id"]
    changed = rows.withColumn("popularity", F.when(F.col("id") == one, F.lit(100_000)).otherwise(F.col("popularity")).cast("long"))
    before, after = ({r["id"]: r["estimate"] for r in estimate_popularity(t).collect()} for t in (rows, changed))
    assert before[one] == after[one] and before != after
    alone = estimate_popularity(rows.where(F.col("id") == one)).collect()
    assert [(r["id"], r["estimate"]) for r in alone] == [(one, 0.0)]
    assert estimate_popularity(rows.where("false")).collect() == []

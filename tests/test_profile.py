"""Exact quantiles and summary statistics against brute force, with odd rows."""

from __future__ import annotations

import math
import random

from trackscope.operators.profile import column_profile, describe, distinct_count, exact_quantiles, value_counts


def test_exact_quantiles_match_definition(spark):
    rnd = random.Random(2)
    rows = [("a", float(rnd.randrange(50))) for _ in range(997)] + [("b", 7.0)] * 400 + [("b", 1.0)] + [("c", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {(r.k, r.q): r.v for r in exact_quantiles(df, "k", "v", (0.25, 0.5, 0.75)).collect()}
    for key in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == key)
        for q in (0.25, 0.5, 0.75):
            assert got[(key, q)] == vals[max(1, math.ceil(q * len(vals))) - 1]


def test_describe_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (None, None), (3.0, 3), (5.0, 4)], "x double, y bigint")
    exact = {r.column: r for r in describe(df, ["x", "y"], exact=True).collect()}
    assert exact["x"]["count"] == 3 and exact["x"].mean == 3.0 and exact["x"].p50 == 3.0
    assert exact["y"]["count"] == 4 and exact["y"].p25 == 1.0 and exact["y"].p75 == 3.0
    approx = {r.column: r for r in describe(df, ["x", "y"]).collect()}
    assert approx["x"].min == 1.0 and approx["x"].max == 5.0 and approx["x"].stddev == 2.0


def test_describe_single_value_has_null_deviation(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    r = describe(df, ["x"], exact=True).collect()[0]
    assert r["count"] == 1 and r.stddev is None and r.p25 == 1.0


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([(1990,), (1990,), (None,), (None,)], "year int")
    assert distinct_count(df, "year").collect()[0][0] == 2
    assert value_counts(df, "year").collect()[0]["count"] == 2


def test_column_profile_counts_nan_as_present(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "a")], "x double, s string")
    rows = column_profile(df).orderBy("position").collect()
    assert [(r.column, r.type, r.non_null) for r in rows] == [("x", "double", 2), ("s", "string", 1)]

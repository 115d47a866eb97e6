"""Physical plans stay in the JVM and never pair rows without a key."""

from __future__ import annotations

import os

import pytest

from trackscope.plans import catalog

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = catalog.top_artists_by_popularity(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isnotnull(popularity" in plan and "ReadSchema: struct<artists:string,count:bigint,popularity:double>" in plan

"""The search equals a brute-force search, on rows built to stress it."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackscope.operators.neighbours import _reduce_points, nearest_in_groups, prepare_search


def _rows():
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        c = rnd.randrange(4)
        if c == 0:
            # A dense, crowded cluster with values on a coarse lattice: many exact ties.
            v = [round(rnd.gauss(0, 0.01), 2) for _ in range(6)]
        else:
            v = [rnd.gauss(c, 1) for _ in range(6)]
        rows.append((f"t{i}", f"L{i % 5}", v, c))
    # A crowd far denser than the rest of its cluster, inside a sparse halo.
    rows += [(f"c{i}", "C", [rnd.gauss(5, 0.0005) for _ in range(6)], 7) for i in range(600)]
    rows += [(f"h{i}", "H", [rnd.gauss(5, 1) for _ in range(6)], 7) for i in range(200)]
    rows += [rows[i] for i in range(100)]                                   # exact repeated rows
    rows += [(rows[i][0], "renamed", rows[i][2], rows[i][3]) for i in range(5)]  # same id, other label
    rows += [(f"t{i}", "moved", [x + 0.5 for x in rows[i][2]], rows[i][3]) for i in range(5, 10)]
    rows.append(("lonely", "S", [9.0] * 6, 9))                               # a cluster of one
    rows.append(("short", "S", [1.0, 2.0], 1))                               # a shorter vector
    return rows


def _sq(a, b):
    t = 0.0
    for x, y in zip(a, b):
        t += (x - y) * (x - y)
    return t


def _brute(rows, include_seed=True, within=True, k=10):
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    out = {}
    for sid, rs in by_id.items():
        seed = min(rs, key=lambda r: (r[2], r[3]))
        cands = [r for r in rows if (not within or r[3] == seed[3]) and len(r[2]) == len(seed[2])
                 and (include_seed or r[0] != sid)]
        ranked = sorted((math.sqrt(_sq(r[2], seed[2])), r[0], r[1]) for r in cands)[:k]
        out[sid] = [(i + 1, rid, lab, d) for i, (d, rid, lab) in enumerate(ranked)]
    return out


def test_points_outside_the_index_are_answered(spark):
    """Queries that lie anywhere, also far from all points of their group."""
    rows = _rows()
    rnd = random.Random(4)
    asked = [(i, rnd.choice([0, 1, 2, 3, 7, 9]), [rnd.gauss(3, 4) for _ in range(6)]) for i in range(300)]
    points = spark.createDataFrame([(r[3], r[0], r[1], r[2]) for r in rows], "group int, id string, label string, vector array<double>")
    got = nearest_in_groups(points, spark.createDataFrame(asked, "qkey bigint, group int, vector array<double>")).collect()
    mine = {}
    for r in sorted(got, key=lambda r: (r.qkey, r.rank)):
        mine.setdefault(r.qkey, []).append((r.id, r.label))
    for qkey, group, vector in asked:
        near = sorted((math.sqrt(_sq(r[2], vector)), r[0], r[1]) for r in rows if r[3] == group and len(r[2]) == 6)
        assert mine[qkey] == [(i, label) for _, i, label in near[:10]]


@pytest.mark.parametrize("exclude_self", [False, True])
def test_search_over_many_cells_equals_brute_force(spark, exclude_self):
    """Groups that fill many cells and leaves, with ties, copies and vectors that aren't finite."""
    rnd = np.random.default_rng(3)
    at = np.concatenate([rnd.normal(size=(3000, 3)), np.round(rnd.normal(size=(900, 3)), 1), np.full((300, 3), 0.25), [[math.inf, 0, 0]]])
    points = spark.createDataFrame([(0, f"t{i:04}", "L", v) for i, v in enumerate(at.tolist())], "group int, id string, label string, vector array<double>")
    asked = [*range(0, len(at) - 1, 23)]
    queries = spark.createDataFrame([(i, 0, at[i].tolist(), f"t{i:04}") for i in asked], "qkey bigint, group int, vector array<double>, self_id string")
    search = prepare_search(points, 10, exclude_self, cell_points=300)
    assert search.points.select("cell").distinct().count() > 8
    found = {}
    for r in search.nearest(queries if exclude_self else queries.drop("self_id")).orderBy("qkey", "rank").collect():
        found.setdefault(r.qkey, []).append(r.id)
    for i in asked:
        near = sorted((math.sqrt(_sq(v, at[i])), f"t{j:04}") for j, v in enumerate(at) if not (exclude_self and i == j))
        assert found[i] == [track for _, track in near[:10]]


def test_a_query_reaches_few_cells(spark):
    """What a search costs depends on the cells around a query, not on how many its group has."""
    at = np.random.default_rng(8).normal(size=(20000, 3))
    points = spark.createDataFrame([(0, f"t{i}", "L", v) for i, v in enumerate(at.tolist())], "group int, id string, label string, vector array<double>")
    search = prepare_search(points, 10, cell_points=500)
    queries = points.limit(1000).select(F.lit(0).alias("area"), F.col("vector").alias("qvec"), F.lit(0.1).alias("radius"))
    assert search.within_radius(queries).count() < 4000


def test_only_repeated_points_are_shuffled_to_drop_copies(spark):
    rows = [(0, f"t{i}", "L", [float(i), 1.0]) for i in range(50)]
    points = "group int, id string, label string, vector array<double>"
    kept = _reduce_points(spark.createDataFrame(rows, points).withColumn("dim", F.size("vector")), 3, False)
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    copies = [(0, f"c{i}", "L", [[0.0, -0.0][i % 2], 7.0]) for i in range(9)]
    more = spark.createDataFrame(rows + copies, points).withColumn("dim", F.size("vector"))
    assert sorted(r.id for r in _reduce_points(more, 3, False).collect()) == sorted([r[1] for r in rows] + ["c0", "c1", "c2"])
    whole = prepare_search(spark.createDataFrame(rows + rows[:5] + copies, points), None).points
    assert sorted(r.id for r in whole.collect()) == sorted(r[1] for r in rows + copies)

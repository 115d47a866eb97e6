"""Whitened embeddings equal numpy's, up to the sign of a component."""

from __future__ import annotations

import numpy as np

from trackscope.llm.whitening import whiten


def expected(vectors, most=16):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    centred = (n * distinct - total) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values)[:most] if values[i] > values.max() * 1e-12]
    projected = ((n * x - total) / n) @ axes[:, order] / np.sqrt(values[order])
    return n, ((n * x - total) ** 2).sum(1), projected, values[order] / np.trace(covariance)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<float>, component int, x double")


def test_equals_numpy_with_odd_vectors(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(3000, 20)) @ rng.normal(size=(20, 20))).astype(np.float32).tolist()
    rows = list(enumerate(base + base[:1] * 1500))
    odd = [None, [], [None] + base[0][1:], [float("nan")] + base[0][1:], [float("-inf")] + base[0][1:], base[0][:5]]
    found = whiten(frame(spark, rows + [(10_000 + i, v) for i, v in enumerate(odd)] + [(None, base[1])])).collect()
    n, deviation, projected, explained = expected([v for _, v in rows])
    got = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == 16 * (len(rows) + 1) and {r["n"] for r in found} == {n}
    assert {r["vec_id"] for r in found} == {i for i, _ in rows} | {None}
    for k in range(16):
        mine = np.array([got[i, k + 1]["whitened"] for i, _ in rows])
        assert np.allclose(mine * np.sign(mine @ projected[:, k]), projected[:, k], atol=1e-9)
        assert np.isclose(got[0, k + 1]["explained"], explained[k])
    assert [got[i, 1]["deviation"] for i, _ in rows] == deviation.tolist()
    assert found[0]["identity_error"] < 1e-9


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(50)]
    assert {r["component"] for r in whiten(frame(spark, rows)).collect()} == {1}


def test_nothing_to_whiten(spark):
    assert whiten(frame(spark, [])).collect() == []
    assert whiten(frame(spark, [(1, None)])).collect() == []
    assert whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []

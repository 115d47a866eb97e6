"""Standardisation, PCA, correlations and k-means against NumPy on built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from trackscope.operators import features as feat
from trackscope.operators.clustering import assign_clusters, centres


@pytest.fixture(scope="module")
def frame(spark):
    rnd = np.random.default_rng(3)
    n = 400
    base = rnd.normal(size=(n, 3))
    cols = feat.FEATURES
    data = np.column_stack([base[:, i % 3] * (i + 1) + rnd.normal(scale=0.1, size=n) for i in range(len(cols))])
    data[:, 13] = 1.0  # a constant feature: its scaled value is 0
    rows = [(f"t{i}", f"L{i}", *[float(x) for x in data[i]]) for i in range(n)]
    schema = "id string, label string, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema), data


def test_standardized_divides_by_sample_deviation(spark, frame):
    df, data = frame
    model = feat.projection_pipeline(feat.FEATURES, 6).fit(df)
    got = np.array([r.scaled for r in feat.standardized(model, df).orderBy(F.expr("cast(substr(id, 2) as int)")).collect()])
    sd = data.std(axis=0, ddof=1)
    expected = np.where(sd > 0, data / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(got, expected, atol=1e-9)


def test_pca_matches_numpy_eigen_decomposition(spark, frame):
    df, data = frame
    model = feat.projection_pipeline(feat.FEATURES, len(feat.FEATURES)).fit(df)
    sd = data.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, data / np.where(sd > 0, sd, 1), 0.0)
    evals = np.sort(np.linalg.eigvalsh(np.cov(scaled, rowvar=False)))[::-1]
    shares = [r.share for r in feat.explained_variance(spark, model).orderBy("component").collect()]
    assert np.allclose(shares, np.clip(evals, 0, None) / evals.sum(), atol=1e-9)
    # Full-rank projection preserves distances between scaled rows.
    proj = np.array([r.vector for r in feat.projected(model, df).orderBy(F.expr("cast(substr(id, 2) as int)")).collect()])
    assert np.allclose(np.linalg.norm(proj[0] - proj[1:], axis=1), np.linalg.norm(scaled[0] - scaled[1:], axis=1), atol=1e-6)
    cum = feat.cumulative_variance(feat.explained_variance(spark, model)).orderBy("component").collect()
    assert abs(cum[-1].cumulative - 1.0) < 1e-9
    chosen = feat.choose_components(feat.explained_variance(spark, model), 0.7).collect()[0]
    assert chosen.components == int(np.sum(np.cumsum(evals / evals.sum()) <= 0.7))
    assert abs(chosen.total_percent - 100.0) < 1e-6


def test_loadings_are_orthonormal(spark, frame):
    df, _ = frame
    model = feat.projection_pipeline(feat.FEATURES, 6).fit(df)
    rows = feat.loadings(spark, model).collect()
    m = np.zeros((15, 6))
    for r in rows:
        m[feat.FEATURES.index(r.feature), r.component - 1] = r.loading
    assert np.allclose(m.T @ m, np.eye(6), atol=1e-9)


def test_correlations_match_numpy(spark, frame):
    df, data = frame
    got = {(r.feature_a, r.feature_b): r.correlation for r in feat.correlations(df).collect()}
    assert len(got) == 225
    c = np.corrcoef(data[:, [i for i in range(15) if i != 13]], rowvar=False)
    names = [f for i, f in enumerate(feat.FEATURES) if i != 13]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            assert abs(got[(a, b)] - c[i, j]) < 1e-9
    assert got[("mode", "year")] is None and got[("mode", "mode")] is None


def test_kmeans_recovers_separated_blobs(spark):
    rnd = np.random.default_rng(5)
    pts = np.vstack([rnd.normal(loc=c, scale=0.05, size=(50, 2)) for c in ([0, 0], [10, 0], [0, 10])])
    df = spark.createDataFrame([(f"p{i}", [float(x) for x in p]) for i, p in enumerate(pts)], "id string, vector array<double>")
    model = KMeans(k=3, seed=1224, featuresCol="projected", predictionCol="cluster").fit(
        df.withColumn("projected", array_to_vector("vector"))
    )
    labels = [r.cluster for r in assign_clusters(model, df).orderBy(F.expr("cast(substr(id, 2) as int)")).collect()]
    assert len(set(labels[:50])) == 1 and len(set(labels[50:100])) == 1 and len(set(labels[100:])) == 1
    assert len(set(labels)) == 3
    assert centres(spark, model).count() == 3


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [1.0, 1.0])] * 5, "id string, vector array<double>")
    model = KMeans(k=5, seed=1224, featuresCol="projected", predictionCol="cluster").fit(
        df.withColumn("projected", array_to_vector("vector"))
    )
    assert len(model.clusterCenters()) == 2

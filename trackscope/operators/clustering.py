"""k-means clustering of the projected tracks (MLlib, distributed Lloyd iterations)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators.neighbours import matrix


def kmeans(k: int = 50, seed: int = 1224, max_iter: int = 20, tol: float = 1e-4) -> KMeans:
    """k-means with Euclidean distance and k-means|| initialisation."""
    return KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="projected",
        predictionCol="cluster", distanceMeasure="euclidean",
    )


def assign_clusters(model: KMeansModel, vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Add ``cluster``: the number of the nearest centre (ties to the smaller number)."""
    with_vec = vectors.withColumn("projected", array_to_vector(vector_col))
    return model.transform(with_vec).drop("projected").withColumn("cluster", F.col("cluster").cast("int"))


def centres(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """(cluster, center): the fitted centres (at most k small vectors)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center array<double>")


#: Vectors compared with all centres at once, so few that the distances stay in the processor's cache.
VECTORS_AT_ONCE = 256


def nearest_centres(at: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The place of the nearest centre for each row, ties to the earlier one."""
    extended = np.hstack([at, np.ones((len(at), 1))])
    # squared distances but for the row's own length
    weights = np.vstack([-2 * centre.T, (centre**2).sum(axis=1)])
    parts = [(extended[i : i + VECTORS_AT_ONCE] @ weights).argmin(axis=1) for i in range(0, len(at), VECTORS_AT_ONCE)]
    return np.concatenate(parts)


def _gathered(fits: dict[int, np.ndarray]):
    """For each centre of each fit, in one pass: the vectors nearest to it (ties to the earlier centre), added up."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((len(centre), centre.shape[1] + 2)) for k, centre in fits.items()}
        for batch in batches:
            if not batch.num_rows:
                continue
            at = matrix(batch["vector"])
            for k, centre in fits.items():
                nearest = nearest_centres(at, centre)
                for j, column in enumerate([np.ones(len(at)), ((at - centre[nearest]) ** 2).sum(axis=1), *at.T]):
                    totals[k][:, j] += np.bincount(nearest, column, len(centre))
        for k, total in totals.items():
            columns = [pa.array(np.full(len(total), k), pa.int32()), pa.array(np.arange(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["k", "cluster", "total"])

    return gather


def _totals(vectors: DataFrame, fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per fit and centre: how many vectors are nearest to it, the sum of their squared distances, their sum."""
    width = next(iter(fits.values())).shape[1] + 2
    parts = vectors.select("vector").mapInArrow(_gathered(fits), "k int, cluster int, total array<double>")
    sums = parts.groupBy("k", "cluster").agg(*[F.sum(F.get("total", j)).alias(f"t{j}") for j in range(width)])
    found = {k: np.zeros((len(centre), width)) for k, centre in fits.items()}
    for k, cluster, *total in sums.collect():
        found[k][cluster] = total
    return found


def fit_counts(vectors: DataFrame, counts: tuple[int, ...], seed: int = 1224, max_iter: int = 20,
               tol: float = 1e-4) -> list[tuple[int, np.ndarray, float, int]]:
    """k-means for several counts: (k, centres, sum of squared distances to them, size of the largest cluster).

    ``vectors`` holds each vector as ``vector`` and, for MLlib, as ``projected``.  The fits start where
    :func:`kmeans` does and then share their passes over the vectors.
    """
    fits = {k: np.array(kmeans(k, seed, max_iter=0).fit(vectors).clusterCenters()) for k in dict.fromkeys(counts)}
    moving = dict(fits)
    for _ in range(max_iter):
        if not moving:
            break
        for k, total in _totals(vectors, moving).items():
            size = total[:, :1]
            centre = np.where(size > 0, total[:, 2:] / np.maximum(size, 1), fits[k])
            if (np.linalg.norm(centre - fits[k], axis=1) <= tol).all():
                del moving[k]
            else:
                moving[k] = centre
            fits[k] = centre
    totals = _totals(vectors, fits)
    return [(k, fits[k], float(totals[k][:, 1].sum()), int(totals[k][:, 0].max())) for k in counts]

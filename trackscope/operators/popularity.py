"""What popularity a track's year and sound let one expect."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.operators.features import FEATURES

TARGET = "popularity"
INPUTS = [c for c in FEATURES if c != TARGET]


def forest(seed: int = 1224) -> RandomForestRegressor:
    """All trees grow together, one level with each pass over the rows."""
    return RandomForestRegressor(
        featuresCol="inputs", labelCol=TARGET, predictionCol="estimate", numTrees=30, maxDepth=8,
        minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=seed,
    )


def estimate_popularity(complete: DataFrame) -> DataFrame:
    """(id, popularity, estimate) of every complete row; repeated rows are kept.

    The ids are split into two halves by a hash, and each half is estimated by a model that learned from
    the other, so no model has seen another delivery of a track that it judges.  Where all rows have one
    id there is nothing to learn from, and the estimate is 0.
    """
    rows = complete.select("id", TARGET, *[F.col(c).cast("double").alias(c) for c in INPUTS])
    rows = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(rows)
    rows = rows.select("id", TARGET, "inputs", F.xxhash64("id").alias("hash")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        low, high = rows.agg(F.min("hash"), F.max("hash")).first()
        if low == high:
            return complete.select("id", TARGET, F.lit(0.0).alias("estimate"))
        # between the ends, so that neither half is ever empty
        first = F.col("hash") <= (low + high) // 2
        models = [forest().fit(rows.where(half)) for half in (~first, first)]
    finally:
        rows.unpersist()
    halves = [model.transform(rows.where(half)) for model, half in zip(models, (first, ~first))]
    return halves[0].union(halves[1]).select("id", TARGET, "estimate")

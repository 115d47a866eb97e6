"""Feature vectors, standardisation and principal components of the recommender.

Fitting runs as distributed MLlib aggregations (column deviations, then a 15 x 15
covariance); only those small model parameters reach the Spark driver.  Transforms are
row-local projections.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, PCAModel, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trackscope.operators.clean import FLOAT_FIELDS, INTEGER_FIELDS

# The recommender's fifteen features, in their fixed order.
FEATURES = ["year", *FLOAT_FIELDS, *INTEGER_FIELDS]


# Columns that describe a track rather than measure it.
NON_FEATURES = ["artists", "id", "name", "label", "release_date"]


def feature_columns(df: DataFrame, exclude: list[str] = NON_FEATURES) -> list[str]:
    """The columns of ``df`` other than ``exclude``, in table order; all must be numeric."""
    cols = [c for c in df.columns if c not in exclude]
    bad = [c for c in cols if not isinstance(df.schema[c].dataType, NumericType)]
    if bad:
        raise ValueError(f"non-numeric feature columns: {bad}")
    return cols


def feature_frame(complete: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Complete rows with the features as doubles."""
    return complete.select("id", "label", *[F.col(c).cast("double").alias(c) for c in cols])


def feature_vectors(complete: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """(id, features): each complete row's features as an array, in feature order."""
    return complete.select("id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def scaling_pipeline(cols: list[str] = FEATURES) -> Pipeline:
    """Assemble -> scale to unit sample deviation (no centring)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error"),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True),
    ])


def projection_pipeline(cols: list[str] = FEATURES, components: int = 6) -> Pipeline:
    """Assemble -> scale to unit sample deviation (no centring) -> project on principal axes."""
    return Pipeline(stages=[*scaling_pipeline(cols).getStages(), PCA(k=components, inputCol="scaled", outputCol="projected")])


def scaling_stages(model: PipelineModel) -> PipelineModel:
    """The assemble-and-scale part of a fitted projection pipeline."""
    return PipelineModel(stages=model.stages[:2])


def standardized(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """(id, scaled): features divided by their sample deviation (0 for a constant feature)."""
    return scaling_stages(model).transform(frame).select("id", vector_to_array("scaled").alias("scaled"))


def projected(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """(id, label, vector): the projection of each row onto the pipeline's principal axes."""
    pca_only = PipelineModel(stages=model.stages[:3])
    return pca_only.transform(frame).select("id", "label", vector_to_array("projected").alias("vector"))


def pca_stage(model: PipelineModel) -> PCAModel:
    return next(s for s in model.stages if isinstance(s, PCAModel))


def explained_variance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(component, share): eigenvalue share of each principal axis, largest first.

    Null shares when every feature is constant (no variance to share).
    """
    shares = [float(x) for x in pca_stage(model).explainedVariance.toArray()]
    rows = [(i + 1, None if s != s else max(s, 0.0)) for i, s in enumerate(shares)]
    return spark.createDataFrame(rows, "component int, share double")


def cumulative_variance(shares: DataFrame) -> DataFrame:
    """(component, share, cumulative): running total of the shares (one row per feature)."""
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return shares.withColumn("cumulative", F.sum("share").over(w))


def choose_components(shares: DataFrame, threshold: float = 0.7) -> DataFrame:
    """How many components keep the cumulative share at or under ``threshold``, and the total in percent."""
    cum = cumulative_variance(shares)
    return cum.agg(
        F.count_if(F.col("cumulative") <= threshold).cast("bigint").alias("components"),
        (F.sum("share") * 100).alias("total_percent"),
    )


def loadings(spark: SparkSession, model: PipelineModel, cols: list[str] = FEATURES,
             components: int = 6) -> DataFrame:
    """(component, feature, loading): the unit principal axes as feature weights."""
    pc = pca_stage(model).pc.toArray()
    rows = [
        (j + 1, c, float(pc[i, j]))
        for j in range(min(components, pc.shape[1]))
        for i, c in enumerate(cols)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def correlations(complete: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """(feature_a, feature_b, correlation) for every ordered pair of features.

    Pearson correlation over all rows, from one distributed pass (MLlib's correlation
    matrix); null when either feature has zero variance.
    """
    spark = complete.sparkSession
    values = complete.select(*[F.col(c).cast("double").alias(c) for c in cols])
    vectors = VectorAssembler(inputCols=cols, outputCol="v", handleInvalid="error").transform(values)
    # The matrix takes several passes over its input; keep the vectors for their duration.
    vectors = vectors.select("v").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        matrix = Correlation.corr(vectors, "v", "pearson").head()[0].toArray()
    finally:
        vectors.unpersist()
    variances = values.agg(*[F.var_samp(c).alias(c) for c in cols]).head()
    varies = [v is not None and v > 0 for v in variances]

    def entry(i: int, j: int):
        x = float(matrix[i, j])
        return x if varies[i] and varies[j] and x == x else None

    rows = [(a, b, entry(i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, correlation double")

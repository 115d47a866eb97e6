"""Whitening of embeddings with distributed block matrices.

Distinct vectors are centred and laid out as a BlockMatrix.  Its transpose times itself is the scatter
matrix, a small one whose eigenvectors numpy finds locally; multiplying the blocks by the whitening
matrix projects every vector.  Vectors are put on an integer grid first, so that sums are exact.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackscope.session import cut_lineage, splittable

GRID = 64
SHIFT = 1_000_000
ROWS_PER_BLOCK = 1024
BLOCKS_PER_SUM = 8
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x``: vectors on the integer grid, without those that are null, empty or not finite.

    If lengths differ, only vectors of the most frequent length count, the longest of them if they tie.
    """
    def finite(c):
        return F.coalesce(F.abs(c.cast("double")) < math.inf, F.lit(False)) & ~F.isnan(c)

    whole = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
    grid = F.transform("embedding", lambda c: F.floor(GRID * c.cast("double")).cast("long") + SHIFT)
    rows = cut_lineage(whole.select("vec_id", grid.alias("x")))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (lengths["size"] if lengths else 0))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``, which counts the rows from 0 without gaps, in any order."""
    parted = cut_lineage(rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    sizes = parted.groupBy("part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return parted.join(F.broadcast(starts), "part").withColumn("at", F.col("place") - F.col("first") + F.col("start")).drop("part", "place", "first", "start")


def block_matrix(rows: DataFrame, column: str, n: int, width: int) -> BlockMatrix:
    """The arrays in ``column`` as the rows of a matrix, placed by ``at``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("at", array_to_vector(column).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(ROWS_PER_BLOCK, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The product is a single block, which Spark would add up in one task; the number of parts given here,
    for which the Python method has no argument, spreads the sum.
    """
    parts = math.ceil(matrix.numRows() / ROWS_PER_BLOCK / BLOCKS_PER_SUM)
    model = matrix._java_matrix_wrapper
    product = model._java_model.transpose().multiply(model._java_model, parts)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors over the root of their eigenvalue, as columns, and each one's share of the variance.

    The largest eigenvalues come first.  Directions without variance, up to rounding, are left out.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    order = order[values[order] > values.max(initial=0) * len(values) * 1e-14]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(covariance), 1e-300)


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector onto the principal components of all distinct ones, each with unit variance.

    Takes ``vec_id, embedding``; other columns are ignored.  Returns for each usable vector (see
    ``usable``) and each of up to ``components`` components: ``vec_id, component`` (from 1, largest variance
    first), ``n`` (distinct vectors), ``deviation`` (squared distance from the mean, times n squared),
    ``whitened, explained`` (share of the variance) and ``identity_error``, how far the covariance of the
    whitened distinct vectors is from the identity.  Repeated rows are projected like any other.  Without
    usable vectors, or if all are equal, the result is empty.
    """
    spark = embeddings.sparkSession
    rows = cut_lineage(usable(embeddings))
    distinct = numbered(rows.select("x").distinct())
    sums = distinct.select(F.posexplode("x").alias("axis", "value")).groupBy("axis").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    sums = sums.orderBy("axis").collect()
    if not sums:
        return spark.createDataFrame([], SCHEMA)
    n, width = sums[0]["n"], len(sums)

    # n times the vector less the sum of all: exact, and n times the centred vector
    total = F.array(*[F.lit(r["sum"]).cast("long") for r in sums])
    off = F.zip_with("x", total, lambda x, s: x * n - s)
    centred = cut_lineage(
        distinct.withColumn("off", off).select(
            "at",
            "x",
            F.aggregate("off", F.lit(0).cast("long"), lambda sum, d: sum + d * d).alias("deviation"),
            F.transform("off", lambda d: d / F.lit(float(n))).alias("centred"),
        )
    )
    matrix = block_matrix(centred, "centred", n, width)
    whitener, explained = whitening_matrix(scatter(matrix) / n, components)
    kept = whitener.shape[1]
    if not kept:
        return spark.createDataFrame([], SCHEMA)

    local = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, kept, whitener.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(local, width, kept, width, kept)).toIndexedRowMatrix()
    whitened = cut_lineage(
        spark.createDataFrame(projected.rows.map(lambda r: (r.index, r.vector.toArray().tolist())), "at long, whitened array<double>")
    )
    error = float(np.abs(scatter(block_matrix(whitened, "whitened", n, kept)) / n - np.eye(kept)).max())

    shares = F.array(*[F.lit(float(e)) for e in explained])
    each = F.posexplode(F.arrays_zip(F.col("whitened"), shares.alias("explained"))).alias("place", "value")
    results = cut_lineage(centred.select("at", "x", "deviation").join(whitened, "at").drop("at"))
    return rows.join(splittable(results), "x").select("vec_id", "deviation", each).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "value.whitened",
        "value.explained",
        F.lit(error).alias("identity_error"),
    )

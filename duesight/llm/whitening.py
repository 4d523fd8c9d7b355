"""Whitening of embeddings: projections on principal components with unit variance.

Each distinct vector counts once, so that copies don't bend the components. The centred vectors are
indexed into a distributed block matrix; its transpose times itself is the scatter matrix, whose
eigenvectors are found on the driver. A second product, with the whitening matrix, projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duesight.llm.graph import scratch_table
from duesight.llm.vectors import all_finite
from duesight.sources.sinks import Scratch

_BLOCK_ROWS = 1024
#: So many pairs of blocks are multiplied in one task.
_TASK_BLOCKS = 32
#: Components with less than this share of the variance hold only rounding errors.
_NO_VARIANCE = 1e-13
_COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _indexed(rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """The stored rows with ``index``, numbered from 0 without gaps, and how many there are."""
    placed = scratch.table(rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")))
    first, total = [], 0
    for r in placed.groupBy("part").count().orderBy("part").collect():  # one row per partition
        first.append((r["part"], total))
        total += r["count"]
    begins = rows.sparkSession.createDataFrame(first, "part int, begin long")
    return placed.join(begins, "part").withColumn("index", F.col("begin") + F.col("place")).drop("part", "place", "begin"), total


def _block_matrix(rows: DataFrame, count: int, mean: np.ndarray) -> BlockMatrix:
    """Rows (index, x) less the ``mean`` as a matrix in blocks."""
    centre = F.lit(mean.tolist())
    centred = array_to_vector(F.zip_with("x", centre, lambda x, m: x - m))
    rows = MLUtils.convertVectorColumnsFromML(rows.select("index", centred.alias("vector")), "vector")
    return IndexedRowMatrix(rows, count, len(mean)).toBlockMatrix(_BLOCK_ROWS, len(mean))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. Its long side is split, so that no task multiplies all blocks."""
    splits = -(-matrix.numRows() // (_BLOCK_ROWS * _TASK_BLOCKS))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, directions: np.ndarray) -> BlockMatrix:
    """Every row times ``directions``, one column for each."""
    size, count = directions.shape
    spark_context = matrix.blocks.context
    right = BlockMatrix(spark_context.parallelize([((0, 0), Matrices.dense(size, count, directions.T.reshape(-1)))], 1), size, count)
    return matrix.multiply(right)


def _squared_distance(x: Column, n: int, sums: list[int]) -> Column:
    """The squared distance of n * x from the sums in whole numbers; null beyond 64 bits."""
    apart = F.zip_with(x, F.lit(sums), lambda value, total: F.try_subtract(F.try_multiply(value, F.lit(n)), total))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened projections of every vector on the first principal components.

    ``embeddings`` has vec_id (long) and embedding. Entries are multiplied by ``scale`` and rounded
    down, which makes counts, sums and distances exact. Returns one row per input row and component
    (numbered from 1 by falling variance): vec_id, component, n (distinct vectors), deviation (squared
    distance of n times the vector from the sum of all distinct ones; null if it exceeds 64 bits),
    whitened, explained (the component's share of the variance) and identity_error (the largest
    difference of the whitened vectors' covariance from the identity matrix).

    Vectors that are null, empty, or hold null, non-finite or too large numbers (2^31 after scaling) are
    left out, as are those whose length differs from most. Repeated rows have their rows each. Vectors
    shorter than ``components`` have fewer components; one without variance has whitened null and
    explained 0. Other columns are ignored. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    small = F.forall("vector", lambda c: F.abs(c.cast("double")) * scale < 2.0**31)
    rows = rows.where(all_finite(F.col("vector")) & (F.size("vector") > 0)).where(small)
    rows = rows.select("vec_id", F.transform("vector", lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x"))
    with Scratch(spark, "whitening") as scratch:
        rows = scratch.table(rows)
        sizes = rows.groupBy(F.size("x").alias("size")).count().collect()  # one row per length of vectors
        if not sizes:
            return spark.createDataFrame([], _COLUMNS)
        size = min(sizes, key=lambda s: (-s["count"], s["size"]))["size"]
        rows = rows.where(F.size("x") == size)
        fit, n = _indexed(rows.select("x").distinct(), scratch)
        totals = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("total"))
        sums = [r["total"] for r in totals.orderBy("place").collect()]  # one row per dimension
        mean = np.array(sums, float) / n

        fitted = _block_matrix(fit, n, mean)
        variance, directions = np.linalg.eigh(_scatter(fitted) / n)
        kept = np.argsort(-variance, kind="stable")[:components]
        variance, directions, whole = np.maximum(variance[kept], 0), directions[:, kept], max(variance.sum(), 0)
        varies = variance > whole * _NO_VARIANCE
        turn = directions * np.where(varies, 1 / np.sqrt(np.where(varies, variance, 1)), 0)
        off = np.abs(_scatter(_project(fitted, turn)) / n - np.eye(len(kept)))[np.ix_(varies, varies)].max(initial=0)

        every, count = _indexed(rows, scratch)
        projected = _project(_block_matrix(every, count, mean), turn).toIndexedRowMatrix()
        projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
        projected = projected.select("index", vector_to_array("vector").alias("values"))
        own = every.select("index", "vec_id", _squared_distance(F.col("x"), n, sums).alias("deviation"))
        of_component = F.lit([float(v / whole) if whole else 0.0 for v in variance])
        parts = own.join(projected, "index").select("vec_id", "deviation", F.posexplode("values").alias("place", "value"))
        whitened = parts.select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
            F.when(F.get(F.lit(varies.tolist()), "place"), F.col("value")).alias("whitened"),
            F.get(of_component, "place").alias("explained"), F.lit(float(off)).alias("identity_error"),
        )
        return scratch_table(whitened, "whitening")

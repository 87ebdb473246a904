"""Whitens vectors: turns them so that their components have unit variance and
no correlation, strongest direction first.

Vectors are rows of a distributed block matrix. Its transpose times itself gives
the scatter, a matrix as wide as one vector, whose eigenvectors are found
locally; the rows times the whitening matrix are the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.incremental import assign_ids
from postlake.runtime import materialize

ROWS_PER_BLOCK = 1_024
# Blocks that one task multiplies when the scatter is summed.
BLOCKS_PER_TASK = 64
# Eigenvalues below this share of the largest are rounding errors.
LEAST_EIGENVALUE = 1e-10


def quantize(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64,
             shift: int = 1_000_000) -> DataFrame:
    """``vec_id, x`` with x = floor(scale * component) + shift. Vectors that are
    null or hold a null, a NaN or an infinity are left out; components that a
    shorter vector lacks count as 0."""
    v = F.col(vector_col)
    sound = v.isNotNull() & F.forall(v, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    kept = vectors.where(sound).select(F.col(id_col).cast("long").alias("vec_id"), v.cast("array<double>").alias("v"))
    width = kept.agg(F.max(F.size("v"))).first()[0] or 0
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    return kept.select("vec_id", F.transform(padded, lambda c: F.floor(c * scale) + shift).alias("x"))


def _matrix(rows: DataFrame, values: str, width: int, numbers: int) -> BlockMatrix:
    """Rows, numbered up to ``numbers`` from 1 in ``row``, as blocks. Missing
    numbers are rows of zeros."""
    place = F.col("row") - 1
    held = (rows.groupBy(F.floor(place / ROWS_PER_BLOCK).cast("int").alias("block"))
            .agg(F.collect_list(F.struct((place % ROWS_PER_BLOCK).cast("int"), F.col(values))).alias("held")))
    height = ROWS_PER_BLOCK

    def block(group):
        matrix = np.zeros((height, width))
        at, vectors = zip(*group.held, strict=True)
        matrix[list(at)] = vectors
        return (group.block, 0), Matrices.dense(height, width, matrix.ravel(order="F"))

    blocks = -(-numbers // height)
    # Each multiplication reads the blocks more than once.
    return BlockMatrix(held.rdd.map(block), height, width, blocks * height, width).cache()


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself."""
    # Unless the long side is split, one task would get all blocks. Python's own
    # wrapper has no such argument.
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, max(1, splits))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(spark: SparkSession, matrix: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """``row, values``: every row times ``onto``."""
    width, kept = onto.shape
    block = ((0, 0), Matrices.dense(width, kept, onto.ravel(order="F")))
    product = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([block], 1), width, kept))
    rows = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.toDF("index", "vector").select((F.col("index") + 1).alias("row"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``
    for each row of ``vectors`` (``vec_id, x``, whole numbers) and each of the
    strongest ``components``, from 1.

    Mean and covariance are those of the ``n`` distinct vectors, so copies don't
    count. ``deviation`` is the exact squared distance from the mean times n^2,
    ``explained`` the component's share of the variance, and ``identity_error``
    how far the covariance of the result is from the identity at most. Directions
    without variance give no component: a table whose vectors are all alike, or an
    empty one, gives no rows. Repeated rows come out alike."""
    rows = assign_ids(vectors, ["vec_id"], name="row")
    fit = materialize(rows.groupBy("x").agg(F.min("row").alias("row")))
    n, numbers = fit.count(), rows.count()
    # One number for each dimension.
    sums = [r[1] for r in sorted(fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())]
    width = len(sums)

    def centred(df: DataFrame, *keep: str) -> DataFrame:
        # Whole numbers until the division, so nothing is lost to a large mean.
        off = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, s: x * n - s)
        return df.select("row", *keep, off.alias("off")).withColumn("centred", F.transform("off", lambda o: o / F.lit(float(max(n, 1)))))

    eigenvalues, whitening = np.empty(0), np.empty((width, 0))
    if width:
        covariance = _scatter(_matrix(centred(fit), "centred", width, numbers)) / n
        eigenvalues, directions = np.linalg.eigh(covariance)
        order = np.argsort(-eigenvalues)
        order = order[eigenvalues[order] > max(0.0, eigenvalues.max() * LEAST_EIGENVALUE)][:components]
        eigenvalues, whitening = eigenvalues[order], directions[:, order] / np.sqrt(eigenvalues[order])
    if not len(eigenvalues):
        return vectors.sparkSession.createDataFrame([], _RESULT)

    placed = centred(rows, "vec_id")
    whitened = materialize(_project(vectors.sparkSession, _matrix(placed, "centred", width, numbers), whitening))
    chosen = whitened.join(fit.select("row"), "row", "left_semi")
    means = np.array([r[1] for r in sorted(chosen.select(F.posexplode("values")).groupBy("pos").agg(F.avg("col")).collect())])
    result = _scatter(_matrix(chosen, "values", len(eigenvalues), numbers)) / n - np.outer(means, means)
    error = float(np.abs(result - np.eye(len(eigenvalues))).max())

    square = F.aggregate("off", F.lit(0).cast("decimal(38,0)"),
                         lambda total, o: (total + o.cast("decimal(19,0)") * o.cast("decimal(19,0)")).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(e / np.trace(covariance))) for e in eigenvalues])
    return (placed.select("row", "vec_id", square.cast("long").alias("deviation")).join(whitened, "row")
            .select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")

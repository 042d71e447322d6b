"""Whitening of embedding vectors with distributed block matrices.

The vectors are centred and laid out as a matrix in row blocks. The product of
its transpose with itself is the scatter of the vectors, a small matrix whose
eigenvectors are found locally. The blocks times the scaled eigenvectors are the
whitened vectors: uncorrelated, each component with variance 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.rows import saved

#: Vectors are compared, counted and whitened in whole steps of 1/256.
STEPS = 256
COMPONENTS = 4
#: A block holds about so many values, 1 MB; a task multiplies about so many blocks at a time.
BLOCK_VALUES = 1 << 17
BLOCKS_A_TASK = 64


class Whitening(NamedTuple):
    """What the distinct vectors of a table say: their number, sums by dimension, and scaled components as columns."""

    count: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]
    identity_error: float


def in_steps(vector: Column) -> Column:
    """The entries as whole steps, rounded down."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS).cast("bigint"))


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def complete_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows of ``df``, as ``input``, with a complete ``vector``, as ``x`` in steps; saved, with a lasting ``row`` number.

    A table has vectors of one size. Where sizes differ, the most frequent one
    counts (the longest of equally frequent ones) and the others are incomplete.
    """
    complete = df.where(is_complete(F.col(vector)))
    size = complete.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    complete = complete.where(F.size(vector) == (size["size"] if size else 0))
    rows = complete.select(F.struct(*df.columns).alias("input"), in_steps(F.col(vector)).alias("x"))
    return saved(rows.withColumn("row", F.monotonically_increasing_id()))


def with_places(rows: DataFrame, height: int) -> tuple[DataFrame, int]:
    """``rows`` with their place in a matrix of blocks of ``height`` rows, as ``index``, and the number of blocks.

    Each partition fills blocks of its own, and the partitions take turns. Rows
    of the matrix that get nothing are zero, which changes no product.
    """
    in_partition = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    last = rows.agg(F.max("row").alias("row"), F.max(in_partition).alias("nth")).first()
    parts, layers = (last["row"] >> 33) + 1, last["nth"] // height + 1
    block = F.floor(in_partition / height) * parts + F.shiftright("row", 33)
    return rows.withColumn("index", (block * height + in_partition % height).cast("bigint")), parts * layers


def centred_blocks(placed: DataFrame, number: int, height: int, mean: np.ndarray) -> BlockMatrix:
    """The ``x`` of all rows less the mean, as a matrix in ``number`` blocks."""
    centred = F.zip_with("x", F.lit(mean.tolist()), lambda x, m: x - m)
    frame = MLUtils.convertVectorColumnsFromML(placed.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(frame, number * height, len(mean)).toBlockMatrix(height, len(mean))


def scatter(blocks: BlockMatrix, tasks: int) -> np.ndarray:
    """The blocks' transpose times the blocks, a small square matrix."""
    # Python's multiply() can't split the long side, without which a single task would get all blocks
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct ``x`` of ``rows``; None if there are none.

    Components come by falling variance. One without variance can't be scaled to
    1 and is left out.
    """
    distinct = saved(rows.select("x").distinct().withColumn("row", F.monotonically_increasing_id()))
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    sums = sorted(sums.collect())
    if not sums:
        return None
    count, sums = sums[0]["n"], [row["sum"] for row in sums]
    height = max(1, BLOCK_VALUES // len(sums))
    placed, number = with_places(distinct, height)
    tasks = max(-(-number // BLOCKS_A_TASK), min(number, rows.sparkSession.sparkContext.defaultParallelism))
    covariance = scatter(centred_blocks(placed, number, height, np.array(sums) / count), tasks) / count
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > len(sums) * np.finfo(float).eps * max(values.max(), 0)]
    matrix = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(matrix.T @ covariance @ matrix - np.eye(len(order))).max(initial=0)
    return Whitening(count, sums, matrix, (values[order] / np.trace(covariance)).tolist(), float(error))


def project(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, the components of each ``x``."""
    size, width = whitening.matrix.shape
    height = max(1, BLOCK_VALUES // size)
    placed, number = with_places(rows, height)
    blocks = centred_blocks(placed, number, height, np.array(whitening.sums) / whitening.count)
    weights = ((0, 0), DenseMatrix(size, width, whitening.matrix.ravel("F")))
    product = blocks.multiply(BlockMatrix(rows.sparkSession.sparkContext.parallelize([weights], 1), size, width))
    # the rows of the product, left in the JVM
    found = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = MLUtils.convertVectorColumnsToML(found, "vector").select("index", vector_to_array("vector").alias("whitened"))
    return placed.join(found, "index").drop("index")


def whiten(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Rows of ``df`` with a complete ``vector``, and ``whitened``, its ``components`` strongest whitened components.

    Vectors that are null or empty, or hold nulls, NaN or infinities, are left
    out, as are those of another size than most. Repeated vectors weigh once in
    the fit. Entries count in steps of 1/256. A column ``whitened`` is replaced.
    """
    rows = complete_vectors(df, vector)
    whitening = fit(rows, components)
    kept = [F.col("input")[name].alias(name) for name in df.columns if name.lower() != "whitened"]
    if whitening is None or not whitening.explained:
        return rows.select(*kept, F.array().cast("array<double>").alias("whitened"))
    return project(rows, whitening).select(*kept, "whitened")


def describe_components(df: DataFrame, key: str, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each complete vector and component, to check a whitening and to find outliers.

    ``n`` is the number of distinct vectors that were fitted; ``deviation`` the
    squared distance of the vector from their mean, in steps and times ``n``
    squared, null if it exceeds 64 bits; ``whitened`` the value of the
    ``component``, numbered from 1; ``explained`` the component's share of all
    variance; ``identity_error`` how far the whitened vectors' covariance is from
    the identity matrix. Without variance there are no components, and no rows.
    """
    rows = complete_vectors(df.select(key, vector), vector)
    whitening = fit(rows, components)
    kind = df.schema[key].dataType.simpleString()
    if whitening is None or not whitening.explained:
        columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return df.sparkSession.createDataFrame([], f"`{key}` {kind}, {columns}")
    n = F.lit(whitening.count).cast("bigint")
    apart = F.zip_with("x", F.lit(whitening.sums), lambda x, total: F.try_subtract(F.try_multiply(n, x), total.cast("bigint")))
    squares = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = project(rows, whitening).select(F.col("input")[key].alias(key), squares.alias("deviation"), F.posexplode("whitened"))
    return found.select(
        key,
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(whitening.explained), "pos").alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )

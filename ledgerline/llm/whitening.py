"""Whitens vectors: uncorrelated components of variance one, by distributed block matrices.

The centred vectors are the rows of an MLlib ``BlockMatrix``.  Its transpose
times itself is the scatter matrix, whose eigenvectors, a matrix as wide as a
vector is long, are worked out on the driver.  A second block multiplication
projects all rows.

Vectors travel as packed blocks of some thousand rows, each with the ids it
holds, so that Spark moves a few large values instead of many small ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerline.llm.components import saved
from ledgerline.session import fresh_dir, ship_package

#: Numbers in a block: 2 MB of doubles.
BLOCK_VALUES = 1 << 18

#: Blocks multiplied in one task when the scatter matrix is summed.
BLOCKS_PER_TASK = 16

#: Components whose variance is a smaller share of the largest are noise of the arithmetic.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What was fitted: ``n`` vectors with these sums per dimension, and the components' variances.

    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity matrix.
    """

    n: int
    sums: list
    variances: list[float]
    total_variance: float
    identity_error: float


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows whose vector has only finite numbers.

    Vectors that are null, empty, or hold null, infinite or undefined entries are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
            .where((F.size("vector") > 0) & finite))


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id",
           vector_col: str = "embedding") -> tuple[DataFrame, Whitening]:
    """Fit a whitening to all vectors and apply it to them.

    Returns ``vec_id, vector, whitened`` for every row of
    :func:`usable_vectors`, and what was fitted.  ``whitened`` has up to
    ``components`` numbers, the component of largest variance first; components
    without variance are left out, so that equal vectors get an empty list.
    Rows that repeat an id or a vector count as rows.  If lengths differ, the
    most common one (of equally common ones the longest) takes part.  An empty
    table gives an empty one.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable_vectors(vectors, id_col, vector_col)
    kind = dict(rows.dtypes)["vec_id"]
    common = (rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), F.desc("width")).first())
    if common is None:
        return (spark.createDataFrame([], f"vec_id {kind}, vector array<double>, whitened array<double>"),
                Whitening(0, [], [], 0.0, 0.0))
    width, n = common.width, common.n
    rows = rows.where(F.size("vector") == width)
    height = max(BLOCK_VALUES // width, 1)
    blocks = _packed(rows, kind, height)
    sums = [r.total for r in rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i")
            .agg(F.sum("x").alias("total")).orderBy("i").collect()]

    centred = _centred(blocks, np.array([s / n for s in sums]))
    scatter = _scatter(centred, height, width) / n
    variance, vector = np.linalg.eigh(scatter)
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > LEAST_VARIANCE * variance[-1]]
    if not order:
        return (rows.select("vec_id", F.col("vector").cast("array<double>"),
                            F.array().cast("array<double>").alias("whitened")),
                Whitening(n, sums, [], float(np.trace(scatter)), 0.0))
    projected = _projected(centred, blocks.select("block", "size", "height"), height,
                           vector[:, order] / np.sqrt(variance[order]))

    sums_of = projected.mapInPandas(lambda frames: _block_sums(frames, len(order)), "sums array<double>")
    mean = np.array(sums_of.agg(*[F.sum(F.col("sums")[i]) for i in range(len(order))]).first()) / n
    again = _scatter(_centred(projected, mean), height, len(order)) / n
    fitted = Whitening(n, sums, variance[order].tolist(), float(np.trace(scatter)),
                       float(np.abs(again - np.eye(len(order))).max()))
    found = blocks.join(projected.select("block", F.col("values").alias("projected")), "block").mapInPandas(
        lambda frames: _unpacked(frames, width), f"vec_id {kind}, vector array<double>, whitened array<double>")
    return found, fitted


def _packed(rows: DataFrame, kind: str, size: int) -> DataFrame:
    """The rows in numbered blocks of up to ``size``: ``block, ids, size, values, height``."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), size):
                part = frame.iloc[at:at + size]
                values = np.array(part["vector"].tolist(), np.float64)
                yield pd.DataFrame({"ids": [part["vec_id"].tolist()], "size": len(part), "values": [values.tobytes()]})

    packed = saved(rows.mapInPandas(pack, f"ids array<{kind}>, size int, values binary")
                   .withColumn("key", F.monotonically_increasing_id()), "vector-blocks")
    # A matrix has its blocks numbered without gaps; this sorts one key for thousands of vectors.
    numbers = packed.select("key", (F.row_number().over(Window.orderBy("key")) - 1).alias("block"))
    return packed.join(numbers, "key").drop("key").withColumn("height", F.lit(size))


def _centred(blocks: DataFrame, mean: np.ndarray) -> DataFrame:
    """The centred rows of every block as a matrix, filled up with rows of zeros: ``block, matrix``.

    Matrices pass through a written table, which Spark reads as MLlib's type;
    from Python every number would become an object first.
    """
    spark, path, width = blocks.sparkSession, fresh_dir(blocks.sparkSession, "centred"), len(mean)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for f in frames for r in f.itertuples(index=False)):
            full = np.zeros((row.height, width))
            full[:row.size] = np.frombuffer(row.values).reshape(-1, width)[:row.size] - mean
            yield pd.DataFrame({"block": [row.block], "height": row.height, "values": [full.ravel()]})

    none = F.lit(None).cast("array<int>")
    matrix = F.struct(F.lit(1).cast("tinyint").alias("type"), F.col("height").alias("numRows"),
                      F.lit(width).alias("numCols"), none.alias("colPtrs"), none.alias("rowIndices"), "values",
                      F.lit(True).alias("isTransposed"))
    (blocks.select("block", "size", "height", "values").mapInPandas(fill, "block int, height int, values array<double>")
     .select("block", matrix.alias("matrix")).write.parquet(path))
    columns = [StructField("block", IntegerType()), StructField("matrix", MatrixUDT())]
    return spark.read.schema(StructType(columns)).parquet(path)


def _matrix(centred: DataFrame, row: Column, column: Column, height: int, width: int,
            side: int = 0) -> BlockMatrix:
    """The blocks as one matrix, each at its ``row`` and ``column``, of ``side`` blocks each way if given."""
    at = F.struct(row.cast("bigint").alias("_1"), column.cast("bigint").alias("_2"))
    matrix = callMLlibFunc("createBlockMatrix", centred.select(at, "matrix"), height, width, side * height, side * width)
    return BlockMatrix(matrix, height, width)


def _scatter(centred: DataFrame, height: int, width: int) -> np.ndarray:
    """The transpose of all rows, as one tall matrix, times that matrix.

    The product is a single block, for which ``BlockMatrix.multiply`` would bring
    everything to one task.  Its Scala form can also cut the long side into
    parts that are multiplied apart and then added up.
    """
    matrix = _matrix(centred, F.col("block"), F.lit(0), height, width)
    parts = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _projected(centred: DataFrame, sizes: DataFrame, height: int, onto: np.ndarray) -> DataFrame:
    """The centred rows of every block times ``onto``: ``block, size, height, values``.

    MLlib deals a grid of blocks to tasks by squares, and a tall matrix to few
    of them.  So the blocks are laid out as a square grid, and the other factor
    is a diagonal of copies: each block still meets ``onto`` once.
    """
    spark, path = centred.sparkSession, fresh_dir(centred.sparkSession, "products")
    side = math.isqrt(sizes.agg(F.max("block")).first()[0]) + 1
    grid = _matrix(centred, F.col("block") % side, F.floor(F.col("block") / side), height, len(onto), side)
    factor = DenseMatrix(*onto.shape, onto.ravel(order="F"))
    diagonal = BlockMatrix(spark.sparkContext.parallelize(range(side)).map(lambda i: ((i, i), factor)), *onto.shape)
    product = grid.multiply(diagonal)
    callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("at", "matrix").write.parquet(path)

    def unfold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = [np.reshape(v, (height, -1), order="C" if by_row else "F").tobytes()
                      for v, by_row in zip(frame["values"], frame["by_row"])]
            yield pd.DataFrame({"block": frame["block"], "values": values})

    plain = "at struct<_1: bigint, _2: bigint>, matrix struct<values: array<double>, isTransposed: boolean>"
    found = spark.read.schema(plain).parquet(path).select(
        (F.col("at._1") + side * F.col("at._2")).alias("block"), "matrix.values", F.col("matrix.isTransposed").alias("by_row"))
    return saved(found.mapInPandas(unfold, "block int, values binary").join(sizes, "block"), "projected")


def _block_sums(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"sums": [np.frombuffer(v).reshape(-1, width)[:size].sum(axis=0)
                                     for v, size in zip(frame["values"], frame["size"])]})


def _unpacked(frames: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for row in (r for f in frames for r in f.itertuples(index=False)):
        projected = np.frombuffer(row.projected).reshape(row.height, -1)
        yield pd.DataFrame({"vec_id": row.ids, "vector": list(np.frombuffer(row.values).reshape(-1, width)),
                            "whitened": list(projected[:len(row.ids)])})

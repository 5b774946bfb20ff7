"""Whiten vectors: uncorrelated components of variance 1, by distributed matrix products.

Every different vector counts once when the components are fitted, so copies
do not pull them. The centred vectors form a distributed matrix of blocks. Its
product with its own transpose is their scatter, a small matrix whose
eigenvectors give the whitening; a second product projects all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimkit.llm.steps import settled
from dimkit.session import work_root

SCALE = 64
SHIFT = 1_000_000
# Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS = 1024
BLOCKS_PER_TASK = 16
# Eigenvalues below this share of the largest are rounding errors of zero.
LEAST_SHARE = 1e-10
# Squares of n times a difference outgrow a long within some million vectors.
EXACT = "decimal(38,0)"
_LOW_BITS = 33


@dataclass
class Whitening:
    """Projected rows, and what was learnt from the different vectors."""

    rows: DataFrame
    vectors: int
    explained: list[float]
    identity_error: float


def quantized(embedding: str) -> Column:
    """floor(64 * x) + 1000000 of every component; null if the vector, or any component, is not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return F.when(finite, F.transform(
        embedding, lambda x: F.floor(x.cast("double") * SCALE) + F.lit(SHIFT)))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``index``, from 0 without gaps, to rows that are settled.

    An id from monotonically_increasing_id holds the partition above its lower
    33 bits. The table of counts has one row per partition.
    """
    tagged = rows.withColumn("_id", F.monotonically_increasing_id()) \
                 .withColumn("_part", F.shiftright("_id", _LOW_BITS))
    counts = {r["_part"]: r["count"] for r in tagged.groupBy("_part").count().collect()}
    before, offsets = 0, []
    for part in sorted(counts):
        offsets.append((part, before - (part << _LOW_BITS)))
        before += counts[part]
    table = rows.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    return tagged.join(F.broadcast(table), "_part") \
                 .withColumn("index", F.col("_id") + F.col("_offset")).drop("_id", "_part", "_offset")


def _blocks(numbered: DataFrame, width: int) -> BlockMatrix:
    """The column ``centred`` as a matrix of blocks as wide as the vectors, kept for several products."""
    rows = numbered.select("index", array_to_vector("centred").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), 0, width) \
        .toBlockMatrix(BLOCK_ROWS, width).persist(StorageLevel.MEMORY_AND_DISK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself, summed up over many tasks."""
    tasks = max(1, matrix.numRowBlocks // BLOCKS_PER_TASK)
    # The Python method lacks the number of tasks, without which one task gets all blocks.
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, tasks)
    width = matrix.numCols()
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 16) -> Whitening:
    """Project every usable row of ``vectors`` (vec_id, embedding) on whitened components.

    ``rows`` has vec_id, deviation (n times the vector less the sum of all n
    different vectors, squared and summed; exact) and whitened, an array with one
    value per component. Components are sorted by falling variance; those without
    any are left out, so ``whitened`` may be shorter than asked for, or empty.
    ``explained`` is each component's share of the variance. Rows whose vector
    is null or holds a null or non-finite entry take no part. A shorter vector
    counts as padded with zeros.
    """
    spark = vectors.sparkSession
    work_root(spark)
    usable = vectors.select("vec_id", quantized("embedding").alias("x")).filter("x is not null")
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    none = spark.createDataFrame([], f"vec_id long, deviation {EXACT}, whitened array<double>")
    if not width:
        return Whitening(none, 0, [], 0.0)
    padding = F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(width) - F.size("x"))
    usable = usable.withColumn("x", F.concat("x", padding)) \
                   .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    first = settled(usable.groupBy("x").agg(F.min(F.struct("row", "vec_id")).alias("first"))
                    .select("first.*", "x"))
    copies = usable.join(first.select("row"), "row", "left_anti")
    n = first.count()
    totals = first.select(F.posexplode("x").alias("k", "entry")).groupBy("k").agg(F.sum("entry").alias("s"))
    sums = F.lit([int(r.s) for r in totals.orderBy("k").collect()])

    def add_square(total: Column, off: Column) -> Column:
        return (total + off.cast("decimal(19,0)") * off.cast("decimal(19,0)")).cast(EXACT)

    def centred(rows: DataFrame) -> DataFrame:
        off = F.zip_with("x", sums, lambda x, s: x * F.lit(n) - s)
        return _numbered(rows).select("index", "vec_id", off.alias("off")) \
            .select("index", "vec_id", F.transform("off", lambda d: d / F.lit(n)).alias("centred"),
                    F.aggregate("off", F.lit(0).cast(EXACT), add_square).alias("deviation"))

    fitted = centred(first)
    matrix = _blocks(fitted, width)
    values, axes = np.linalg.eigh(_scatter(matrix) / n)
    kept = [k for k in np.argsort(-values)[:components] if values[k] > LEAST_SHARE * max(values.max(), 0)]
    if not kept:
        return Whitening(usable.select("vec_id", F.lit(0).cast(EXACT).alias("deviation"),
                                       F.array().cast("array<double>").alias("whitened")), n, [], 0.0)
    projection = axes[:, kept] / np.sqrt(values[kept])
    dense = Matrices.dense(width, len(kept), projection.flatten("F").tolist())
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), dense)], 1), width, len(kept))

    def projected(rows: DataFrame, blocks: BlockMatrix) -> tuple[DataFrame, BlockMatrix]:
        product = blocks.multiply(right).persist(StorageLevel.MEMORY_AND_DISK)
        indexed = product.toIndexedRowMatrix()
        found = callMLlibFunc("getIndexedRows", indexed._java_matrix_wrapper._java_model)
        whitened = found.select("index", vector_to_array("vector").alias("whitened"))
        done = settled(rows.select("index", "vec_id", "deviation").join(whitened, "index").drop("index"))
        return done, product

    rows, product = projected(fitted, matrix)
    error = np.abs(_scatter(product) / n - np.eye(len(kept))).max()
    copies = settled(copies)
    if not copies.isEmpty():
        copies = centred(copies)
        rows = rows.unionByName(projected(copies, _blocks(copies, width))[0])
    return Whitening(rows, n, (values[kept] / values.sum()).tolist(), float(error))

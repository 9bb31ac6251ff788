"""Whiten embedding vectors: uncorrelated coordinates of unit variance, by distributed block matrices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tether.llm.tables import table
from tether.settings import written

BLOCK_VALUES = 1 << 19  # numbers in one block, 4 MB
LEAST_VARIANCE = 1e-12  # of the total; a direction with less has no variance to scale


@dataclass
class Whitening:
    """``rows`` [row, x, whitened (array)] and the fit: ``count`` distinct vectors, their
    ``sums`` per dimension, each component's share of the variance, and how far the
    whitened fit vectors' covariance is from the identity."""

    rows: DataFrame
    count: int
    sums: list
    explained: list[float]
    identity_error: float


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors a task has, and their sums per dimension."""
    count, total, kind = 0, 0, None
    for batch in batches:
        if batch.num_rows:
            kind = batch["x"].type
            count += batch.num_rows
            total = total + np.array(batch["x"].flatten()).reshape(batch.num_rows, -1).sum(0)
    if count:
        yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total], kind)], ["n", "sums"])


def _blocks(vectors: DataFrame, count: int, width: int) -> BlockMatrix:
    """[at, z (array)] as a block matrix of ``count`` rows; rows that are not given are zero."""
    rows = MLUtils.convertVectorColumnsFromML(vectors.select(F.col("at").alias("index"), array_to_vector("z").alias("vector")), "vector")
    return IndexedRowMatrix(rows, count, width).toBlockMatrix(max(1, BLOCK_VALUES // width), width)


def _products(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, summed over groups of eight row blocks.

    The Python method has no argument for the number of groups; without it all
    blocks would meet in one task.
    """
    groups = -(-matrix.numRows() // (8 * matrix.rowsPerBlock))
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 4, vector: str = "vector") -> Whitening | None:
    """Project vectors on the main components of their covariance, scaled to unit variance.

    The fit takes each distinct vector once, so copies weigh nothing.  Vectors
    are centred, laid out as a block matrix and multiplied with themselves;
    only the covariance (width x width) reaches the driver.  Components are in
    order of falling variance, fewer where the vectors span fewer directions.

    Takes part: every vector without null, infinite or undefined entries that
    has the commonest length (the shorter on a tie).  Returns None when there is
    none, or when all are equal.
    """
    spark = vectors.sparkSession
    row = F.struct(*vectors.columns).alias("row")
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(finite & (F.size(vector) > 0)).select(row, F.col(vector).alias("x"), F.monotonically_increasing_id().alias("nth"))
    usable = written(usable, "vectors")
    widths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width")
    width = widths.select("width").first()
    if width is None:
        return None
    width = width[0]
    # The ids run on within a task and jump between tasks; the rows of a matrix must run on throughout.
    part, in_part = F.shiftright("nth", 33), F.col("nth").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = usable.groupBy(part.alias("part")).count().select("part", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    starts = written(starts, "starts")
    total = starts.agg(F.sum("count")).first()[0]
    rows = usable.where(F.size("x") == width).withColumn("part", part).join(starts, "part")
    rows = written(rows.select((F.col("start") + in_part).alias("at"), "row", "x"), "numbered")
    distinct = written(rows.groupBy("x").agg(F.min("at").alias("at")), "distinct")
    per_task = distinct.select("x").mapInArrow(_sums, f"n long, sums {distinct.schema['x'].dataType.simpleString()}")
    summed = per_task.select("n", F.posexplode("sums").alias("k", "s")).groupBy("k").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    summed = summed.orderBy("k").collect()  # a row for each dimension
    count, sums = summed[0]["n"], [r["s"] for r in summed]

    mean = F.array(*[F.lit(float(s) / count) for s in sums])
    centred = lambda df: df.select("at", F.zip_with(F.col("x").cast("array<double>"), mean, lambda a, b: a - b).alias("z"))
    fit = _blocks(centred(distinct), total, width)
    covariance = _products(fit) / count
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    whole = float(np.trace(covariance))
    kept = variance > LEAST_VARIANCE * whole
    variance, axes = variance[kept], axes[:, kept]
    if not len(variance):
        return None
    weights = Matrices.dense(width, len(variance), (axes / np.sqrt(variance)).ravel("F").tolist())
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)], 1), width, len(variance))
    error = np.abs(_products(fit.multiply(whitening)) / count - np.eye(len(variance))).max()
    projected = _blocks(centred(rows), total, width).multiply(whitening).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)  # stays on the JVM, unlike .rows
    projected = projected.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))
    return Whitening(rows.join(projected, "at").select("row", "x", "whitened"), count, sums, (variance / whole).tolist(), float(error))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, in steps of 1/256, on their four main whitened components.

    ``deviation`` is the squared distance from the mean times the squared number
    of distinct vectors: an exact integer, null where it exceeds 64 bits.
    """
    step = lambda v: F.floor(v.cast("double") * 256).cast("long")
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", F.transform("embedding", step).alias("vector"))
    found = whiten(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return spark.createDataFrame([], columns)
    sums = F.array(*[F.lit(s).cast("long") for s in found.sums])
    gap = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(found.count)), s))
    deviation = F.aggregate(gap, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    rows = found.rows.select(F.col("row.vec_id").alias("vec_id"), deviation.alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    return rows.select(
        "vec_id", (F.col("k") + 1).cast("int").alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(e) for e in found.explained])[F.col("k")].alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )

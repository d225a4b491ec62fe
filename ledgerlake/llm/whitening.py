"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Means and covariances are summed in the tasks that hold the vectors; only one number per cell of
the covariance reaches the driver.  There the leading eigenvectors are computed, and the projection
goes back to the tasks as a few short vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import staged
from ledgerlake.llm.eigen import leading_components
from ledgerlake.llm.vectors import longest, matrix, read_embeddings, whole_vectors

COMPONENTS = 4

Batches = Iterator[pa.RecordBatch]


class Projection:
    """Centres vectors exactly known by their count and sums, and projects them on components."""

    def __init__(self, count: int, sums: list[int], axes: np.ndarray | None = None):
        self.count, self.sums, self.axes = count, sums, axes

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean.  The mean's whole part is subtracted first, without rounding."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return (x - whole) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes.T

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum of ``(count * x - sums) ** 2`` over the entries of each vector."""
        most = (max(map(abs, self.sums), default=0) + self.count * int(np.abs(x).max(initial=0))) ** 2 * max(1, x.shape[1])
        scaled = x * self.count - np.array(self.sums, np.int64) if most < 1 << 63 else \
            x.astype(object) * self.count - np.array(self.sums, object)
        return (scaled * scaled).sum(axis=1).tolist()


def _cells(values: Callable[[np.ndarray], np.ndarray], dims: int) -> Callable[[Batches], Batches]:
    """Each task's sums of products of every two entries of ``values`` of its vectors."""
    def run(batches: Batches) -> Batches:
        total = None
        for batch in batches:
            rows = values(matrix(batch.column(0), dims))
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    return run


def covariance(fit: DataFrame, values: Callable[[np.ndarray], np.ndarray], dims: int, width: int, count: int) -> np.ndarray:
    """The ``width`` x ``width`` covariance of centred ``values`` over the vectors ``x`` of ``fit``."""
    cells = (fit.select("x").mapInArrow(_cells(values, dims), "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).collect())  # width * width numbers
    flat = np.zeros(width * width)
    for cell, total in cells:
        flat[cell] = total
    return flat.reshape(width, width) / count


def _projected(projection: Projection, dims: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            x = matrix(batch.column(1), dims)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(d) for d in projection.deviations(x)], pa.string()),
                 pa.array(list(projection.whitened(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, scale: int = 256, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened value and how much the component explains.

    Entries count as whole numbers, ``floor(scale * entry)``.  The covariance is fitted on the distinct
    vectors, so copies carry no extra weight.  Vectors that are null or hold null, infinite or
    undefined entries are left out; missing entries at the end of shorter vectors count as zero.
    Repeated rows each get their rows.  Components without variance are left out, so equal vectors, a
    single vector and an empty table give an empty result.

    Columns: ``vec_id``; ``component`` from 1; ``n``, the distinct vectors; ``deviation``, the exact sum
    of ``(n * x - sums) ** 2`` (decimal(38,0)); ``whitened``; ``explained``, the component's share of
    the variance; ``identity_error``, how far the covariance of all whitened values is from the identity.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    spark = vectors.sparkSession
    rows = staged(whole_vectors(vectors, scale, id_col, vector_col), "whiten-vectors")
    dims = rows.agg(longest(F.col("x"))).first()[0]
    full = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
    fit = staged(rows.select(full.alias("x")).distinct(), "whiten-distinct")
    count = fit.count()
    sums = [0] * dims
    for place, total in (fit.select(F.posexplode("x").alias("place", "value")).groupBy("place")
                         .agg(F.sum(F.col("value").cast("decimal(28,0)"))).collect()):  # one row per entry of a vector
        sums[place] = int(total)
    if not dims:
        return spark.createDataFrame([], schema)
    spread = covariance(fit, Projection(count, sums).centred, dims, dims, count)
    values, axes = leading_components(spread, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    projection = Projection(count, sums, axes / np.sqrt(values)[:, None])
    error = np.abs(covariance(fit, projection.whitened, dims, len(values), count) - np.eye(len(values))).max()
    shares = F.array(*[F.lit(float(v / np.trace(spread))) for v in values])
    return (rows.mapInArrow(_projected(projection, dims), "vec_id long, deviation string, whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"),
                    F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get(shares, "place").alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every vector of the whole ``embeddings`` table."""
    return whiten(read_embeddings(spark, tables_dir)).withColumn("deviation", F.col("deviation").cast("long"))

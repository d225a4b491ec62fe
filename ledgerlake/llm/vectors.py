"""Embedding vectors as whole numbers, and as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table: vec_id, embedding, label."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def whole_vectors(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``scale`` rounded down to whole numbers.

    Null vectors, and vectors with a null, infinite or undefined entry, take no part.
    """
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    x = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale).cast("long"))
    usable = F.col(vector_col).isNotNull() & F.coalesce(F.forall(vector_col, entry_ok), F.lit(False))
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))


def longest(x: Column) -> Column:
    """Aggregate: the number of entries of the longest vector (0 without vectors)."""
    return F.coalesce(F.max(F.size(x)), F.lit(0))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of lists as rows of ``dims`` numbers; shorter vectors end in zeros."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    if (sizes == dims).all():
        return values[offsets[0]:offsets[-1]].reshape(len(sizes), dims)
    rows = np.zeros((len(sizes), dims), values.dtype)
    rows[np.arange(dims) < sizes[:, None]] = values[offsets[0]:offsets[-1]]
    return rows

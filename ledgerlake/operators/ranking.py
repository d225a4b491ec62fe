"""Numbering and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def popularity_order(count="operations", name="operation_type", key="id_type_oper") -> list[Column]:
    """Most operations first, then name ascending (binary, NULL first), then id."""
    return [F.col(count).desc(), F.col(name).asc_nulls_first(), F.col(key).asc()]


def rank_by_count(counts: DataFrame, partition_by: Sequence[str] = (), alias: str = "popularity",
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Number rows 1..n by descending count; ties get distinct numbers.

    Without ``partition_by`` the numbering runs in one task, which is safe for
    per-type counts: there is one row per operation type (at most 65,536).
    """
    w = Window.partitionBy(*partition_by).orderBy(*(order or popularity_order()))
    return counts.withColumn(alias, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], alias: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``orderBy().limit(k)`` becomes a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, so no task sees the whole input.
    """
    best = df.orderBy(*order).limit(int(k))
    return best.withColumn(alias, F.row_number().over(Window.orderBy(*order)).cast("int"))

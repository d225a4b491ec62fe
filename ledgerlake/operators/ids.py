"""Consecutive ids above a high-water mark without a global window.

Rows are range-partitioned on the full sort order plus a per-row tiebreak,
so even a burst of identical rows is spread over several tasks.  The range
assignment is pinned with a reliable checkpoint (range bounds come from a
sample, and counting and numbering must see the same bounds).  Each range is
numbered in parallel and offset by the row counts of the ranges before it;
only those counts, one row per range, pass through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import pinned


def assign_ids(df: DataFrame, order: Sequence[Column], after: int, alias: str = "id_operation",
               ranges: int | None = None) -> DataFrame:
    """Number rows ``after + 1, after + 2, ...`` in ``order``.

    Rows that tie on every key take consecutive numbers in either order.
    ``ranges`` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, F.col("__tie").asc()]
    placed = pinned(df.withColumn("__tie", F.monotonically_increasing_id())
                    .repartitionByRange(ranges, *keys)
                    .withColumn("__range", F.spark_partition_id()))
    counts = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0))
                            .alias("__offset"))
    numbered = placed.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__range").orderBy(*keys)))
    # one offset row per range: a bounded broadcast
    return (numbered.join(F.broadcast(offsets), "__range")
            .withColumn(alias, (F.lit(int(after)) + F.col("__offset") + F.col("__rn")).cast("bigint"))
            .drop("__range", "__offset", "__rn", "__tie"))

"""The user-check log stored as a managed table partitioned by calendar ``day``.

Whole days are added and deleted through the catalogue, so expiring a day
removes its files without rewriting any other day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date
from ledgerlake.sources.catalog import (add_partitions, drop_partitions, partition_days,
                                        table_exists)

DAY = "day"


class TableExistsError(RuntimeError):
    """Raised when ``create`` would replace an existing table."""


def with_log_day(log: DataFrame) -> DataFrame:
    """Add ``day`` = the calendar date written in ``dt`` (no time-zone shift)."""
    return log.withColumn(DAY, F.to_date("dt"))


def clustered_by_day(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition rows by ``(day, *order)`` and sort each partition the same way.

    A busy day is split over several tasks (the range bounds come from a
    sample), each task holds a contiguous run of days, and every written file
    is ordered, so a day is read back from a few large sorted files.
    """
    keys = [DAY, *order]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def store_log_by_day(log: DataFrame, table: str, mode: str = "create",
                     overwrite: bool = False) -> None:
    """Write the log into ``table`` stored by ``day``; every row is kept as it is.

    ``mode='create'`` refuses to replace an existing table unless
    ``overwrite=True``; ``mode='append'`` adds rows (creating the table if
    needed) without rewriting any stored day.
    """
    spark = log.sparkSession
    rows = clustered_by_day(with_log_day(log), "dt")
    exists = table_exists(spark, table)
    if mode == "create":
        if exists and not overwrite:
            raise TableExistsError(f"{table} exists; pass overwrite=True to replace it")
        rows.write.partitionBy(DAY).mode("overwrite" if exists else "errorifexists").saveAsTable(table)
    elif mode == "append":
        if exists:
            cols = [c for c in spark.table(table).columns]
            rows.select(*cols).write.insertInto(table)
        else:
            rows.write.partitionBy(DAY).saveAsTable(table)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'create' or 'append'")


def stored_days(spark: SparkSession, table: str) -> list[_dt.date]:
    return sorted(d for d in partition_days(spark, table, DAY) if d is not None)


def log_inventory(spark: SparkSession, table: str) -> DataFrame:
    """One row per stored day (empty days included) with its row count."""
    days = spark.createDataFrame([(d,) for d in stored_days(spark, table)], "day date")
    counts = spark.table(table).groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"))
    return (days.join(counts, DAY, "left")
            .select(DAY, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def day_counts(log: DataFrame) -> DataFrame:
    """Rows per calendar day of an unstored log."""
    return (log.groupBy(F.to_date("dt").alias(DAY))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def drop_days(spark: SparkSession, table: str, days: Iterable) -> None:
    """Delete whole days; absent days are ignored and no other day is rewritten."""
    drop_partitions(spark, table, DAY, {as_date(d) for d in days})


def add_days(spark: SparkSession, table: str, days: Iterable) -> None:
    """Create empty days (existing ones are left as they are)."""
    add_partitions(spark, table, DAY, {as_date(d) for d in days})

"""Small helpers around catalogue (managed) tables stored by a date column."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import SparkSession


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def partition_days(spark: SparkSession, table: str, column: str) -> list[_dt.date | None]:
    """The values of a date partition column the catalogue lists for ``table``.

    This reads catalogue metadata only, never data files.
    """
    days = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = row[0].split("=", 1)[1]
        days.append(None if value == "__HIVE_DEFAULT_PARTITION__" else _dt.date.fromisoformat(value))
    return days


def _spec(column: str, days: Iterable[_dt.date], sep: str) -> str:
    return sep.join(f"PARTITION ({column} = DATE'{d.isoformat()}')" for d in days)


def add_partitions(spark: SparkSession, table: str, column: str, days: Iterable[_dt.date]) -> None:
    """Create empty partitions (no-op for those that exist)."""
    days = sorted(set(days))
    if days:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {_spec(column, days, " ")}")


def drop_partitions(spark: SparkSession, table: str, column: str, days: Iterable[_dt.date]) -> None:
    """Delete whole partitions with their files; absent ones are ignored, others are not rewritten."""
    days = sorted(set(days))
    if days:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_spec(column, days, ", ")}")

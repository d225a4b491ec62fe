"""Rolling retention of the day-stored user-check log.

``rotate_log`` brings the log to its window in one idempotent run however
many daily runs were missed: window days without data are created empty,
days before the window are dropped with their rows, and later days are kept.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date
from ledgerlake.operators.retention import (bucket_log_rows, expired_days, missing_days,
                                            retention_calendar, window_bounds)
from ledgerlake.plans.params import DEFAULT_TODAY, KEEP_DAYS, SPARE_DAYS
from ledgerlake.session import new_run_database
from ledgerlake.sources.log_store import (add_days, day_counts, drop_days, log_inventory,
                                          store_log_by_day, stored_days)
from ledgerlake.sources.tables import read_table

LOG_TABLE = "log_check_user"


def rotate_log(spark: SparkSession, table: str, today=DEFAULT_TODAY, keep_days: int = KEEP_DAYS,
               spare_days: int = SPARE_DAYS) -> DataFrame:
    """Apply the retention window for ``today``; returns one row per change (action, day)."""
    first, last = window_bounds(today, keep_days, spare_days)
    have = set(stored_days(spark, table))
    wanted = {first + _dt.timedelta(days=i) for i in range((last - first).days + 1)}
    to_add = sorted(wanted - have)
    to_drop = sorted(d for d in have if d < first)
    drop_days(spark, table, to_drop)
    add_days(spark, table, to_add)
    changes = [("drop", d) for d in to_drop] + [("add", d) for d in to_add]
    return spark.createDataFrame(changes, "action string, day date")


def rotation_summary(changes: DataFrame) -> DataFrame:
    """One row per action with its days in ascending order."""
    return changes.groupBy("action").agg(F.array_sort(F.collect_list("day")).alias("days"))


def _stored_log(spark: SparkSession, tables_dir: str) -> str:
    table = f"{new_run_database(spark, 'logs')}.{LOG_TABLE}"
    store_log_by_day(read_table(spark, tables_dir, LOG_TABLE), table)
    return table


def store_log_by_day_job(spark: SparkSession, tables_dir: str, mode: str = "create") -> DataFrame:
    """Store the log by day in a fresh table; the stored days with their row counts."""
    table = f"{new_run_database(spark, 'logs')}.{LOG_TABLE}"
    store_log_by_day(read_table(spark, tables_dir, LOG_TABLE), table, mode=mode)
    return log_inventory(spark, table).where(F.col("rows") > 0)


def log_day_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the log with their row counts."""
    return day_counts(read_table(spark, tables_dir, LOG_TABLE))


def drop_log_days_job(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Store the log by day, delete the listed days, and list what remains."""
    if days is None:
        days = [_dt.date(2026, 9, 20) + _dt.timedelta(days=i) for i in range(6)]
        days.append(_dt.date(2026, 12, 31))
    table = _stored_log(spark, tables_dir)
    drop_days(spark, table, days)
    return log_inventory(spark, table)


def missing_log_days_job(spark: SparkSession, tables_dir: str, today=_dt.date(2026, 11, 20),
                         keep_days: int = KEEP_DAYS, spare_days: int = SPARE_DAYS) -> DataFrame:
    """Window days the stored log does not hold yet, with their bucket labels."""
    table = _stored_log(spark, tables_dir)
    stored = spark.createDataFrame([(d,) for d in stored_days(spark, table)], "day date")
    calendar = retention_calendar(spark, today, keep_days, spare_days)
    return missing_days(calendar, stored).select("day", "label")


def expired_log_days_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY,
                         keep_days: int = KEEP_DAYS) -> DataFrame:
    """Stored days before the window with their row counts."""
    table = _stored_log(spark, tables_dir)
    return expired_days(log_inventory(spark, table), today, keep_days).where(F.col("rows") > 0)


def rotate_log_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY,
                   keep_days: int = KEEP_DAYS, spare_days: int = SPARE_DAYS) -> DataFrame:
    """Store the log by day and rotate it once for ``today``."""
    table = _stored_log(spark, tables_dir)
    return rotate_log(spark, table, today, keep_days, spare_days)


def rotate_log_daily_replay_job(spark: SparkSession, tables_dir: str, todays: Iterable | None = None,
                                keep_days: int = KEEP_DAYS, spare_days: int = SPARE_DAYS) -> DataFrame:
    """Rotate on each date in turn (with missed days between); the final inventory."""
    todays = todays or [_dt.date(2026, 10, 20), _dt.date(2026, 10, 21), _dt.date(2026, 10, 23),
                        _dt.date(2026, 10, 30), _dt.date(2026, 11, 10)]
    table = _stored_log(spark, tables_dir)
    for today in sorted(as_date(d) for d in todays):
        rotate_log(spark, table, today, keep_days, spare_days)
    return log_inventory(spark, table)


def log_rotation_summary_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY,
                             keep_days: int = KEEP_DAYS, spare_days: int = SPARE_DAYS) -> DataFrame:
    """Store the log by day, rotate it once, and list each action with its days in order."""
    table = _stored_log(spark, tables_dir)
    return rotation_summary(rotate_log(spark, table, today, keep_days, spare_days))


def bucket_log_rows_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    return bucket_log_rows(read_table(spark, tables_dir, LOG_TABLE), today)

"""Day-bucket arithmetic of the rolling log window.

With ``today``, ``keep_days`` and ``spare_days`` the window covers the days
``today - keep_days - 1`` to ``today + spare_days``.  Each day is a bucket
whose exclusive upper bound is the next midnight; its label is ``P``
followed by that bound's seconds since 1970-01-01 read as UTC.  Older rows fall
into the first bucket and rows from ``today + spare_days + 1`` on into the
overflow bucket ``MVALUE``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date, epoch_seconds_of_midnight

OVERFLOW_LABEL = "MVALUE"


def window_bounds(today, keep_days: int = 14, spare_days: int = 3) -> tuple[_dt.date, _dt.date]:
    """First and last day of the retention window, inclusive."""
    today = as_date(today)
    return (today - _dt.timedelta(days=keep_days + 1), today + _dt.timedelta(days=spare_days))


def partition_label(bound: Column) -> Column:
    """``P`` + seconds from the epoch to the midnight ``bound`` (a date)."""
    return F.concat(F.lit("P"), epoch_seconds_of_midnight(bound).cast("string"))


def retention_calendar(spark: SparkSession, today, keep_days: int = 14,
                       spare_days: int = 3) -> DataFrame:
    """The window's days with each bucket's exclusive upper bound and label."""
    first, last = window_bounds(today, keep_days, spare_days)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    bound = F.date_add("day", 1)
    return days.select("day", bound.alias("bound"), partition_label(bound).alias("label"))


def bucket_log_rows(log: DataFrame, today, keep_days: int = 14, spare_days: int = 3) -> DataFrame:
    """Each log row with the label of the first bucket whose bound lies after ``dt``."""
    first, last = window_bounds(today, keep_days, spare_days)
    day = F.to_date("dt")
    bound = F.greatest(F.date_add(day, 1), F.lit(first + _dt.timedelta(days=1)))
    bucket = F.when(day > F.lit(last), F.lit(OVERFLOW_LABEL)).otherwise(partition_label(bound))
    return log.select("dt", "id_user", "id_action", bucket.alias("bucket"))


def missing_days(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Window days with no stored partition."""
    return calendar.join(stored.select("day"), "day", "left_anti")


def expired_days(stored: DataFrame, today, keep_days: int = 14) -> DataFrame:
    """Stored days before the window; never today or a later day."""
    first, _ = window_bounds(today, keep_days, 0)
    return stored.where(F.col("day") < F.lit(first))

"""Row filters on the ledger.

Every predicate is written on ``dt`` so it reaches the Parquet scan as a pushed
filter; when the ledger is stored by day (it has a ``day`` column) the same
bounds are also stated on ``day`` so whole partitions are pruned.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.periods import (as_date, as_datetime, date_lit, midnight,
                                          ts_lit)


def _has_day(df: DataFrame) -> bool:
    return "day" in df.columns


def period_predicate(df: DataFrame, start, end) -> Column:
    """``start <= dt <= end`` (plus the matching ``day`` bounds when present)."""
    s, e = as_datetime(start), as_datetime(end)
    cond = (F.col("dt") >= ts_lit(s)) & (F.col("dt") <= ts_lit(e))
    if _has_day(df):
        cond = cond & (F.col("day") >= date_lit(s.date())) & (F.col("day") <= date_lit(e.date()))
    return cond


def filter_period(ops: DataFrame, start, end) -> DataFrame:
    """Rows whose ``dt`` lies in ``[start, end]``; a reversed range keeps nothing."""
    return ops.where(period_predicate(ops, start, end))


def filter_user_period(ops: DataFrame, user_id: int, start, end) -> DataFrame:
    """One user's rows in ``[start, end]``."""
    return ops.where((F.col("id_user") == F.lit(int(user_id)).cast("bigint"))
                     & period_predicate(ops, start, end))


def outside_days_predicate(df: DataFrame, lo, hi) -> Column:
    """``NOT (lo <= date(dt) < hi)`` written as a range on ``dt``; always true when ``lo >= hi``."""
    lo, hi = as_date(lo), as_date(hi)
    if lo >= hi:
        return F.lit(True)
    cond = (F.col("dt") < ts_lit(midnight(lo))) | (F.col("dt") >= ts_lit(midnight(hi)))
    if _has_day(df):
        cond = cond & ((F.col("day") < date_lit(lo)) | (F.col("day") >= date_lit(hi)))
    return cond


def filter_edges(ops: DataFrame, start, end, lo, hi) -> DataFrame:
    """The raw head and tail of a period: rows in ``[start, end]`` whose day is outside ``[lo, hi)``."""
    return ops.where(period_predicate(ops, start, end) & outside_days_predicate(ops, lo, hi))


def filter_pending_days(ops: DataFrame, mark, today) -> DataFrame:
    """Rows after the last summarised day ``mark`` (if any) and before ``today``.

    A row at today's midnight belongs to today and waits for the next run.
    """
    cond = F.col("dt") < ts_lit(midnight(today))
    if _has_day(ops):
        cond = cond & (F.col("day") < date_lit(today))
    if mark is not None:
        nxt = as_date(mark) + _dt.timedelta(days=1)
        cond = cond & (F.col("dt") >= ts_lit(midnight(nxt)))
        if _has_day(ops):
            cond = cond & (F.col("day") >= date_lit(nxt))
    return ops.where(cond)


def days_predicate(df: DataFrame, days: Iterable) -> Column:
    """``date(dt)`` is one of ``days``, as a disjunction of ``dt`` ranges."""
    days = sorted({as_date(d) for d in days})
    if not days:
        return F.lit(False)
    cond = None
    for d in days:
        one = ((F.col("dt") >= ts_lit(midnight(d)))
               & (F.col("dt") < ts_lit(midnight(d + _dt.timedelta(days=1)))))
        cond = one if cond is None else cond | one
    if _has_day(df):
        cond = cond & F.col("day").isin(days)
    return cond


def filter_days(ops: DataFrame, days: Iterable) -> DataFrame:
    """Rows whose calendar day is one of ``days``."""
    return ops.where(days_predicate(ops, days))

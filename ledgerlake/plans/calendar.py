"""Months and years closed from the daily summary, and turnover reports that read them.

A report over years would read thousands of stored days.  Answered from whole years, then whole
months, then days, any range reads fewer than a hundred stored periods and a few raw rows at its ends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date, whole_day_bounds
from ledgerlake.operators.enrich import enrich_summary
from ledgerlake.operators.filters import filter_days, filter_edges
from ledgerlake.operators.measures import merge_partials, totals_by, union_raw_and_summary
from ledgerlake.plans.params import DEFAULT_YEAR_END
from ledgerlake.plans.reports import report_from_detail
from ledgerlake.plans.summary import consolidate_daily, new_summary, restate_days
from ledgerlake.session import new_run_database, pinned
from ledgerlake.sources.period_store import PERIODS, PeriodTotals
from ledgerlake.sources.summary_store import DailySummary
from ledgerlake.sources.tables import Ledger, load_tables

Period = tuple[str, dt.date]


def first_day(period: str, day: dt.date) -> dt.date:
    """The first day of the month or year that ``day`` lies in."""
    return day.replace(day=1) if period == "month" else day.replace(month=1, day=1)


def next_start(period: str, start: dt.date) -> dt.date:
    """The first day after a day, month or year that begins on ``start``."""
    length = {"day": 1, "month": 31, "year": 366}[period]
    after = start + dt.timedelta(days=length)
    return after if period == "day" else first_day(period, after)


def calendar_pieces(lo: dt.date, hi: dt.date, usable=lambda period, start: True) -> list[Period]:
    """``lo <= day < hi`` as whole years, months and days, the longest ``usable`` ones first."""
    pieces = []
    while lo < hi:
        period = next((p for p in ("year", "month") if lo == first_day(p, lo) and next_start(p, lo) <= hi and usable(p, lo)), "day")
        pieces.append((period, lo))
        lo = next_start(period, lo)
    return pieces


def refresh_periods(summary: DailySummary, totals: PeriodTotals, days: Iterable, today) -> None:
    """Sum the finished months and years of ``days`` again from the stored days."""
    days, today = {as_date(day) for day in days}, as_date(today)
    finished = lambda period: sorted({s for s in (first_day(period, d) for d in days) if next_start(period, s) <= today})
    column = F.col("report_date")
    for period in PERIODS:
        starts = finished(period)
        if starts:
            start = F.trunc(column, period)
            inside = (column >= F.lit(starts[0])) & (column < F.lit(next_start(period, starts[-1]))) & start.isin(starts)
            summed = merge_partials(summary.read().where(inside)
                                    .withColumns({"period": F.lit(period), "period_start": start}),
                                    ["period", "period_start", "id_country", "id_type_oper"])
            totals.replace(pinned(summed), [(period, s) for s in starts])


def close_periods(ledger: Ledger, summary: DailySummary, totals: PeriodTotals, today) -> None:
    """Bring the daily summary up to date and store every finished month and year not stored yet."""
    consolidate_daily(ledger, summary, today)
    stored = totals.stored()
    refresh_periods(summary, totals, [day for day in summary.stored_days() if any(
        (period, first_day(period, day)) not in stored for period in PERIODS)], today)


def restate_days_and_periods(ledger: Ledger, summary: DailySummary, totals: PeriodTotals, days: Iterable, today) -> DataFrame:
    """Recompute ``days`` as :func:`~ledgerlake.plans.summary.restate_days` does, and their months and years."""
    days = list(days)
    rows = restate_days(ledger, summary, days)
    refresh_periods(summary, totals, days, today)
    return rows


def turnover_report_by_calendar(ledger: Ledger, summary: DailySummary, totals: PeriodTotals, start, end, today) -> DataFrame:
    """The turnover report from the fewest stored periods, plus raw rows for the range's edges.

    Months and years in which the summary lacks a day are read day by day, and such days from the ledger,
    so the result always equals the report over raw rows at unchanged rates.
    """
    close_periods(ledger, summary, totals, today)
    lo, hi = whole_day_bounds(start, end)
    hi, have = min(hi, as_date(today)), set(summary.stored_days())
    complete = lambda period, first: all(
        first + dt.timedelta(days=i) in have for i in range((next_start(period, first) - first).days))
    pieces = calendar_pieces(lo, hi, complete)
    days = {first for period, first in pieces if period == "day"}
    raw = filter_edges(ledger.operations, start, end, lo, hi)
    if days - have:
        raw = raw.unionByName(filter_days(ledger.operations, days - have))
    names, keys = ["name_country", "name_oper"], ["id_country", "id_type_oper"]
    stored = union_raw_and_summary(summary.read().where(F.col("report_date").isin(sorted(days & have))),
                                   totals.scan(pieces), keys)
    detail = union_raw_and_summary(totals_by(ledger, raw, names), enrich_summary(merge_partials(stored, keys), ledger), names)
    return report_from_detail(merge_partials(detail, names))


def close_months_and_years_job(spark: SparkSession, tables_dir: str, today=DEFAULT_YEAR_END) -> DataFrame:
    """The totals of every month and year that ended before ``today``."""
    database = new_run_database(spark, "calendar")
    totals = PeriodTotals.create(spark, f"{database}.period_totals")
    close_periods(load_tables(spark, tables_dir), new_summary(spark), totals, today)
    return totals.read()

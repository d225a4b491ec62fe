"""Daily summary maintenance and the reports answered from it.

``consolidate_daily`` adds every closed day after the last summarised one;
``turnover_report_hybrid`` answers the period report from stored whole days
plus raw rows for the range edges; ``restate_days`` recomputes chosen days;
``summary_drift`` and ``summary_gap_days`` check a stored summary against
the ledger.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date, midnight, ts_lit, whole_day_bounds
from ledgerlake.operators.enrich import attach_accounts, enrich_summary
from ledgerlake.operators.filters import days_predicate, filter_days, filter_edges, filter_pending_days
from ledgerlake.operators.measures import (daily_totals, merge_partials, totals_by,
                                           union_raw_and_summary)
from ledgerlake.plans.params import DEFAULT_END, DEFAULT_START, DEFAULT_TODAY
from ledgerlake.plans.reports import report_from_detail
from ledgerlake.session import new_run_database, pinned
from ledgerlake.sources.schemas import DAILY_SUMMARY, MEASURES
from ledgerlake.sources.summary_store import COLUMNS, KEY, DailySummary
from ledgerlake.sources.tables import Ledger, load_tables

SUMMARY_TABLE = "daily_summary"
Totals = Callable[[Ledger, DataFrame], DataFrame]


def new_summary(spark: SparkSession, label: str = "summary") -> DailySummary:
    """An empty daily summary in a fresh database under the checkpoint root."""
    return DailySummary.create(spark, f"{new_run_database(spark, label)}.{SUMMARY_TABLE}")


# --------------------------------------------------------------------------- resume point

def resume_point(summary: DataFrame, operations: DataFrame) -> DataFrame:
    """One row ``resume_day``: the day after the latest summarised day, else the ledger's
    first day; no row when both are empty.  The ledger is read only when the summary is empty.

    After an interrupted write the newest stored day may lie beyond the last day that a run
    finished; ``consolidate_daily`` goes by that progress mark and writes such days again."""
    next_day = summary.agg(F.date_add(F.max("report_date"), 1).alias("resume_day"))
    if next_day.first()[0] is None:
        next_day = operations.agg(F.min(F.to_date("dt")).alias("resume_day"))
    return next_day.where(F.col("resume_day").isNotNull())


# --------------------------------------------------------------------------- consolidation

def consolidate_daily(ledger: Ledger, summary: DailySummary, today=DEFAULT_TODAY,
                      totals: Totals = daily_totals) -> DataFrame:
    """Summarise every closed day after the last summarised one, up to ``today`` exclusive.

    ``totals`` computes the summary's rows of given operations.

    The first run takes every day before ``today``; an empty ledger writes
    nothing; a rerun with the same ``today`` adds nothing.  Returns the rows
    this run wrote, read back from the summary.
    """
    spark = summary.spark
    today = as_date(today)
    mark = summary.summarised_through()
    if mark is not None and mark >= today - _dt.timedelta(days=1):
        return spark.createDataFrame([], DAILY_SUMMARY)
    pending = filter_pending_days(ledger.operations, mark, today)
    summary.write_days(totals(ledger, pending))
    written_days = [d for d in summary.stored_days() if d < today and (mark is None or d > mark)]
    if written_days:
        summary.record_progress(written_days[-1])
    return summary.read().where(F.col("report_date").isin(written_days))


def consolidate_daily_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """First run of the daily consolidation on an empty summary."""
    return consolidate_daily(load_tables(spark, tables_dir), new_summary(spark), today)


def replay_consolidation(ledger: Ledger, summary: DailySummary, todays: Iterable) -> DailySummary:
    """Run the daily consolidation once per date, in order, as a daily schedule would."""
    for today in sorted(as_date(d) for d in todays):
        consolidate_daily(ledger, summary, today)
    return summary


def consolidate_catch_up_job(spark: SparkSession, tables_dir: str,
                             first_today=_dt.date(2026, 10, 2),
                             last_today=DEFAULT_TODAY) -> DataFrame:
    """One consolidation per day from ``first_today`` to ``last_today``; the final summary."""
    first, last = as_date(first_today), as_date(last_today)
    todays = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return replay_consolidation(load_tables(spark, tables_dir), new_summary(spark), todays).read()


def daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact measures per day, country id and type id over the whole ledger (no cut at today)."""
    ledger = load_tables(spark, tables_dir)
    return daily_totals(ledger, ledger.operations).select(*COLUMNS)


# --------------------------------------------------------------------------- reading the summary

def summary_for_days_job(spark: SparkSession, tables_dir: str,
                         first_day=_dt.date(2026, 10, 10), last_day=_dt.date(2026, 10, 16),
                         today=DEFAULT_TODAY) -> DataFrame:
    """Build the summary up to ``today`` and read the days ``first_day .. last_day``."""
    summary = new_summary(spark)
    consolidate_daily(load_tables(spark, tables_dir), summary, today)
    return summary.scan(first_day, last_day)


def named_daily_summary(summary: DataFrame, ledger: Ledger) -> DataFrame:
    """Stored daily totals with the current country and type names."""
    return enrich_summary(summary, ledger).select(
        "report_date", "id_country", "name_country", "id_type_oper", "name_oper", *MEASURES)


def named_daily_summary_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    ledger = load_tables(spark, tables_dir)
    summary = new_summary(spark)
    consolidate_daily(ledger, summary, today)
    return named_daily_summary(summary.read(), ledger)


def resume_point_job(spark: SparkSession, tables_dir: str,
                     today=_dt.date(2026, 10, 20)) -> DataFrame:
    """Where the next consolidation starts after a first run with ``today``."""
    ledger = load_tables(spark, tables_dir)
    summary = new_summary(spark)
    consolidate_daily(ledger, summary, today)
    return resume_point(summary.read(), ledger.operations)


# --------------------------------------------------------------------------- hybrid report

def turnover_report_hybrid(ledger: Ledger, summary: DailySummary, start, end,
                           today=DEFAULT_TODAY) -> DataFrame:
    """The turnover report from stored whole days plus raw rows for the range edges.

    The summary is first brought up to date for ``today``.  Whole days
    ``lo <= day < hi`` come from it, where ``lo`` is ``start`` rounded up to a
    day and ``hi`` the earliest of ``end`` rounded down, ``today`` and the day
    after the last summarised day; every other row with ``start <= dt <= end``
    is read raw, and so are whole days that the summary does not hold.  Each
    operation counts exactly once, so the result equals ``turnover_report``
    for the same range.
    """
    consolidate_daily(ledger, summary, today)
    lo, hi = whole_day_bounds(start, end)
    mark = summary.summarised_through()
    hi = min(hi, as_date(today), mark + _dt.timedelta(days=1) if mark else lo)
    raw = filter_edges(ledger.operations, start, end, lo, hi)
    absent = {lo + _dt.timedelta(days=i) for i in range((hi - lo).days)} - set(summary.stored_days())
    if absent:
        raw = raw.unionByName(filter_days(ledger.operations, absent))
    names = ["name_country", "name_oper"]
    detail = totals_by(ledger, raw, names)
    if lo < hi:
        stored = named_daily_summary(summary.scan(lo, hi - _dt.timedelta(days=1)), ledger)
        detail = merge_partials(union_raw_and_summary(detail, stored, names), names)
    return report_from_detail(detail)


def turnover_report_hybrid_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                               end=DEFAULT_END, today=DEFAULT_TODAY) -> DataFrame:
    return turnover_report_hybrid(load_tables(spark, tables_dir), new_summary(spark),
                                  start, end, today)


# --------------------------------------------------------------------------- restatement

def restate_days(ledger: Ledger, summary: DailySummary, days: Iterable, totals: Totals = daily_totals) -> DataFrame:
    """Recompute ``days`` from the current ledger and dimensions and make them the summary's
    content for those days; returns the recomputed rows."""
    days = sorted({as_date(d) for d in days})
    fresh = totals(ledger, filter_days(ledger.operations, days))
    summary.replace_days(fresh, days)
    return summary.read().where(F.col("report_date").isin(days))


def restate_days_job(spark: SparkSession, tables_dir: str,
                     days=(_dt.date(2026, 10, 10), _dt.date(2026, 10, 31), _dt.date(2026, 11, 9)),
                     today=DEFAULT_TODAY) -> DataFrame:
    """Build the summary up to ``today``, then restate ``days`` from the current ledger."""
    ledger = load_tables(spark, tables_dir)
    summary = new_summary(spark)
    consolidate_daily(ledger, summary, today)
    return restate_days(ledger, summary, days)


# --------------------------------------------------------------------------- checks

def summary_drift(ledger: Ledger, stored: DataFrame) -> DataFrame:
    """Keys of the stored summary's dates whose fresh recomputation differs.

    ``status`` is ``changed`` (some measure differs; NULL differs from a
    value), ``missing_in_summary`` (only fresh) or ``not_in_ledger`` (only
    stored).
    """
    days = [row[0] for row in stored.select("report_date").distinct().collect()]  # calendar days
    fresh = daily_totals(ledger, filter_days(ledger.operations, days))
    return compared_totals(stored, fresh)


def compared_totals(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys whose stored and fresh rows differ, with their ``status`` (see :func:`summary_drift`)."""
    s = stored.select(*KEY, *[F.col(m).alias("s_" + m) for m in MEASURES], F.lit(True).alias("s_"))
    f = fresh.select(*KEY, *[F.col(m).alias("f_" + m) for m in MEASURES], F.lit(True).alias("f_"))
    both = s.join(f, KEY, "full_outer")
    differs = None
    for m in MEASURES:
        d = ~F.col("s_" + m).eqNullSafe(F.col("f_" + m))
        differs = d if differs is None else differs | d
    status = (F.when(F.col("s_").isNull(), "missing_in_summary")
              .when(F.col("f_").isNull(), "not_in_ledger")
              .when(differs, "changed"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*KEY, "status", F.col("s_turnover").alias("stored_turnover"),
                    F.col("f_turnover").alias("fresh_turnover")))


def repair_summary(ledger: Ledger, summary: DailySummary, today=DEFAULT_TODAY) -> DataFrame:
    """Restate every day before ``today`` whose stored rows differ from the ledger's, and no other.

    One row per restated day with its number of summary rows before and after.
    """
    fresh = pinned(daily_totals(ledger, filter_pending_days(ledger.operations, None, today)).select(*COLUMNS))
    stored = summary.read().where(F.col("report_date") < F.lit(as_date(today)))
    stale = [row[0] for row in compared_totals(stored, fresh).select("report_date").distinct().collect()]
    rows = lambda totals, name: (totals.where(F.col("report_date").isin(stale)).groupBy("report_date")
                                 .agg(F.count(F.lit(1)).alias(name)))
    report = pinned(rows(stored, "rows_before").join(rows(fresh, "rows_after"), "report_date", "full_outer").na.fill(0))
    if stale:
        summary.replace_days(fresh, stale)
    return report


def summary_gap_days(ledger: Ledger, stored: DataFrame) -> DataFrame:
    """Dates before the latest stored day that the summary lacks although joinable
    operations exist on them, with the number of such operations."""
    have = sorted(row[0] for row in stored.select("report_date").distinct().collect())  # calendar days
    last = have[-1] if have else None
    if last is None:
        return ledger.operations.sparkSession.createDataFrame(
            [], "report_date date, joinable_operations bigint")
    before_last = F.col("dt").isNotNull() & (F.col("dt") < ts_lit(midnight(last)))
    per_day = (ledger.operations.where(before_last & ~days_predicate(ledger.operations, have))
               .groupBy(F.to_date("dt").alias("report_date"), "id_user", "id_type_oper")
               .agg(F.count(F.lit(1)).alias("n")))
    joinable = (attach_accounts(per_day, ledger)
                .groupBy("report_date").agg(F.sum("n").cast("bigint").alias("joinable_operations")))
    return joinable.select("report_date", "joinable_operations")

"""Late operations booked as corrections, so that published daily figures stay as they were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date, midnight, ts_lit
from ledgerlake.operators.measures import daily_totals, merge_partials, union_raw_and_summary
from ledgerlake.plans.ingest import ingest_batch, max_operation_id
from ledgerlake.plans.params import DEFAULT_TODAY
from ledgerlake.plans.summary import consolidate_daily, new_summary
from ledgerlake.session import new_run_database, new_run_dir
from ledgerlake.sources.corrections import CorrectionStore
from ledgerlake.sources.ledger_store import read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.summary_store import KEY, DailySummary
from ledgerlake.sources.tables import Ledger, load_tables, read_table


def post_late_corrections(inbox: DataFrame, ledger: Ledger, ledger_path: str, work_path: str, summary: DailySummary,
                          corrections: CorrectionStore, posting: str, today=DEFAULT_TODAY) -> DataFrame:
    """Ingest ``inbox`` under the name ``posting`` and book what it changes on days before ``today``.

    Those days are closed first, from the ledger as it stands; their stored summary rows then stay as
    they are.  Only the new operations are summed.  The same ``posting`` again books nothing twice.
    Returns the corrections: one per day, country and type with at least one new operation.
    """
    spark, last_closed = inbox.sparkSession, as_date(today) - dt.timedelta(days=1)
    stored = read_ledger_by_day(spark, ledger_path)
    if summary.summarised_through() is None or summary.summarised_through() < last_closed:
        consolidate_daily(ledger.with_operations(stored), summary, today)
        summary.record_progress(last_closed)  # also when the last days had no operation yet
    accepted = ingest_batch(inbox, ledger, ledger_path, work_path, f"{work_path}/quarantine", posting, max_operation_id(stored))
    late = accepted.where(F.col("dt") < ts_lit(midnight(today)))
    return corrections.post(daily_totals(ledger, late), posting)


def corrected_summary(summary: DailySummary, corrections: CorrectionStore) -> DataFrame:
    """The daily totals with all corrections added, as restating the days would give."""
    return merge_partials(union_raw_and_summary(summary.read(), corrections.read(), KEY), KEY)


def post_late_corrections_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Book the inbox's late operations against a summary of all days before ``today``."""
    ledger, root = load_tables(spark, tables_dir), new_run_dir(spark, "late")
    write_ledger_by_day(ledger.operations, f"{root}/ledger")
    corrections = CorrectionStore.create(spark, f"{new_run_database(spark, 'late')}.summary_corrections")
    return post_late_corrections(read_table(spark, tables_dir, "operation_inbox"), ledger, f"{root}/ledger", f"{root}/work",
                                 new_summary(spark), corrections, "inbox", today)

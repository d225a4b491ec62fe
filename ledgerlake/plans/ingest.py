"""Ingest of incoming operations into the day-stored ledger.

Inbox rows are validated and typed; accepted rows get consecutive ids above
the ledger's current maximum in order of arrival and are appended to the
ledger; rejected rows go to a quarantine table naming every failed field.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date
from ledgerlake.operators.ids import assign_ids
from ledgerlake.operators.inbox import (accepted_rows, fill_inbox_defaults, parse_inbox,
                                        rejected_rows)
from ledgerlake.plans.params import DEFAULT_TODAY
from ledgerlake.plans.summary import consolidate_daily, new_summary, restate_days
from ledgerlake.session import new_run_dir
from ledgerlake.sources.ingest_log import IngestLog
from ledgerlake.sources.ledger_store import read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.schemas import OPERATION_COLUMNS, OPERATIONS
from ledgerlake.sources.summary_store import DailySummary
from ledgerlake.sources.tables import Ledger, load_tables, read_table


def max_operation_id(operations: DataFrame) -> int:
    """The ledger's largest id (0 for an empty ledger)."""
    return operations.agg(F.max("id_operation")).first()[0] or 0


def assign_operation_ids(inbox: DataFrame, after: int) -> DataFrame:
    """Every inbox row, unvalidated, with ``id_operation = after + n`` in order of
    ``received_at`` then the text fields (binary, NULL first)."""
    order = [F.col("received_at").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in ("dt", "id_user", "id_type_oper", "move", "amount_oper")]
    return assign_ids(inbox, order, after).select(
        "id_operation", "received_at", "dt", "id_user", "id_type_oper", "move", "amount_oper")


def ingest_batch(inbox: DataFrame, ledger: Ledger, ledger_path: str, work_path: str,
                 quarantine_path: str, name: str, above: int = 0) -> DataFrame:
    """Ingest ``inbox`` once under ``name`` and return its accepted rows as stored.

    New ids lie above ``above`` and above every id given by earlier ingests.  Repeating a name adds
    nothing, or only the rows that an interrupted attempt did not append.
    """
    spark = inbox.sparkSession
    log, accepted_path = IngestLog(spark, ledger_path), f"{work_path}/accepted/{name}"
    found = log.find(name)
    if found is None:
        parsed_path = f"{work_path}/parsed/{name}"
        parse_inbox(inbox, ledger.users, ledger.dimensions().type_opers).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        rejected_rows(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/ingest={name}")
        order = [F.col(c).asc_nulls_first() for c in ("received_at", "dt", "id_user",
                                                      "id_type_oper", "move", "amount_oper")]
        after = max(above, log.last_id())
        assign_ids(accepted_rows(parsed), order, after).select(*OPERATION_COLUMNS).write.mode(
            "overwrite").parquet(accepted_path)
        found = (after, after + spark.read.schema(OPERATIONS).parquet(accepted_path).count(), False)
    after, last, finished = found
    if not finished:
        log.append(name, spark.read.schema(OPERATIONS).parquet(accepted_path), after, last)
    stored = read_ledger_by_day(spark, ledger_path)
    return stored.where(F.col("id_operation").between(after + 1, last)).select(*OPERATION_COLUMNS)


def ingest_operations(inbox: DataFrame, ledger: Ledger, ledger_path: str,
                      quarantine_path: str) -> DataFrame:
    """Validate ``inbox``, append accepted rows to the ledger at ``ledger_path`` and
    quarantine the rest at ``quarantine_path``; returns this run's accepted rows as stored.

    New ids follow the highest id that the stored ledger holds.
    """
    spark = inbox.sparkSession
    return ingest_batch(inbox, ledger, ledger_path, new_run_dir(spark, "ingest-work"), quarantine_path,
                        f"run-{uuid.uuid4().hex[:12]}", max_operation_id(read_ledger_by_day(spark, ledger_path)))


def ingest_operations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the ledger out by day in a fresh folder, then ingest the inbox into it."""
    ledger = load_tables(spark, tables_dir)
    root = new_run_dir(spark, "ingest")
    write_ledger_by_day(ledger.operations, f"{root}/ledger")
    return ingest_operations(read_table(spark, tables_dir, "operation_inbox"), ledger,
                             f"{root}/ledger", f"{root}/quarantine")


def nightly_close(inbox: DataFrame, ledger: Ledger, ledger_path: str, quarantine_path: str,
                  summary: DailySummary, today=DEFAULT_TODAY) -> DataFrame:
    """Ingest ``inbox`` and bring ``summary`` up to date, past days with new operations included.

    Returns the summary rows of the days written: those not summarised before, and those before
    ``today`` that an accepted row falls on.
    """
    spark, known, mark = inbox.sparkSession, set(summary.stored_days()), summary.summarised_through()
    accepted = ingest_operations(inbox, ledger, ledger_path, quarantine_path)
    enlarged = ledger.with_operations(read_ledger_by_day(spark, ledger_path))
    touched = {row[0] for row in accepted.select(F.to_date("dt")).distinct().collect() if row[0] < as_date(today)}
    consolidate_daily(enlarged, summary, today)
    restate_days(enlarged, summary, {day for day in touched if mark and day <= mark})
    days = touched | (set(summary.stored_days()) - known)
    return summary.read().where(F.col("report_date").isin(sorted(days)))


def nightly_close_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Close the day before ``today`` over a ledger and a summary as the night before left them."""
    ledger, summary = load_tables(spark, tables_dir), new_summary(spark)
    root = new_run_dir(spark, "nightly")
    write_ledger_by_day(ledger.operations, f"{root}/ledger")
    consolidate_daily(ledger, summary, as_date(today) - dt.timedelta(days=1))
    return nightly_close(read_table(spark, tables_dir, "operation_inbox"), ledger, f"{root}/ledger",
                         f"{root}/quarantine", summary, today)


def inbox_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the inbox into a day-stored copy of the ledger and read back the quarantine:
    every rejected row as received with the names of its failed fields."""
    ledger = load_tables(spark, tables_dir)
    root = new_run_dir(spark, "ingest")
    write_ledger_by_day(ledger.operations, f"{root}/ledger")
    ingest_operations(read_table(spark, tables_dir, "operation_inbox"), ledger,
                      f"{root}/ledger", f"{root}/quarantine").count()
    return spark.read.parquet(f"{root}/quarantine").drop("ingest")


def fill_inbox_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_inbox_defaults(read_table(spark, tables_dir, "operation_inbox"))


def assign_operation_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    after = max_operation_id(read_table(spark, tables_dir, "operations"))
    return assign_operation_ids(read_table(spark, tables_dir, "operation_inbox"), after)

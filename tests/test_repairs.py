"""Cases beyond a single clean run: gaps, huge sums, changed ledgers, odd documents and fresh sessions."""

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.text import is_one_json_document
from ledgerlake.operators.inbox import fill_inbox_defaults
from ledgerlake.operators.measures import daily_totals
from ledgerlake.operators.quality import audit_summary_keys
from ledgerlake.plans.corrections import corrected_summary, post_late_corrections
from ledgerlake.plans.ingest import ingest_operations_job, nightly_close, nightly_close_job
from ledgerlake.plans.reports import turnover_report
from ledgerlake.plans.summary import (consolidate_daily, new_summary, repair_summary, restate_days, summary_drift,
                                      turnover_report_hybrid)
from ledgerlake.session import new_run_database, new_run_dir
from ledgerlake.sources.corrections import CorrectionStore
from ledgerlake.sources.ledger_store import read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.schemas import OPERATION_INBOX, OPERATIONS
from ledgerlake.sources.summary_store import COLUMNS
from ledgerlake.sources.tables import load_tables

from .conftest import data_root, normalise
from .golden import golden_ledger

D = Decimal


def test_hybrid_report_reads_missing_days_from_the_ledger(spark):
    ledger, summary = load_tables(spark, str(data_root() / "sf0.001")), new_summary(spark)
    consolidate_daily(ledger, summary, "2026-11-10")
    summary.delete_days([dt.date(2026, 10, 10), dt.date(2026, 10, 13)])
    period = ("2026-10-05 14:00:00", "2026-10-20 14:00:00")
    got = turnover_report_hybrid(ledger, summary, *period, today="2026-11-10")
    assert normalise(got.collect()) == normalise(turnover_report(ledger, *period).collect())


def test_sums_of_any_size_are_exact(spark):
    """1,200 made-up operations of 99,999,999,999,999 by one account."""
    amount = D("99999999999999")
    rows = [(i, dt.datetime(2019, 6, 2), 2, 1, 1, amount) for i in range(1200)]
    report = turnover_report(golden_ledger(spark, rows), "2019-06-01", "2019-06-05").collect()
    assert {r.turnover for r in report} == {1200 * amount}


def test_overflow_is_an_error_without_ansi_mode(spark):
    from ledgerlake.functions.money import exact_sum
    huge = F.lit(D(10) ** 23).cast("decimal(38,14)")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="exceeds 38 digits"):
            spark.range(20).agg(exact_sum(huge)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_restated_days_lose_vanished_keys_and_leave_others(spark):
    ledger, summary = golden_ledger(spark), new_summary(spark)
    consolidate_daily(ledger, summary, "2019-06-06")
    before = {tuple(r) for r in summary.read().collect()}
    cut = ledger.with_operations(ledger.operations.where("id_operation NOT IN (5, 6, 10)"))
    assert {r.status for r in summary_drift(cut, summary.read()).collect()} == {"not_in_ledger"}
    restate_days(cut, summary, ["2019-06-03"])
    after = {tuple(r) for r in summary.read().collect()}
    assert after == {r for r in before if r[0] != dt.date(2019, 6, 3)} and after != before


def test_repair_restates_only_stale_days(spark):
    ledger, summary = golden_ledger(spark), new_summary(spark)
    some = ledger.with_operations(ledger.operations.where("id_operation NOT IN (4, 7)"))
    consolidate_daily(some, summary, "2019-06-06")
    assert {tuple(r) for r in repair_summary(ledger, summary, "2019-06-06").collect()} == {
        (dt.date(2019, 6, 2), 1, 2), (dt.date(2019, 6, 4), 0, 1)}
    fresh = daily_totals(ledger, ledger.operations).select(*COLUMNS)
    assert normalise(summary.read().collect()) == normalise(fresh.collect())
    assert repair_summary(ledger, summary, "2019-06-06").count() == 0


def test_nightly_close_leaves_the_summary_of_the_enlarged_ledger(spark):
    tables = str(data_root() / "sf0.001")
    ledger = load_tables(spark, tables)
    written = nightly_close_job(spark, tables).collect()
    accepted = ingest_operations_job(spark, tables).select(*OPERATIONS.fieldNames())
    days = {r[0] for r in accepted.select(F.to_date("dt")).distinct().collect()} | {dt.date(2026, 11, 9)}
    both = ledger.operations.select(*OPERATIONS.fieldNames()).unionAll(accepted)
    fresh = daily_totals(ledger.with_operations(both), both).select(*COLUMNS).collect()
    assert normalise(written) == normalise(r for r in fresh if r[0] in days and r[0] < dt.date(2026, 11, 10))


def test_nightly_close_summarises_late_rows_on_days_without_any(spark):
    """A made-up inbox with rows on a day long before the ledger and on one between its days."""
    ledger, summary, root = golden_ledger(spark), new_summary(spark), new_run_dir(spark, "test-late")
    write_ledger_by_day(ledger.operations.where("to_date(dt) <> DATE'2019-06-03'"), f"{root}/ledger")
    consolidate_daily(ledger.with_operations(read_ledger_by_day(spark, f"{root}/ledger")), summary, "2019-06-05")
    inbox = [(dt.datetime(2019, 6, 5, 9), at, "1", "1", "1", "10") for at in ("2019-05-20 10:00:00", "2019-06-03 10:00:00")]
    written = nightly_close(spark.createDataFrame(inbox, OPERATION_INBOX), ledger, f"{root}/ledger", f"{root}/bad",
                            summary, "2019-06-06").collect()
    assert {r.report_date for r in written} == {dt.date(2019, 5, 20), dt.date(2019, 6, 3), dt.date(2019, 6, 5)}
    stored = ledger.with_operations(read_ledger_by_day(spark, f"{root}/ledger"))
    assert normalise(summary.read().collect()) == normalise(daily_totals(stored, stored.operations).select(*COLUMNS).collect())


def test_corrections_add_up_to_restated_days(spark):
    """A made-up inbox, posted twice, with late rows on days with and without stored rows."""
    ledger, summary, root = golden_ledger(spark), new_summary(spark), new_run_dir(spark, "test-corrections")
    write_ledger_by_day(ledger.operations, f"{root}/ledger")
    corrections = CorrectionStore.create(spark, f"{new_run_database(spark, 'test_corrections')}.corrections")
    late = ["2019-05-20 10:00:00", "2019-06-03 10:00:00", "2019-06-05 10:00:00", "2019-06-08 10:00:00", "2019-06-09 01:00:00"]
    inbox = spark.createDataFrame([(dt.datetime(2019, 6, 9, 2), at, user, "2", "-1", "10.5") for at in late for user in "13"],
                                  OPERATION_INBOX)
    consolidate_daily(ledger, summary, "2019-06-09")
    published = normalise(summary.read().collect())
    for posting in ("night-1", "night-1", "night-2"):
        rows = inbox if posting == "night-1" else inbox.limit(3)
        posted = post_late_corrections(rows, ledger, f"{root}/ledger", f"{root}/work", summary, corrections, posting, "2019-06-09")
        assert posted.count() == (8 if posting == "night-1" else 3)
    assert normalise(summary.read().collect()) == published
    stored = ledger.with_operations(read_ledger_by_day(spark, f"{root}/ledger"))
    assert stored.operations.count() == ledger.operations.count() + 13
    got = corrected_summary(summary, corrections).collect()
    restate_days(stored, summary, {r.report_date for r in got})
    assert normalise(got) == normalise(summary.read().collect())
    assert consolidate_daily(stored, summary, "2019-06-09").count() == 0


def test_summary_keys_without_dimension_rows(spark):
    ledger, summary = golden_ledger(spark), new_summary(spark)
    consolidate_daily(ledger, summary, "2019-06-06")
    got = audit_summary_keys(summary.read(), ledger.countries.where("id_country <> 2"), ledger.type_opers)
    rows = summary.read().where("id_country = 2").count()
    assert [tuple(r) for r in got.collect()] == [("summary.id_country", 2, rows)] and rows > 0


def test_ledger_files_are_sorted_by_user_and_time(spark):
    path = f"{new_run_dir(spark, 'test-order')}/ledger"
    write_ledger_by_day(load_tables(spark, str(data_root() / "sf0.001")).operations, path)
    rows = read_ledger_by_day(spark, path).where("dt IS NOT NULL").select(
        F.input_file_name().alias("file"),
        F.monotonically_increasing_id().alias("at"), F.coalesce("id_user", F.lit(-1)).alias("id_user"), "dt").collect()
    files = {}
    for r in sorted(rows, key=lambda r: r.at):
        files.setdefault(r.file, []).append((r.id_user, r.dt))
    assert len(files) > 1 and all(keys == sorted(keys) for keys in files.values())


def test_missing_times_ignore_summer_time(spark):
    """02:30 does not exist in New York on this day, but the naive time must stay."""
    inbox = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30), None, "1", "1", "1", "1")], OPERATION_INBOX)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert fill_inbox_defaults(inbox).first().dt == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_json_limits_of_the_parser_are_not_errors():
    """Documents made up to exceed the parser's digits and depth, then deliberately corrupted."""
    deep = "[" * 50_000 + '{"a": [1, "x]"], "b": -1.5e3}' + "]" * 50_000
    good = ["9" * 5000, deep, deep.replace("-1.5e3", "true"), " " + deep + "\n"]
    bad = [deep[:-1], deep + "]", deep.replace('"b"', '"a"'), deep.replace("1,", "1"), deep.replace("-1.5", "01"),
           deep.replace(": [", " ["), deep + " 1", deep.replace("-1.5e3", "NaN"), deep.replace("1, ", "1, , ")]
    assert all(map(is_one_json_document, good)) and not any(map(is_one_json_document, bad))


FIRST_JOBS = """
import sys
from pyspark.sql import SparkSession
from ledgerlake.plans import exports, ingest, quality
job = {"ids": ingest.assign_operation_ids_job, "keys": quality.audit_duplicate_keys_job,
       "copies": quality.deduplicate_operations_job, "export": exports.export_popular_operations_with_captions_job}[sys.argv[1]]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", job(spark, sys.argv[2]).count())
"""


@pytest.mark.parametrize("job", ["ids", "keys", "copies", "export"])
def test_jobs_run_first_in_a_session_without_a_checkpoint_folder(job):
    root = Path(__file__).parents[1]
    run = subprocess.run([sys.executable, "-c", FIRST_JOBS, job, str(data_root() / "sf0.001")], cwd=root,
                         env=os.environ | {"PYTHONPATH": str(root)}, capture_output=True, text=True, timeout=300)
    assert "rows" in run.stdout, run.stderr[-1000:]

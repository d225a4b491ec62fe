"""Streaming jobs equal their batch counterparts and survive restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.periods import ts_lit
from ledgerlake.operators.measures import daily_totals
from ledgerlake.plans.ingest import ingest_operations, ingest_operations_job
from ledgerlake.plans.reports import turnover_report
from ledgerlake.plans.retention import rotate_log
from ledgerlake.plans.summary import new_summary, restate_days, turnover_report_hybrid
from ledgerlake.session import new_run_database, new_run_dir
from ledgerlake.sources.ingest_log import IngestLog
from ledgerlake.sources.ledger_store import append_to_ledger, read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.log_store import log_inventory, store_log_by_day
from ledgerlake.sources.schemas import LOG_CHECK_USER
from ledgerlake.sources.summary_store import COLUMNS
from ledgerlake.sources.tables import load_tables, read_table
from ledgerlake.streaming.consolidate import ConsolidateBatches
from ledgerlake.streaming.ingest import IngestBatches, ingest_operations_stream_job
from ledgerlake.streaming.levels import FANOUT, merges_after, slots_in_use
from ledgerlake.streaming.log import StoreLogBatches, store_log_stream
from ledgerlake.streaming.sources import parquet_stream

from .conftest import data_root, normalise


def test_streamed_summary_takes_late_rows_and_serves_the_reports(spark):
    """Micro-batches by id parity make half of all rows late; one micro-batch comes twice."""
    ledger = load_tables(spark, str(data_root() / "sf0.001"))
    summary = new_summary(spark)
    handler = ConsolidateBatches(ledger, summary, new_run_dir(spark, "test-stream"), dt.timedelta(hours=1))
    odd = F.col("id_operation") % 2 == 1
    for batch_id, part in ((0, odd), (1, ~odd), (1, ~odd)):
        handler(ledger.operations.where(part), batch_id)
    last = (ledger.operations.agg(F.max("dt")).first()[0] - dt.timedelta(hours=1)).date()
    batch = daily_totals(ledger, ledger.operations.where(F.to_date("dt") < F.lit(last))).select(*COLUMNS)
    assert normalise(summary.read().collect()) == normalise(batch.collect())
    period = ("2026-10-05 14:00:00", "2026-10-20 14:00:00")
    want = normalise(turnover_report(ledger, *period).collect())
    assert normalise(turnover_report_hybrid(ledger, summary, *period, today=last).collect()) == want
    restate_days(ledger, summary, [dt.date(2026, 10, 10)])
    assert normalise(summary.read().collect()) == normalise(batch.collect())


def test_sums_stay_in_a_bounded_number_of_folders():
    """10,000 micro-batches, each tried twice, the first time without its end."""
    folders = {}
    for batch in range(10_000):
        merges = merges_after(batch)
        for attempt in (merges[:-1], merges):
            in_use = slots_in_use(batch)
            assert sorted(b for slot in in_use for b in folders[slot]) == list(range(batch)) or batch % 997
            assert not {(0, batch % FANOUT), *(target for _, target in merges)} & set(in_use)
            folders[0, batch % FANOUT] = [batch]
            for sources, target in attempt:
                folders[target] = [b for source in sources for b in folders[source]]
    assert sorted(b for slot in slots_in_use(10_000) for b in folders[slot]) == list(range(10_000))
    assert len(folders) <= 5 * FANOUT


def test_merged_sums_survive_restarts(spark, monkeypatch):
    """A new handler takes every micro-batch; each fails once after its first merge or before its summary."""
    ledger, summary, root = load_tables(spark, str(data_root() / "sf0.001")), new_summary(spark), new_run_dir(spark, "test-levels")
    handler = lambda: ConsolidateBatches(ledger, summary, root, dt.timedelta(hours=1), fanout=2)

    def failing(*args):
        raise RuntimeError("stopped")

    for batch_id in range(9):
        rows = ledger.operations.where(F.col("id_operation") % 9 == batch_id)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(*((ConsolidateBatches, "_latest", failing) if batch_id % 2 else (summary, "write_days", failing)))
            handler()(rows, batch_id)
        handler()(rows, batch_id)
    last = (ledger.operations.agg(F.max("dt")).first()[0] - dt.timedelta(hours=1)).date()
    batch = daily_totals(ledger, ledger.operations.where(F.to_date("dt") < F.lit(last))).select(*COLUMNS)
    assert normalise(summary.read().collect()) == normalise(batch.collect())


def test_streamed_log_takes_only_new_files_and_can_be_rotated(spark):
    """A landing folder gets a second file after the first run; the restart adds only it.
    The landing folder is filled from the stored log, split by time for the test."""
    log = read_table(spark, str(data_root() / "sf0.001"), "log_check_user")
    root, table = new_run_dir(spark, "test-log-stream"), f"{new_run_database(spark, 'test_stream')}.log"
    run = lambda: store_log_stream(parquet_stream(spark, f"{root}/landing", LOG_CHECK_USER), table,
                                   f"{root}/work").awaitTermination()
    for part in (F.col("dt") < ts_lit("2026-10-15"), F.col("dt") >= ts_lit("2026-10-15")):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run()
    run()
    got = {r.day: r.rows for r in log_inventory(spark, table).collect()}
    assert got == {r[0]: r[1] for r in log.groupBy(F.to_date("dt")).count().collect()}
    rotate_log(spark, table, dt.date(2026, 11, 10))
    assert min(r.day for r in log_inventory(spark, table).collect()) == dt.date(2026, 10, 26)


def test_interrupted_log_append_is_completed(spark, monkeypatch):
    """The first attempt at a micro-batch stored only some of its rows."""
    log = read_table(spark, str(data_root() / "sf0.001"), "log_check_user")
    root, table = new_run_dir(spark, "test-log-again"), f"{new_run_database(spark, 'test_again')}.log"
    handler = StoreLogBatches(table, root)
    with monkeypatch.context() as patch:
        patch.setattr("ledgerlake.streaming.log.store_log_by_day",
                      lambda rows, *args, **options: store_log_by_day(rows.where("id_action % 2 = 0"), *args, **options))
        handler(log, 0)
    assert 0 < spark.table(table).count() < log.count()
    handler(log, 0)
    handler(log, 0)
    assert spark.table(table).count() == log.count()


def test_stream_ingest_equals_batch_ingest(spark):
    tables = str(data_root() / "sf0.001")
    batch = ingest_operations_job(spark, tables)
    streamed = ingest_operations_stream_job(spark, tables)
    after = read_table(spark, tables, "operations").agg(F.max("id_operation")).first()[0]
    ids = [r.id_operation for r in streamed.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > after
    cols = ["dt", "id_user", "id_type_oper", "move", "amount_oper"]
    assert normalise(streamed.select(*cols).collect()) == normalise(batch.select(*cols).collect())


def made_ledger(spark, label):
    """The stored tables with the ledger laid out by day in a fresh folder."""
    tables = str(data_root() / "sf0.001")
    ledger, root = load_tables(spark, tables), new_run_dir(spark, label)
    write_ledger_by_day(ledger.operations, f"{root}/ledger")
    return ledger, read_table(spark, tables, "operation_inbox"), root


def new_ids(spark, ledger, root):
    after = ledger.operations.agg(F.max("id_operation")).first()[0]
    stored = read_ledger_by_day(spark, f"{root}/ledger").where(F.col("id_operation") > after)
    return [r[0] for r in stored.select("id_operation").collect()]


def test_batch_and_stream_ingests_take_turns(spark):
    """Every ingest of the same inbox adds all accepted rows under new ids; a replay adds none."""
    ledger, inbox, root = made_ledger(spark, "test-turns")
    batch = lambda: ingest_operations(inbox, ledger, f"{root}/ledger", f"{root}/quarantine").count()
    count = batch()
    stream = IngestBatches(ledger, f"{root}/ledger", f"{root}/work", "inbox")
    stream(inbox, 0)
    assert batch() == count > 0
    stream(inbox, 0)
    ids = new_ids(spark, ledger, root)
    assert len(ids) == len(set(ids)) == 3 * count


def test_interrupted_ingest_is_completed(spark, monkeypatch):
    """An append that stores half its rows and fails is made whole by the next attempt."""
    ledger, inbox, root = made_ledger(spark, "test-half")

    def half(rows, path):
        append_to_ledger(rows.where(F.col("id_operation") % 2 == 0), path)
        raise RuntimeError("interrupted")

    stream = IngestBatches(ledger, f"{root}/ledger", f"{root}/work", "inbox")
    with monkeypatch.context() as patch:
        patch.setattr("ledgerlake.sources.ingest_log.append_to_ledger", half)
        try:
            stream(inbox, 0)
        except RuntimeError:
            pass
    assert len(new_ids(spark, ledger, root)) > 0
    stream(inbox, 0)
    after, last, finished = IngestLog(spark, f"{root}/ledger").find("inbox-0")
    assert finished and sorted(new_ids(spark, ledger, root)) == list(range(after + 1, last + 1))

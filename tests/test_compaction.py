"""Merging small files in the day-stored log, on made-up checks."""

import datetime as dt
from collections import Counter

import pytest

from ledgerlake.session import new_run_database
from ledgerlake.sources import compaction
from ledgerlake.sources.compaction import compact_days, stored_files
from ledgerlake.sources.log_store import add_days, drop_days, log_inventory, store_log_by_day
from ledgerlake.sources.schemas import LOG_CHECK_USER

D = dt.date


@pytest.fixture
def appended(spark):
    """A log in five appends; the third day has one file only."""
    table = f"{new_run_database(spark, 'test_compaction')}.log"
    for part in range(5):
        days = [D(2024, 1, 1), D(2024, 1, 2)] + [D(2024, 1, 3)] * (part == 0)
        rows = [(dt.datetime.combine(day, dt.time(n % 24)), n % 7, part, "x" * 50, None, 0) for day in days for n in range(40)]
        store_log_by_day(spark.createDataFrame(rows, LOG_CHECK_USER).coalesce(1), table, mode="append")
    add_days(spark, table, [D(2024, 1, 4)])
    return table


def contents(spark, table):
    return Counter(map(tuple, spark.table(table).collect()))


def file_names(spark, table):
    return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


def test_merges_only_days_with_several_files(spark, appended):
    rows, single = contents(spark, appended), {f for f in file_names(spark, appended) if "2024-01-03" in f}
    before = {day: s.files for day, s in stored_files(spark, appended).items()}
    assert before[D(2024, 1, 1)] >= 5
    got = {r.day: tuple(r)[1:] for r in compact_days(spark, appended).collect()}
    assert got == {day: (200 if files > 1 else 40, files, 1) for day, files in before.items()}
    assert contents(spark, appended) == rows and single <= file_names(spark, appended)
    files = file_names(spark, appended)
    assert all(r.files_before == r.files_after == 1 for r in compact_days(spark, appended).collect())
    assert file_names(spark, appended) == files
    drop_days(spark, appended, [D(2024, 1, 1)])
    assert {r.day: r.rows for r in log_inventory(spark, appended).collect()} == {
        D(2024, 1, 2): 200, D(2024, 1, 3): 40, D(2024, 1, 4): 0}


def test_large_days_keep_several_files(spark, appended):
    rows, size = contents(spark, appended), stored_files(spark, appended)[D(2024, 1, 1)].size
    got = {r.day: r.files_after for r in compact_days(spark, appended, target_bytes=size // 3).collect()}
    assert 1 <= got[D(2024, 1, 1)] <= 4 and contents(spark, appended) == rows
    files = file_names(spark, appended)
    compact_days(spark, appended, target_bytes=size // 3)
    assert file_names(spark, appended) == files


@pytest.mark.parametrize("stop", range(7))
def test_a_stopped_run_loses_and_repeats_nothing(spark, appended, monkeypatch, stop):
    """The run stops before or after one of its writes or between two changes of the catalogue."""
    rows, steps = contents(spark, appended), iter(range(100))

    def stopping(step):
        def run(*args, **kwargs):
            if next(steps) == stop:
                raise RuntimeError("stopped")
            result = step(*args, **kwargs)
            if next(steps) == stop:
                raise RuntimeError("stopped")
            return result
        return run

    def one_day_at_a_time(spark, table, days, folder, day):
        for value in sorted(days):
            point(spark, table, [value], folder, day)

    point = stopping(compaction.point_days)
    with monkeypatch.context() as patched:
        patched.setattr(compaction, "write_merged", stopping(compaction.write_merged))
        patched.setattr(compaction, "point_days", one_day_at_a_time)
        with pytest.raises(RuntimeError, match="stopped"):
            compact_days(spark, appended)
    assert contents(spark, appended) == rows
    assert {r.files_after for r in compact_days(spark, appended).collect()} == {1}
    assert contents(spark, appended) == rows
    assert not any(s.away for s in stored_files(spark, appended).values())

"""Log retention: calendar labels, rotation idempotence, missed runs and storage modes."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators.retention import bucket_log_rows, retention_calendar
from ledgerlake.plans.retention import rotate_log
from ledgerlake.session import new_run_database
from ledgerlake.sources.log_store import (TableExistsError, log_inventory, store_log_by_day,
                                          stored_days)
from ledgerlake.sources.schemas import LOG_CHECK_USER

D = dt.date


def log_rows(spark, days):
    """A made-up log with one check per day at noon for each listed day."""
    rows = [(dt.datetime.combine(d, dt.time(12)), 1, 1, '{"k": 1}', None, 0) for d in days]
    return spark.createDataFrame(rows, LOG_CHECK_USER)


def january(first=1, last=30):
    return [D(2024, 1, d) for d in range(first, last + 1)]


def test_calendar_bounds_and_labels(spark):
    cal = retention_calendar(spark, D(2024, 1, 25)).orderBy("day").collect()
    assert len(cal) == 19
    assert cal[0].day == D(2024, 1, 10) and cal[-1].day == D(2024, 1, 28)
    assert cal[0].bound == D(2024, 1, 11) and cal[-1].bound == D(2024, 1, 29)
    assert cal[0].label == "P1704931200"


def test_bucket_labels(spark):
    log = log_rows(spark, [D(2024, 1, 1), D(2024, 1, 11), D(2024, 1, 28), D(2024, 1, 29)])
    got = [r.bucket for r in bucket_log_rows(log, D(2024, 1, 25)).orderBy("dt").collect()]
    assert got == ["P1704931200", "P1705017600", "P1706486400", "MVALUE"]
    default = bucket_log_rows(log, D(2026, 11, 10)).first().bucket
    assert default == "P1793059200"


@pytest.fixture
def stored_log(spark):
    table = f"{new_run_database(spark, 'test_logs')}.log_check_user"
    store_log_by_day(log_rows(spark, january()), table)
    return table


def test_rotation_drops_old_days_and_keeps_overflow(spark, stored_log):
    changes = rotate_log(spark, stored_log, D(2024, 1, 25)).collect()
    assert sorted(c.day for c in changes if c.action == "drop") == january(1, 9)
    assert [c for c in changes if c.action == "add"] == []
    days = stored_days(spark, stored_log)
    assert days[0] == D(2024, 1, 10) and D(2024, 1, 29) in days and D(2024, 1, 30) in days
    assert rotate_log(spark, stored_log, D(2024, 1, 25)).count() == 0


def test_rotation_after_missed_runs(spark, stored_log):
    rotate_log(spark, stored_log, D(2024, 1, 25))
    changes = rotate_log(spark, stored_log, D(2024, 1, 27)).collect()
    assert sorted(c.day for c in changes if c.action == "drop") == [D(2024, 1, 10), D(2024, 1, 11)]
    gap = rotate_log(spark, stored_log, D(2024, 2, 14)).collect()
    added = sorted(c.day for c in gap if c.action == "add")
    assert added == [D(2024, 1, 31) + dt.timedelta(days=i) for i in range(18)]
    inventory = {r.day: r.rows for r in log_inventory(spark, stored_log).collect()}
    assert [d for d, n in inventory.items() if n > 0] == [D(2024, 1, 30)]
    assert min(inventory) == D(2024, 1, 30) and max(inventory) == D(2024, 2, 17)


def test_create_refuses_existing_table_unless_overwrite(spark, stored_log):
    with pytest.raises(TableExistsError):
        store_log_by_day(log_rows(spark, [D(2024, 2, 1)]), stored_log)
    store_log_by_day(log_rows(spark, [D(2024, 2, 1)]), stored_log, overwrite=True)
    assert stored_days(spark, stored_log) == [D(2024, 2, 1)]


def test_append_keeps_stored_days_files(spark, stored_log):
    before = set(spark.table(stored_log).where(F.col("day") == D(2024, 1, 5))
                 .select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    store_log_by_day(log_rows(spark, [D(2024, 1, 5), D(2024, 3, 1)]), stored_log, mode="append")
    after = set(spark.table(stored_log).where(F.col("day") == D(2024, 1, 5))
                .select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert before < after
    counts = {r.day: r.rows for r in log_inventory(spark, stored_log).collect()}
    assert counts[D(2024, 1, 5)] == 2 and counts[D(2024, 3, 1)] == 1


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=st.lists(st.integers(min_value=0, max_value=25), min_size=1, max_size=4))
def test_any_run_sequence_equals_one_run_on_the_last_date(spark, steps):
    """Daily runs with arbitrary gaps end where a single run on the last date ends."""
    todays, day = [], D(2024, 1, 5)
    for gap in steps:
        day = day + dt.timedelta(days=gap)
        todays.append(day)
    log = log_rows(spark, january(1, 30) + [D(2024, 3, 1)])
    replayed = f"{new_run_database(spark, 'test_logs')}.log_check_user"
    once = f"{new_run_database(spark, 'test_logs')}.log_check_user"
    store_log_by_day(log, replayed)
    store_log_by_day(log, once)
    for today in todays:
        rotate_log(spark, replayed, today)
    rotate_log(spark, once, todays[-1])
    inventory = lambda t: sorted(tuple(r) for r in log_inventory(spark, t).collect())
    assert inventory(replayed) == inventory(once)
    kept = D(2024, 3, 1) >= todays[-1] - dt.timedelta(days=15)
    assert (D(2024, 3, 1) in stored_days(spark, replayed)) == kept

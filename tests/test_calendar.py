"""Closed months and years over a ledger of five years, made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import calendar
from ledgerlake.plans.calendar import calendar_pieces, next_start, restate_days_and_periods, turnover_report_by_calendar
from ledgerlake.plans.reports import turnover_report
from ledgerlake.plans.summary import new_summary
from ledgerlake.session import new_run_database
from ledgerlake.sources.period_store import PeriodTotals

from .conftest import normalise
from .golden import golden_ledger

D = dt.date


@pytest.mark.parametrize("lo, hi", [(D(2020, 1, 2), D(2024, 12, 31)), (D(2020, 1, 1), D(2025, 1, 1)), (D(2020, 2, 29), D(2020, 3, 1)),
                                    (D(2021, 12, 31), D(2022, 2, 2)), (D(2022, 1, 1), D(2022, 1, 1))])
def test_pieces_cover_every_day_once(lo, hi):
    pieces = calendar_pieces(lo, hi)
    assert len(pieces) < 100
    ends = [next_start(*piece) for piece in pieces]
    assert [start for _, start in pieces] == ([lo] + ends)[:len(pieces)] and (ends or [lo])[-1] == hi


def test_long_reports_equal_raw_ones(spark, monkeypatch):
    days = [D(2019, 12, 20) + dt.timedelta(days=i) for i in range(1860)]
    rows = [(i, dt.datetime.combine(day, dt.time(i % 24)), 1 + i % 4, 1 + i % 3, (-1, 1)[i % 2], Decimal(i) / 7)
            for i, day in enumerate(days) if day != D(2022, 5, 5)]
    ledger, summary = golden_ledger(spark, rows), new_summary(spark)
    totals = PeriodTotals.create(spark, f"{new_run_database(spark, 'test_calendar')}.totals")
    read, pieces = [], calendar.calendar_pieces
    monkeypatch.setattr(calendar, "calendar_pieces", lambda *args: read.extend(pieces(*args)) or read)
    period = ("2019-12-21 13:00:00", "2024-12-30 09:00:00")
    got = turnover_report_by_calendar(ledger, summary, totals, *period, today="2025-01-10")
    assert normalise(got.collect()) == normalise(turnover_report(ledger, *period).collect())
    assert ("year", D(2021, 1, 1)) in read and ("month", D(2022, 4, 1)) in read and ("year", D(2022, 1, 1)) not in read
    changed = ledger.with_operations(ledger.operations.where("to_date(dt) <> DATE'2021-03-04'").unionAll(
        ledger.operations.where("id_operation = 900").selectExpr("id_operation", "TIMESTAMP_NTZ'2023-02-02 02:02:02'", "id_user",
                                                                 "id_type_oper", "move", "amount_oper")))
    read.clear()
    restate_days_and_periods(changed, summary, totals, [D(2021, 3, 4), D(2023, 2, 2)], "2025-01-10")
    got = turnover_report_by_calendar(changed, summary, totals, *period, today="2025-01-10")
    assert normalise(got.collect()) == normalise(turnover_report(changed, *period).collect())

"""The turnover forecast against a brute-force pandas version of the same model, and on a
made-up series with a clean weekly pattern."""

import datetime as dt
from decimal import Decimal

import pandas as pd

from ledgerlake.plans.forecast import forecast_turnover
from ledgerlake.plans.reports import country_daily_turnover
from ledgerlake.sources import schemas
from ledgerlake.sources.tables import Ledger, load_tables

from .conftest import data_root

TODAY = dt.date(2026, 11, 10)


def brute_force(daily: pd.DataFrame, today: dt.date, weeks=4, horizon=7) -> dict:
    first = today - dt.timedelta(days=7 * weeks)
    days = [first + dt.timedelta(days=i) for i in range(7 * weeks)]
    window = daily[(daily.report_date >= first) & (daily.report_date < today)]
    out = {}
    for c, g in window.groupby("id_country"):
        series = {d: 0.0 for d in days}
        series.update({r.report_date: float(r.turnover) for r in g.itertuples() if r.turnover is not None})
        for h in range(horizon):
            d = today + dt.timedelta(days=h)
            same = sorted(v for k, v in series.items() if k.weekday() == d.weekday())
            out[(c, d)] = (same[1] + same[2]) / 2
    return out


def test_forecast_matches_brute_force(spark):
    ledger = load_tables(spark, str(data_root() / "sf0.01"))
    daily = country_daily_turnover(ledger).toPandas()
    want = brute_force(daily, TODAY)
    got = {(r.id_country, r.forecast_date): r.turnover_forecast
           for r in forecast_turnover(ledger, TODAY).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k])) for k in want)


def test_forecast_recovers_weekly_pattern(spark):
    """Made-up ledger: one country whose daily turnover is 100 x (weekday + 1)."""
    start = TODAY - dt.timedelta(days=40)
    ops = [(i, dt.datetime.combine(start + dt.timedelta(days=i), dt.time(12)), 1, 1, 1,
            Decimal(100 * ((start + dt.timedelta(days=i)).weekday() + 1))) for i in range(40)]
    ledger = Ledger(spark.createDataFrame(ops, schemas.OPERATIONS),
                    spark.createDataFrame([(1, 1, 1)], schemas.USERS),
                    spark.createDataFrame([(1, "base", Decimal("1"))], schemas.CURRENCIES),
                    spark.createDataFrame([(1, "Alpha")], schemas.COUNTRIES),
                    spark.createDataFrame([(1, "deposit", None)], schemas.TYPE_OPERS))
    got = {r.forecast_date: r.turnover_forecast for r in forecast_turnover(ledger, TODAY).collect()}
    assert got == {TODAY + dt.timedelta(days=h): 100.0 * ((TODAY + dt.timedelta(days=h)).weekday() + 1)
                   for h in range(7)}

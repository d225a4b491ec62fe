"""Approximate reports stay within their stated error of exact brute-force answers."""

import bisect
import datetime as dt

from ledgerlake.plans.reports import (active_user_sketches_by_day, active_users_approx,
                                      active_users_from_sketches, amount_quantiles_approx)
from ledgerlake.sources.tables import load_tables

from .conftest import data_root, duck

START, END = dt.datetime(2026, 10, 5, 14), dt.datetime(2026, 10, 20, 14)
JOINED = """
    FROM operations o JOIN users u ON o.id_user = u.id_user
    JOIN currencies cu ON u.id_currency = cu.id_currency
    {country} JOIN type_opers t ON o.id_type_oper = t.id_type_oper
    WHERE o.dt BETWEEN TIMESTAMP '2026-10-05 14:00:00' AND TIMESTAMP '2026-10-20 14:00:00'
"""


def test_active_users_within_five_percent(spark):
    tables = data_root() / "sf0.01"
    got = {(r.id_country, r.id_type_oper): r.users_estimate
           for r in active_users_approx(load_tables(spark, str(tables)), START, END).collect()}
    sql = ("SELECT u.id_country, o.id_type_oper, count(DISTINCT o.id_user)"
           + JOINED.format(country="JOIN countries c ON u.id_country = c.id_country") + " GROUP BY 1, 2")
    exact = {(a, b): n for a, b, n in duck(tables).execute(sql).fetchall()}
    assert set(got) == set(exact)
    assert all(got[k] >= 1 and abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_quantiles_within_rank_error(spark):
    tables = data_root() / "sf0.01"
    got = {r.id_type_oper: r for r in
           amount_quantiles_approx(load_tables(spark, str(tables)), START, END).collect()}
    sql = ("SELECT o.id_type_oper, CAST(o.amount_oper * coalesce(cu.base_rate, 0) AS DOUBLE)"
           + JOINED.format(country="") + " AND o.amount_oper IS NOT NULL")
    values = {}
    for k, v in duck(tables).execute(sql).fetchall():
        values.setdefault(k, []).append(v)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].operations == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            assert any(abs(v - x) <= 1e-6 * max(1.0, abs(x)) for x in vs[max(0, bisect.bisect_left(vs, v) - 1):bisect.bisect_right(vs, v) + 1])
            at_most = bisect.bisect_right(vs, v * (1 + 1e-12) if v >= 0 else v * (1 - 1e-12))
            below = bisect.bisect_left(vs, v * (1 - 1e-12) if v >= 0 else v * (1 + 1e-12))
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_daily_sketches_union_into_periods(spark):
    tables = data_root() / "sf0.01"
    sketches = active_user_sketches_by_day(load_tables(spark, str(tables))).cache()
    base = """FROM operations o JOIN users u ON o.id_user = u.id_user
        JOIN currencies cu ON u.id_currency = cu.id_currency
        JOIN countries c ON u.id_country = c.id_country
        JOIN type_opers t ON o.id_type_oper = t.id_type_oper WHERE o.dt IS NOT NULL"""
    con = duck(tables)
    daily = {(r.report_date, r.id_country, r.id_type_oper): r.users_estimate
             for r in sketches.select("report_date", "id_country", "id_type_oper",
                                      "users_estimate").collect()}
    exact_daily = {(d, a, b): n for d, a, b, n in con.execute(
        "SELECT CAST(o.dt AS DATE), u.id_country, o.id_type_oper, count(DISTINCT o.id_user) "
        + base + " GROUP BY 1, 2, 3").fetchall()}
    assert set(daily) == set(exact_daily)
    assert all(abs(daily[k] - n) <= 0.05 * n for k, n in exact_daily.items())
    first, last = dt.date(2026, 10, 6), dt.date(2026, 10, 19)
    got = {(r.id_country, r.id_type_oper): r.users_estimate
           for r in active_users_from_sketches(sketches, first, last).collect()}
    exact = {(a, b): n for a, b, n in con.execute(
        "SELECT u.id_country, o.id_type_oper, count(DISTINCT o.id_user) " + base
        + " AND CAST(o.dt AS DATE) BETWEEN DATE '2026-10-06' AND DATE '2026-10-19' GROUP BY 1, 2"
    ).fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    # A user active on many days counts once in the period.
    assert sum(got.values()) < sum(v for (d, *_), v in daily.items() if first <= d <= last)
    sketches.unpersist()

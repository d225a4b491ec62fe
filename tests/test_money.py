"""Exact money arithmetic against Python's Decimal on many generated values."""

from decimal import ROUND_DOWN, Decimal, getcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions.money import (apply_fraction, base_amount, fee_rate, keep_rate,
                                        to_base, truncate_decimal)
from ledgerlake.plans.summary import resume_point

getcontext().prec = 80


def decimals(digits: int, places: int):
    bound = 10 ** (digits - places) - Decimal(1) / 10 ** places
    return st.decimals(min_value=-bound, max_value=bound, places=places, allow_nan=False,
                       allow_infinity=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(decimals(24, 14), min_size=1, max_size=200))
def test_truncation_matches_round_down(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(38,14)")
    got = [r[0] for r in df.select(truncate_decimal("x")).collect()]
    assert got == [v.quantize(Decimal("0.00001"), rounding=ROUND_DOWN) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(decimals(17, 5), st.one_of(st.none(), decimals(10, 5).map(abs)),
                               st.one_of(st.none(), decimals(3, 2).map(abs))),
                     min_size=1, max_size=200))
def test_products_are_exact(spark, rows):
    df = spark.createDataFrame(rows, "a decimal(19,5), r decimal(15,5), c decimal(5,2)")
    gross = to_base("a", "r")
    out = df.select(base_amount("a", "r").alias("b"), gross.alias("g"),
                    apply_fraction(gross, fee_rate("c")).alias("fee"),
                    apply_fraction(gross, keep_rate("c")).alias("net")).collect()
    for (a, r, c), row in zip(rows, out):
        g = a * (r or 0)
        f = (c or Decimal(0)) / 100
        assert row.b == g and row.g == g
        assert row.fee == g * f and row.net == g * (1 - f)
        assert row.fee + row.net == g


def test_resume_point_cases(spark):
    import datetime as dt
    empty_summary = spark.createDataFrame([], "report_date date")
    empty_ops = spark.createDataFrame([], "dt timestamp_ntz")
    ops = spark.createDataFrame([(dt.datetime(2026, 1, 3, 5),), (None,), (dt.datetime(2026, 1, 2, 23),)],
                                "dt timestamp_ntz")
    summary = spark.createDataFrame([(dt.date(2026, 1, 9),), (dt.date(2026, 1, 7),)], "report_date date")
    assert resume_point(empty_summary, empty_ops).collect() == []
    assert resume_point(empty_summary, ops).first()[0] == dt.date(2026, 1, 2)
    assert resume_point(summary, ops).first()[0] == dt.date(2026, 1, 10)

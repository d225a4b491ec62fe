"""Properties: the hybrid report equals the raw report for any range over a complete
summary; exact measures satisfy turnover = commission + net; daily runs equal one
catch-up run."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators.measures import daily_totals
from ledgerlake.plans.reports import country_type_totals, turnover_report
from ledgerlake.plans.summary import (consolidate_daily, new_summary, replay_consolidation,
                                      turnover_report_hybrid)
from ledgerlake.sources.tables import load_tables

from .conftest import data_root, normalise
from .golden import golden_ledger

BASE = dt.datetime(2019, 6, 1)
# instants on the golden ledger's boundaries (midnights, exact operation times) and between
MOMENTS = st.sampled_from([0, 13 * 3600 + 3599, 14 * 3600, 24 * 3600, 36 * 3600, 57.5 * 3600,
                           66 * 3600, 4 * 86400 - 1, 4 * 86400, 4 * 86400 + 14 * 3600,
                           4 * 86400 + 14 * 3600 + 1, 5 * 86400])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=MOMENTS, b=MOMENTS)
def test_hybrid_equals_raw_for_any_range(spark, a, b):
    start, end = BASE + dt.timedelta(seconds=a), BASE + dt.timedelta(seconds=b)
    ledger = golden_ledger(spark)
    raw = turnover_report(ledger, start, end).collect()
    hybrid = turnover_report_hybrid(ledger, new_summary(spark), start, end,
                                    today=dt.date(2019, 6, 10)).collect()
    assert normalise(hybrid) == normalise(raw)


def test_turnover_is_commission_plus_net(spark):
    ledger = load_tables(spark, str(data_root() / "sf0.01"))
    totals = country_type_totals(ledger, "2026-10-01 00:00:00", "2026-11-11 00:00:00")
    broken = totals.where(~(F.col("turnover").eqNullSafe(F.col("commission") + F.col("net"))))
    assert totals.count() > 0 and broken.count() == 0


def test_daily_runs_equal_one_catch_up(spark):
    ledger = golden_ledger(spark)
    daily = replay_consolidation(ledger, new_summary(spark),
                                 [dt.date(2019, 6, d) for d in range(2, 8)])
    once = new_summary(spark)
    consolidate_daily(ledger, once, dt.date(2019, 6, 7))
    assert normalise(daily.read().collect()) == normalise(once.read().collect())
    expected = daily_totals(ledger, ledger.operations.where(F.col("dt") < F.lit(dt.datetime(2019, 6, 7))))
    assert normalise(once.read().collect()) == normalise(expected.select(*once.read().columns).collect())

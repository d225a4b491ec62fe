"""The last check before an operation, rule results, and rates by day, on rows made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.text import is_one_json_document, strings_in_array
from ledgerlake.operators.rates import with_day_rate
from ledgerlake.plans.checks import check_results_by_rule, last_check_per_operation
from ledgerlake.plans.day_rates import consolidate_at_day_rates, totals_at_day_rates
from ledgerlake.plans.summary import new_summary, restate_days
from ledgerlake.sources.schemas import CURRENCY_RATES, LOG_CHECK_USER, OPERATIONS
from ledgerlake.sources.tables import read_table

from .conftest import data_root, normalise
from .golden import golden_ledger

DAY = dt.datetime(2024, 1, 1)


def test_last_check_of_busy_and_quiet_users(spark):
    rng = random.Random(1)
    moment = lambda hours: DAY + dt.timedelta(seconds=rng.randrange(hours * 360) * 10)
    user = lambda: rng.choice([1, 1, 1, 2, 3, None])
    ops = [(i, rng.choice([moment(60), moment(60), moment(60), None]), user(), 1, 1, D(1)) for i in range(1500)] + [
        (9, DAY + dt.timedelta(days=900), 2, 1, 1, D(1)), (9, DAY - dt.timedelta(days=1), 2, 1, 1, D(1))]
    log = [(moment(60), user(), 1, None, None, rng.choice([None, 0, 3, 7])) for _ in range(400)]
    log += log[:50] + [(row[0], *row[1:5], 5) for row in log[:20]]
    want = []
    for i, at, who, *_ in ops:
        seen = [row for row in log if row[1] == who and row[0] <= at] if who and at else []
        last = max((row[0] for row in seen), default=None)
        codes = [row[5] for row in seen if row[0] == last and row[5] is not None]
        want.append((i, at, who, last, last and int((at - last).total_seconds()), max(codes, default=None)))
    got = last_check_per_operation(spark.createDataFrame(ops, OPERATIONS), spark.createDataFrame(log, LOG_CHECK_USER))
    assert normalise(got.collect()) == normalise(want)


def test_busy_user_is_spread_over_groups(spark):
    """No window over the rows themselves is partitioned by user alone."""
    tables = str(data_root() / "sf0.001")
    plan = last_check_per_operation(read_table(spark, tables, "operations"), read_table(spark, tables, "log_check_user"))
    windows = [line for line in plan._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert len(windows) == 2
    assert sum("span" in line.split("windowspecdefinition(")[1].split(" ASC")[0] for line in windows) == 2


PAYLOADS = {
    '{"checks": ["a", "b", "a", 1, null, ["c"], "\\u0061"]}': ["a", "b"],
    ' {"x": {"checks": ["n"]}, "\\u0063hecks" :["é", "\\u00e9", "\\ud83d\\ude00"]}\n': ["é", "😀"],
    '{"checks": ["a", "\\ud800"]}': ["a", "�"],
    '{"checks": []}': [], '{"checks": "a"}': [], '{"checks": {"a": "b"}}': [], '["checks"]': [], '"checks"': [],
    '{"checks": ["a"]} x': [], '{"checks": ["a"]': [], '{"checks": ["a"], "checks": ["a"]}': [],
    '{"checks": ["a"], "x": [{"k": 1, "k": 1}]}': [], '{"checks": ["a"], "x": NaN}': [], "": [],
}


def test_rules_of_odd_payloads():
    for text, want in PAYLOADS.items():
        assert strings_in_array(text, "checks") == want, text
    deep = "[" * 40_000 + '{"checks": ["no"]}' + "]" * 40_000
    good = '{"a": %s, "b": "checks", "checks" : ["x", ["y"], {"z": "w"}, "x", 2, "v"], "c": ["u"]}' % deep
    assert is_one_json_document(good) and strings_in_array(good, "checks") == ["x", "v"]
    assert strings_in_array(good[:-1], "checks") == strings_in_array("[%s]" % good, "checks") == []


def test_rule_results_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [*PAYLOADS, None, *(json.dumps({"checks": rng.sample("abcd", rng.randint(0, 4))}) for _ in range(20))]
    log = [(DAY + dt.timedelta(hours=rng.randrange(72)), rng.choice([1, 1, 2, 3, None]), 1, rng.choice(texts), None,
            rng.choice([None, 0, 0, 4])) for _ in range(800)]
    groups = defaultdict(list)
    for at, user, _, text, _, code in log:
        for rule in strings_in_array(text or "", "checks"):
            groups[at.date(), rule].append((user, code))
    want = [(*key, len(rows), sum(c not in (None, 0) for _, c in rows), sum(c is None for _, c in rows),
             len({u for u, _ in rows} - {None})) for key, rows in groups.items()]
    got = check_results_by_rule(spark.createDataFrame(log, LOG_CHECK_USER).repartition(3))
    assert normalise(got.collect()) == normalise(want)


def day(n):
    return dt.date(2019, 6, n)


RATES = [(1, 1, day(1), D("1")), (2, 2, day(2), D("60")), (3, 2, day(3), D("700")), (5, 2, day(3), D("70")),
         (4, 2, day(5), None), (6, 3, day(9), D("5")), (7, 77, day(1), D("9"))]


def test_rate_in_force(spark):
    """Corrected, missing and future rates."""
    rates = spark.createDataFrame(RATES, CURRENCY_RATES)
    rows = spark.createDataFrame([(c, day(d)) for c in (1, 2, 3) for d in range(1, 8)], "id_currency int, report_date date")
    got = {(r[0], r[1].day): r[2] for r in with_day_rate(rows, rates).collect()}
    assert [got[1, d] for d in range(1, 8)] == [D(1)] * 7
    assert [got[2, d] for d in range(1, 8)] == [None, D(60), D(70), D(70), None, None, None]
    assert {got[3, d] for d in range(1, 8)} == {None}


def test_current_rates_leave_the_summary_at_day_rates_alone(spark):
    ledger, rates = golden_ledger(spark), spark.createDataFrame(RATES, CURRENCY_RATES)
    rows = consolidate_at_day_rates(ledger, rates, new_summary(spark), "2019-06-06").collect()
    ledger.currencies = ledger.currencies.withColumn("base_rate", F.lit(D(3)).cast("decimal(15,5)"))
    summary = new_summary(spark)
    assert normalise(consolidate_at_day_rates(ledger, rates, summary, "2019-06-06").collect()) == normalise(rows)
    newer = spark.createDataFrame([*RATES, (8, 2, day(3), D("80"))], CURRENCY_RATES)
    restate_days(ledger, summary, [day(3)], totals_at_day_rates(newer))
    changed = {tuple(r) for r in summary.read().collect()} - {tuple(r) for r in rows}
    assert changed and {r[0] for r in changed} == {day(3)}
    assert {r.turnover for r in summary.read().where("report_date = '2019-06-03' AND id_type_oper = 2").collect()} == {D("0.0008")}

"""Live balances, payments within 24 hours and the balance sheet, on operations made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from ledgerlake.plans.balances import (balance_sheet_by_day, balance_sheet_by_day_job, peak_outflow_24h,
                                       peak_outflow_24h_job, running_balances)
from ledgerlake.session import new_run_dir
from ledgerlake.sources.schemas import CURRENCY_RATES, OPERATIONS, USERS
from ledgerlake.streaming.balances import BalanceBatches, counted_changes
from ledgerlake.streaming.levels import MergedSums

from .conftest import data_root, normalise
from .test_plans import ancestors_up_to, plan_text

DAY = dt.datetime(2024, 1, 1)


def received_operations(seed):
    """Replays, differing copies and missing values; account 1 has half of the rows."""
    rng = random.Random(seed)
    rows = [(i, rng.choice([DAY + dt.timedelta(hours=rng.randrange(200))] * 9 + [None]), rng.choice([1, 1, 1, 2, 3, None]),
             1, rng.choice([1, -1, -1, 0, None]), rng.choice([D(rng.randrange(-50, 500)), None])) for i in range(400)]
    rows += rng.sample(rows, 80) + [(*row[:5], D(-7)) for row in rng.sample(rows, 40)]
    rng.shuffle(rows)
    return rows


def counted(rows):
    versions = defaultdict(set)
    for row in rows:
        versions[row[0]].add(row)
    return [next(iter(v)) for v in versions.values() if len(v) == 1]


def want_balances(rows):
    per_user = defaultdict(list)
    for _, at, user, _, move, amount in counted(rows):
        if at and user:
            per_user[user].append((at, (amount or 0) * (move or 0)))
    return [(user, D(sum(c for _, c in ops)).quantize(D("0.00001")), len(ops), max(ops)[0]) for user, ops in per_user.items()]


def test_live_balances_after_every_micro_batch(spark, monkeypatch):
    """Every micro-batch fails once before or after its changes are stored, and a new handler repeats it."""
    rows, work = received_operations(3), new_run_dir(spark, "test-balances")
    assert BalanceBatches(work).balances(spark).collect() == []
    add = MergedSums.add

    def failing(self, rows, batch):
        if self.keys[0] == "day":
            if batch % 2:
                add(self, rows, batch)
            raise RuntimeError("stopped")
        return add(self, rows, batch)

    for batch_id in range(5):
        batch = spark.createDataFrame(rows[batch_id * 104:(batch_id + 1) * 104], OPERATIONS)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(MergedSums, "add", failing)
            BalanceBatches(work, fanout=2)(batch, batch_id)
        BalanceBatches(work, fanout=2)(batch, batch_id)
        got = BalanceBatches(work, fanout=2).balances(spark).collect()
        assert normalise(got) == normalise(want_balances(rows[:(batch_id + 1) * 104]))


def test_latest_time_goes_back_when_its_operation_is_taken_back(spark):
    work = new_run_dir(spark, "test-balances")
    first, last = (1, DAY, 5, 1, 1, D(10)), (2, DAY + dt.timedelta(days=3), 5, 1, 1, D(4))
    for batch_id, row in enumerate([first, last, (*last[:5], D(5)), last, first]):
        BalanceBatches(work)(spark.createDataFrame([row], OPERATIONS), batch_id)
    assert [tuple(r) for r in BalanceBatches(work).balances(spark).collect()] == [(5, D("10.00000"), 1, DAY)]


def test_payments_exactly_24_hours_apart_never_share_a_window(spark):
    pay = lambda i, hours, amount, user=1: (i, DAY + dt.timedelta(hours=hours), user, 1, -1, D(amount))
    rows = [pay(1, 5, 10), pay(2, 29, 10), pay(3, 28, 1), pay(4, 29, 2), pay(5, 100, 13),  # 13 at hour 29 comes first
            pay(6, 3, -5, user=2), pay(7, 4, -2, user=2), pay(8, 900, -2, user=2)]
    got = {r.id_user: tuple(r)[1:] for r in peak_outflow_24h(spark.createDataFrame(rows, OPERATIONS)).collect()}
    assert got == {1: (DAY + dt.timedelta(hours=29), D(13), 3), 2: (DAY + dt.timedelta(hours=900), D(-2), 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_peak_outflow_equals_trying_every_window(spark, seed):
    rows, payments = received_operations(seed), defaultdict(list)
    for _, at, user, _, move, amount in counted(rows):
        if at and user and move == -1 and amount is not None:
            payments[user].append((at, amount))
    want = []
    for user, paid in payments.items():
        windows = [(end, [a for at, a in paid if end - dt.timedelta(days=1) < at <= end]) for end, _ in paid]
        end, amounts = min(windows, key=lambda w: (-sum(w[1]), w[0]))
        want.append((user, end, D(sum(amounts)).quantize(D("0.00001")), len(amounts)))
    assert normalise(peak_outflow_24h(spark.createDataFrame(rows, OPERATIONS)).collect()) == normalise(want)


def test_balance_sheet_carries_quiet_days_and_overdrawn_accounts(spark):
    at = lambda day: DAY + dt.timedelta(days=day, hours=12)
    ops = [(1, at(-5), 1, 1, 1, D(10)), (2, at(1), 1, 1, -1, D(25)), (3, at(1), 2, 1, 1, D(4)), (4, at(3), 1, 1, 1, D(15)),
           (5, at(2), 3, 1, 1, None), (6, at(0), 99, 1, 1, D(8))]
    users = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1)], "id_user bigint, id_currency int, id_country int").select(*USERS.names)
    rates = spark.createDataFrame([(1, 7, at(1).date(), D(3)), (2, 7, at(1).date(), D(2))], "id_rate bigint, id_currency int, valid_from date, base_rate decimal(15,5)").select(*CURRENCY_RATES.names)
    sheet = balance_sheet_by_day(spark.createDataFrame(ops, OPERATIONS), users, rates, at(0).date(), at(4).date())
    got = {(r.report_date.day, r.id_currency): tuple(r)[2:] for r in sheet.collect()}
    assert got == {
        (1, 7): (1, 10, 0, None, None), (2, 7): (2, 4, 15, 2, -22), (3, 7): (2, 4, 15, 2, -22), (4, 7): (1, 4, 0, 2, 8),
        (5, 7): (1, 4, 0, 2, 8), (3, 8): (0, 0, 0, None, None), (4, 8): (0, 0, 0, None, None), (5, 8): (0, 0, 0, None, None)}


@pytest.mark.parametrize("busy_from", [1, 200, 100_000])
def test_running_balances_of_busy_and_other_accounts(spark, busy_from):
    """All, some and no accounts are spread over their minutes; account 1 has half of the rows."""
    rows, want, sums = received_operations(7), [], defaultdict(D)
    for number, at, user, _, move, amount in sorted((r for r in counted(rows) if r[1] and r[2]), key=lambda r: (r[1], r[0])):
        change = (amount or D(0)) * (move or 0)
        sums[user] += change
        want.append((number, user, at, change.quantize(D("0.00001")), sums[user].quantize(D("0.00001"))))
    got = running_balances(spark.createDataFrame(rows, OPERATIONS), busy_from).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_copies_of_a_micro_batch_are_compared_in_one_shuffle(spark):
    received = spark.createDataFrame(received_operations(1), OPERATIONS)
    changes = counted_changes(received, received.limit(0))
    assert plan_text(changes).count("Exchange") == 1


@pytest.mark.parametrize("job", [balance_sheet_by_day_job, peak_outflow_24h_job])
def test_scans_do_not_hold_operations_to_combine_copies(spark, job):
    lines = plan_text(job(spark, str(data_root() / "sf0.001"))).split("\n")
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "id_operation" in line]
    assert scans and not any("Aggregate" in node for i in scans for node in ancestors_up_to(lines, i, "Exchange"))


def test_payments_are_put_in_order_once_in_all_shuffle_partitions(spark):
    """Few large partitions, joined by their stored size, must not be sorted or grouped in memory."""
    plan = plan_text(peak_outflow_24h_job(spark, str(data_root() / "sf0.001")))
    assert plan.count("FileScan") == 1 and plan.count("Window [") == 1
    assert "REPARTITION_BY_NUM" in plan.split("Window [")[1].split("Aggregate")[0]


def test_balance_sheet_adds_operations_up_once(spark):
    """The rates are looked up for the days, so that the operations behind the sheet are not read for them again."""
    plan = plan_text(balance_sheet_by_day_job(spark, str(data_root() / "sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "id_operation" in line]
    assert len(scans) == 1 and plan.count("REPARTITION_BY_NUM") == 2

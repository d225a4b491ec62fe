"""Lookups read only the parts of the stored ledger that can hold a match."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans.lookups import find_operations
from ledgerlake.session import new_run_dir
from ledgerlake.sources.ledger_store import read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.schemas import OPERATIONS


def rows_scanned(df):
    """Rows that the scan of a plan without shuffles handed on."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_by_id_or_type_skips_row_groups(spark):
    """Made-up operations of one day; user and id are unrelated, and only user 77 has type 5."""
    rows = [(i * 7919 % 40_000, dt.datetime(2024, 1, 1, i % 24), i // 400, 5 if i // 400 == 77 else 1, 1, Decimal(i))
            for i in range(40_000)]
    path = f"{new_run_dir(spark, 'test-lookups')}/ledger"
    write_ledger_by_day(spark.createDataFrame(rows, OPERATIONS), path)
    stored = read_ledger_by_day(spark, path)
    by_id, by_type = (find_operations(stored, [lookup, lookup]) for lookup in (("id_operation", 12_345), ("id_type_oper", 5)))
    assert [r.id_operation for r in by_id.collect()] == [12_345] and by_type.count() == 400
    assert rows_scanned(by_id) < 12_000 and rows_scanned(by_type) < 12_000 < rows_scanned(stored)
    assert find_operations(stored, []).count() == 0
    with pytest.raises(ValueError, match="amount"):
        find_operations(stored, [("amount_oper", 1)])

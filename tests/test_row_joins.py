"""Joins of single operations with more accounts than the planner broadcasts."""

import pytest

from ledgerlake.operators import enrich
from ledgerlake.plans import ledger_rows

from .conftest import data_root, normalise
from .test_plans import plan_text


@pytest.mark.parametrize("job", [ledger_rows.enrich_operations_job, ledger_rows.commission_split_job,
                                 ledger_rows.debit_credit_split_job, ledger_rows.operations_in_base_currency_job])
def test_operations_are_not_sorted_for_their_account(spark, monkeypatch, job):
    source = str(data_root() / "sf0.001")
    want = normalise(job(spark, source).collect())
    monkeypatch.setattr(enrich, "BROADCAST_ACCOUNTS", 10)
    rows = job(spark, source)
    assert normalise(rows.collect()) == want
    assert "ShuffledHashJoin" in plan_text(rows) and "SortMergeJoin" not in plan_text(rows)

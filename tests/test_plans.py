"""Physical plans: filters reach the scan, small dimensions are broadcast, no Python UDF
runs in the money path, and operations are pre-aggregated before the user join."""

import datetime as dt

from ledgerlake.plans.reports import (active_user_sketches_by_day, turnover_report,
                                      user_statements)
from ledgerlake.plans.summary import daily_totals_job
from ledgerlake.sources.tables import load_tables

from .conftest import data_root

START, END = dt.datetime(2026, 10, 5, 14), dt.datetime(2026, 10, 20, 14)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def node_column(line: str) -> int:
    """Column where a plan line's operator name starts."""
    return len(line) - len(line.lstrip(" :+-*()0123456789"))


def ancestors_up_to(lines, index, stop):
    """Operator lines above ``lines[index]`` in the tree, up to the first containing ``stop``."""
    found, column = [], node_column(lines[index])
    for line in reversed(lines[:index]):
        if node_column(line) < column:
            column = node_column(line)
            if stop in line:
                return found
            found.append(line.strip())
    raise AssertionError(f"no {stop} above the scan")


def test_turnover_report_plan(spark):
    df = turnover_report(load_tables(spark, str(data_root() / "sf0.01")), START, END)
    df.collect()
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-10-05T14:00)" in plan
    assert plan.count("BroadcastHashJoin") >= 3
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # partial aggregation of amounts happens before the first shuffle
    assert "partial_sum(amount_oper" in plan


def test_scan_reads_only_needed_columns(spark):
    df = user_statements(load_tables(spark, str(data_root() / "sf0.01")), START, END)
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<dt:timestamp_ntz,id_user:bigint,id_type_oper:int,move:tinyint,amount_oper:decimal(19,5)>" in plan
    assert "id_operation" not in plan.split("ReadSchema")[1].split(">")[0]


def test_daily_totals_has_no_python(spark):
    df = daily_totals_job(spark, str(data_root() / "sf0.01"))
    df.collect()
    assert "Python" not in plan_text(df)


def test_day_stored_ledger_prunes_days_and_gives_the_same_report(spark):
    from ledgerlake.session import new_run_dir
    from ledgerlake.sources.ledger_store import write_ledger_by_day
    from ledgerlake.sources.tables import read_table
    source = str(data_root() / "sf0.01")
    ledger = load_tables(spark, source)
    folder = new_run_dir(spark, "test-ledger")
    write_ledger_by_day(ledger.operations, f"{folder}/operations.parquet")
    stored = ledger.with_operations(read_table(spark, folder, "operations"))
    assert "day" in stored.operations.columns
    by_day = turnover_report(stored, START, END)
    by_day.collect()
    assert "PartitionFilters: [isnotnull(day" in plan_text(by_day)
    assert sorted(map(tuple, by_day.collect()), key=repr) == \
        sorted(map(tuple, turnover_report(ledger, START, END).collect()), key=repr)


def test_bucketed_users_are_not_shuffled(spark):
    """With accounts stored in buckets and broadcasts off (as for a table too large to
    broadcast), only the partial sums are shuffled for the join with users."""
    from ledgerlake.session import new_run_database
    from ledgerlake.sources.tables import write_users_bucketed
    source = str(data_root() / "sf0.01")
    table = f"{new_run_database(spark, 'test_users')}.users"
    write_users_bucketed(load_tables(spark, source).users, table, 16)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        df = turnover_report(load_tables(spark, source, users_table=table), START, END)
        rows = df.collect()
        lines = plan_text(df).split("\n")
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    scan = next(i for i, l in enumerate(lines) if "FileScan" in l and ".users[" in l)
    assert [n for n in ancestors_up_to(lines, scan, "SortMergeJoin") if "Exchange" in n] == []
    assert sorted(map(tuple, rows), key=repr) == sorted(
        map(tuple, turnover_report(load_tables(spark, source), START, END).collect()), key=repr)


def test_broadcast_needs_both_size_bounds(spark):
    from ledgerlake.sources.tables import checked_broadcast
    # made-up dimension rows: one table small, one with long names, one with too many rows
    small = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    wide = spark.createDataFrame([(1, "x" * 5000), (2, "y" * 5000)], "id int, name string")
    many = spark.range(100).selectExpr("cast(id as int) as id", "'n' as name")
    hinted = checked_broadcast(small, wide, many, max_rows=50, max_bytes=4096)
    fact = spark.range(10).selectExpr("cast(id as int) as id")
    plans = []
    for dim in hinted:
        joined = fact.join(dim, "id")
        joined.collect()
        plans.append(joined._jdf.queryExecution().optimizedPlan().toString())
    assert ["broadcast" in p.lower() for p in plans] == [True, False, False]


def test_daily_user_sketches_combine_before_shuffles(spark):
    df = active_user_sketches_by_day(load_tables(spark, str(data_root() / "sf0.01")))
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<dt:timestamp_ntz,id_user:bigint,id_type_oper:int>" in plan
    # distinct triples and partial sketches are both built before their shuffles
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert any("partial_hll_sketch_agg" in lines[i + 1] for i in exchanges)
    assert any("HashAggregate(keys=[report_date" in lines[i + 1] and "functions=[]" in lines[i + 1]
               for i in exchanges)

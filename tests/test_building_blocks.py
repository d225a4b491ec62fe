"""Small building blocks: defaults on ingest, day offsets, exact decimal recipes and
truncation, id assignment without a global window, and the rollup display order."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerlake.functions.money import (apply_fraction, fee_rate, keep_rate, to_base,
                                        truncate_decimal)
from ledgerlake.functions.periods import day_offset, whole_day_bounds
from ledgerlake.operators.enrich import enrich_user_operations
from ledgerlake.operators.ids import assign_ids
from ledgerlake.operators.measures import order_rollup, rollup_country_type, totals_by
from ledgerlake.sources import schemas
from ledgerlake.sources.tables import apply_defaults

from .golden import END, START, golden_ledger


def test_apply_defaults(spark):
    # made-up log rows, one without a time
    df = spark.createDataFrame([(None, 5), (dt.datetime(2026, 1, 1, 1), 6)], "dt timestamp_ntz, id_user bigint")
    out = apply_defaults(df, schemas.LOG_CHECK_USER, now=dt.datetime(2026, 2, 2, 2)).collect()
    assert [f.name for f in schemas.LOG_CHECK_USER.fields] == list(out[0].asDict())
    assert out[0].dt == dt.datetime(2026, 2, 2, 2) and out[0].message is None
    assert out[1].dt == dt.datetime(2026, 1, 1, 1)


def test_day_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10, 23, 59),)], "dt timestamp_ntz")
    assert df.select(day_offset("dt", dt.date(2024, 1, 25))).first()[0] == -15


def test_whole_day_bounds():
    assert whole_day_bounds("2019-06-01 14:00:00", "2019-06-05 14:00:00") == (dt.date(2019, 6, 2), dt.date(2019, 6, 5))
    assert whole_day_bounds("2019-06-02 00:00:00", "2019-06-03 00:00:00") == (dt.date(2019, 6, 2), dt.date(2019, 6, 3))


def test_exact_products_and_truncation(spark):
    df = spark.createDataFrame([(D("1234.56789"), D("63.12347"), D("1.37"))],
                               "a decimal(19,5), r decimal(15,5), c decimal(5,2)")
    gross = to_base("a", "r")
    row = df.select(apply_fraction(gross, fee_rate("c")).alias("fee"),
                    apply_fraction(gross, keep_rate("c")).alias("net"), gross.alias("g")).first()
    assert row.fee == D("1067.64386559308271") and row.net == D("76862.56530178521729")
    assert row.fee + row.net == row.g
    cut = spark.createDataFrame([(D("-1.999999"),), (D("1.999999"),), (None,)], "x decimal(38,14)")
    assert [r[0] for r in cut.select(truncate_decimal("x")).collect()] == [D("-1.99999"), D("1.99999"), None]


def test_assign_ids_consecutive_in_order(spark):
    # made-up arrivals over five minutes
    rows = [(dt.datetime(2026, 1, 1, 0, m, s), f"r{m}{s}") for m in range(5) for s in (30, 0, 59)]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, v string").repartition(4)
    out = assign_ids(df, [F.col("received_at")], 1000).collect()
    got = sorted((r.id_operation, r.received_at) for r in out)
    assert [i for i, _ in got] == list(range(1001, 1016))
    assert [t for _, t in got] == sorted(t for t, _ in rows)


def test_assign_ids_splits_identical_rows(spark):
    """A burst of identical rows (a third of the input) is spread over several ranges and
    still gets consecutive ids after the rows ordered before it."""
    burst = [(dt.datetime(2026, 1, 1, 0, 0, 5), "same")] * 300
    rest = [(dt.datetime(2026, 1, 1, 0, 0, s % 10), f"r{s}") for s in range(600)]
    df = spark.createDataFrame(burst + rest, "received_at timestamp_ntz, v string").repartition(8)
    out = assign_ids(df, [F.col("received_at"), F.col("v")], 0, ranges=8)
    ids = sorted(r.id_operation for r in out.collect())
    assert ids == list(range(1, 901))
    ordered = sorted(burst + rest)
    got = [(r.received_at, r.v) for r in out.orderBy("id_operation").collect()]
    assert got == ordered
    parts = (df.withColumn("__tie", F.monotonically_increasing_id())
             .repartitionByRange(8, "received_at", "v", "__tie")
             .where(F.col("v") == "same").select(F.spark_partition_id()).distinct().count())
    assert parts > 1


def test_enrich_user_operations(spark):
    rows = enrich_user_operations(golden_ledger(spark), 1).collect()
    assert sorted(r.id_operation for r in rows) == [1, 2, 6, 8]
    assert {r.base_rate for r in rows} == {D("63.12347")}


def test_order_rollup(spark):
    ledger = golden_ledger(spark)
    detail = totals_by(ledger, ledger.operations.where(F.col("dt").between(START, END)),
                       ["name_country", "name_oper"])
    rows = order_rollup(rollup_country_type(detail)).collect()
    assert [(r.name_country, r.name_oper, r.level) for r in rows] == [
        ("Alpha", "deposit", 0), ("Alpha", "transfer", 0), ("Alpha", None, 1),
        ("Beta", "transfer", 0), ("Beta", "withdrawal", 0), ("Beta", None, 1), (None, None, 2)]

"""Reports over the golden ledger against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlake.plans.reports import popular_operations, turnover_report, user_report
from ledgerlake.plans.summary import consolidate_daily, new_summary, turnover_report_hybrid

from .golden import END, START, golden_ledger

N = None
REPORT = {
    ("Alpha", "deposit", 0): ("415.61735", N, "415.61735", "0.00000", "415.61735", N, "415.61735"),
    ("Alpha", "transfer", 0): ("77930.20979", "77930.20916", "0.00063", "1067.64387", "76862.56592",
                               "76862.56530", "0.00062"),
    ("Total for country Alpha:", N, 1): ("78345.82714", "77930.20916", "415.61798", "1067.64387",
                                         "77278.18327", "76862.56530", "415.61797"),
    ("Beta", "transfer", 0): ("40.00000", N, N, "0.54800", "39.45200", N, N),
    ("Beta", "withdrawal", 0): ("199.66667", "199.66667", N, "4.99166", "194.67500", "194.67500", N),
    ("Total for country Beta:", N, 1): ("239.66667", "199.66667", N, "5.53966", "234.12700",
                                        "194.67500", N),
    ("Total for all countries:", N, 2): ("78585.49381", "78129.87583", "415.61798", "1073.18354",
                                         "77512.31027", "77057.24030", "415.61797"),
}


def as_map(rows):
    return {(r.country, r.operation_type, r.level): tuple(None if v is None else str(v) for v in r[2:9])
            for r in rows}


def test_turnover_report_golden(spark):
    rows = turnover_report(golden_ledger(spark), START, END).collect()
    assert as_map(rows) == REPORT


def test_turnover_report_types(spark):
    df = turnover_report(golden_ledger(spark), START, END)
    assert [f.dataType.simpleString() for f in df.schema.fields][2:9] == ["decimal(30,5)"] * 7
    assert df.schema["level"].dataType.simpleString() == "int"


def test_grand_commission_truncated_after_summing(spark):
    rows = as_map(turnover_report(golden_ledger(spark), START, END).collect())
    subtotals = D(rows[("Total for country Alpha:", None, 1)][3]) + D(rows[("Total for country Beta:", None, 1)][3])
    assert D(rows[("Total for all countries:", None, 2)][3]) - subtotals == D("0.00001")


def test_hybrid_report_equals_raw_report(spark):
    ledger = golden_ledger(spark)
    hybrid = turnover_report_hybrid(ledger, new_summary(spark), START, END, today=dt.date(2019, 6, 10))
    assert as_map(hybrid.collect()) == REPORT


def test_user_report_golden(spark):
    rows = {(r.id_type_oper, r.level): r for r in user_report(golden_ledger(spark), 1, START, END).collect()}
    assert set(rows) == {(1, 0), (2, 0), (None, 1)}
    own = lambda r: tuple(None if v is None else str(v) for v in r[4:11])
    base = lambda r: tuple(None if v is None else str(v) for v in r[11:18])
    assert own(rows[(1, 0)]) == ("5.00000", N, "5.00000", "0.00000", "5.00000", N, "5.00000")
    assert own(rows[(2, 0)]) == ("1234.56790", "1234.56789", "0.00001", "16.91358", "1217.65431",
                                 "1217.65430", "0.00000")
    assert own(rows[(None, 1)]) == ("1239.56790", "1234.56789", "5.00001", "16.91358", "1222.65431",
                                    "1217.65430", "5.00000")
    assert base(rows[(1, 0)]) == ("315.61735", N, "315.61735", "0.00000", "315.61735", N, "315.61735")
    assert base(rows[(None, 1)]) == ("78245.82714", "77930.20916", "315.61798", "1067.64387",
                                     "77178.18327", "76862.56530", "315.61797")
    assert rows[(None, 1)].operation_type is None


def test_popular_operations_golden(spark):
    rows = popular_operations(golden_ledger(spark), START, END).orderBy("popularity").collect()
    assert [(r.popularity, r.operation_type, r.operations) for r in rows] == [
        (1, "transfer", 3), (2, "withdrawal", 3), (3, "deposit", 2)]


def test_consolidation_waits_for_todays_midnight(spark):
    ledger = golden_ledger(spark)
    summary = new_summary(spark)
    written = consolidate_daily(ledger, summary, dt.date(2019, 6, 5)).collect()
    assert len(written) == 7
    key = {(r.report_date, r.id_country, r.id_type_oper): r for r in written}
    row = key[(dt.date(2019, 6, 1), 1, 2)]
    assert row.commission == D("1067.64386559308271")
    assert row.net == D("76862.56530178521729")
    assert all(r.report_date < dt.date(2019, 6, 5) for r in written)
    again = consolidate_daily(ledger, summary, dt.date(2019, 6, 5)).collect()
    assert again == []
    assert summary.read().count() == 7


def test_empty_ledger_writes_nothing(spark):
    ledger = golden_ledger(spark, operations=[])
    summary = new_summary(spark)
    assert consolidate_daily(ledger, summary, dt.date(2019, 6, 5)).count() == 0
    assert summary.read().count() == 0
    assert turnover_report(ledger, START, END).count() == 0


@pytest.mark.parametrize("start, end, ids", [
    ("2019-06-01 14:00:00", "2019-06-05 14:00:00", range(2, 10)),
    ("2019-06-01 14:00:00", "2019-06-03 00:00:00", [2, 3, 4]),
    ("2019-06-03 09:00:00", "2019-06-03 10:00:00", [5]),
    ("2019-06-03 17:00:00", "2019-06-03 10:00:00", []),
    ("2019-06-02 00:00:00", "2019-06-02 23:59:59", [3, 4]),
    ("2019-06-01 14:00:00", "2019-06-02 06:00:00", [2, 3]),
])
def test_hybrid_counts_each_operation_once(spark, start, end, ids):
    """The hybrid report over a complete summary equals the raw report over exactly ``ids``."""
    from .golden import OPERATIONS
    ledger = golden_ledger(spark)
    hybrid = turnover_report_hybrid(ledger, new_summary(spark), start, end, today=dt.date(2019, 6, 10))
    only = golden_ledger(spark, [o for o in OPERATIONS if o[0] in set(ids)])
    raw = turnover_report(only, "2000-01-01 00:00:00", "2100-01-01 00:00:00")
    assert as_map(hybrid.collect()) == as_map(raw.collect())


def test_hybrid_reads_unsummarised_days_raw(spark):
    """Days the summary does not cover yet (a stale mark) are read from the ledger."""
    ledger = golden_ledger(spark)
    summary = new_summary(spark)
    consolidate_daily(ledger, summary, dt.date(2019, 6, 3))
    stale = turnover_report_hybrid(ledger, summary, START, END, today=dt.date(2019, 6, 3))
    assert as_map(stale.collect()) == REPORT


def test_export_file_has_captions_first_and_keeps_values(spark):
    import glob
    import os

    from ledgerlake.operators.export import with_header_row, write_text_table
    from ledgerlake.plans.exports import REPORT_CAPTIONS, report_text
    from ledgerlake.session import new_run_dir
    from .golden import TYPES
    types = [(i, " deposit " if i == 1 else n, c) for i, n, c in TYPES]
    ledger = golden_ledger(spark)
    ledger.type_opers = spark.createDataFrame(types, ledger.type_opers.schema)
    table = with_header_row(report_text(ledger, START, END), REPORT_CAPTIONS)
    path = new_run_dir(spark, "test-export") + "/table"
    write_text_table(table, path)
    files = glob.glob(os.path.join(path.removeprefix("file:"), "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0].split(",") == REPORT_CAPTIONS
    assert lines[1].startswith("Alpha, deposit ,415.61735,")
    assert lines[-1].startswith("Total for all countries:,,78585.49381,")
    assert len(lines) == 1 + len(REPORT)


def test_case_and_accent_insensitive_names_merge_on_request(spark):
    from .golden import TYPES
    types = [(i, "Transfer" if i == 2 else ("wîthdrawal" if i == 3 else n), c) for i, n, c in TYPES]
    types.append((5, "TRANSFER", None))
    ops = [(11, __import__("datetime").datetime(2019, 6, 2, 10), 3, 5, 1, D("60"))]
    from .golden import OPERATIONS
    ledger = golden_ledger(spark, OPERATIONS + ops)
    ledger.type_opers = spark.createDataFrame(types, ledger.type_opers.schema)
    binary = as_map(turnover_report(ledger, START, END).collect())
    assert ("Beta", "Transfer", 0) in binary and ("Beta", "TRANSFER", 0) in binary
    merged = turnover_report(ledger, START, END, name_collation="UNICODE_CI_AI")
    assert merged.schema["operation_type"].dataType.simpleString() == "string"
    rows = as_map(merged.collect())
    beta = [k for k in rows if k[0] == "Beta" and k[2] == 0]
    assert len(beta) == 2
    transfer = next(k for k in beta if k[1].lower() == "transfer")
    assert rows[transfer][0] == "100.00000"
    assert rows[("Total for all countries:", None, 2)][0] == "78645.49381"

"""Audits against brute-force Python versions on made-up rows, including odd ones."""

import datetime as dt
import unicodedata
from decimal import Decimal as Dec

from ledgerlake.functions.text import is_one_json_document
from ledgerlake.operators.dedup import deduplicate_operations
from ledgerlake.operators.inbox import accepted_rows, parse_inbox, rejected_rows
from ledgerlake.operators.quality import (dimension_name_collisions, validate_log_json,
                                          validate_operations)
from ledgerlake.sources import schemas
from ledgerlake.sources.tables import Ledger, read_table

from .conftest import data_root

# Made-up payloads: valid, cut off, trailing text, repeated keys at two depths, non-ASCII,
# escapes, a bare scalar, NaN and white space around a document.
PAYLOADS = ['{"k": 69}', '{"k": 6', '{"k": 1} x', '{"a": 1, "a": 2}', '{"o": {"b": 1, "b": 1}}',
            '{"name": "Ōrvale ✓"}', '{"s": "a\\"b\\u00e9"}', '5', '{"n": NaN}', '  {"k": []} \n',
            '', '[1, 2,]', '{"a": {"b": 1}, "b": {"a": 1}}']


def test_json_rules():
    expected = [True, False, False, False, False, True, True, True, False, True, False, False, True]
    assert [is_one_json_document(p) for p in PAYLOADS] == expected


def test_validate_log_json_matches_python(spark):
    rows = [(dt.datetime(2026, 1, 1, 0, 0, i), i, 1, p, None if i % 2 else p, 0)
            for i, p in enumerate(PAYLOADS)]
    log = spark.createDataFrame(rows, schemas.LOG_CHECK_USER)
    got = sorted((r.id_user, r.column_name) for r in validate_log_json(log).collect())
    want = sorted([(i, "incoming_params") for i, p in enumerate(PAYLOADS) if not is_one_json_document(p)]
                  + [(i, "other_params") for i, p in enumerate(PAYLOADS)
                     if i % 2 == 0 and not is_one_json_document(p)])
    assert got == want


def test_validate_log_json_on_odd_tables(spark):
    log = read_table(spark, str(data_root() / "odd"), "log_check_user")
    got = sorted((r.dt, r.id_user, r.column_name) for r in validate_log_json(log).collect())
    want = []
    for r in log.collect():
        for c in ("incoming_params", "other_params"):
            if r[c] is not None and not is_one_json_document(r[c]):
                want.append((r.dt, r.id_user, c))
    assert got == sorted(want) and want


def brute_collisions(ledger):
    out = set()
    for table, key, name, df in (("countries", "id_country", "name_country", ledger.countries),
                                 ("type_opers", "id_type_oper", "name_oper", ledger.type_opers)):
        groups = {}
        for r in df.collect():
            if r[name] is not None:
                n = unicodedata.normalize("NFKC", r[name]).casefold().strip()
                groups.setdefault(n, set()).add(r[key])
        out |= {(table, i, n) for n, ids in groups.items() if len(ids) > 1 for i in ids}
    return out


def test_name_collisions_match_python(spark):
    from ledgerlake.sources.tables import load_tables
    ledger = load_tables(spark, str(data_root() / "sf0.01"))
    got = {tuple(r) for r in dimension_name_collisions(ledger).collect()}
    assert got == brute_collisions(ledger)
    assert ("type_opers", 11, "transfer_out") in got


def test_name_collisions_made_up_names(spark):
    # made-up country names: full-width, padded, upper-case, NULL and sharp-s variants
    names = [(1, "Ａｌｐｈａ"), (2, " alpha "), (3, "ALPHA"), (4, None), (5, None), (6, "Straße"),
             (7, "STRASSE"), (8, "beta")]
    ledger = Ledger(None, None, None, spark.createDataFrame(names, schemas.COUNTRIES),
                    spark.createDataFrame([], schemas.TYPE_OPERS))
    got = sorted((r.id, r.normalized_name) for r in dimension_name_collisions(ledger).collect())
    assert got == [(1, "alpha"), (2, "alpha"), (3, "alpha"), (6, "strasse"), (7, "strasse")]


def test_deduplicate_matches_brute_force(spark):
    ops = read_table(spark, str(data_root() / "odd"), "operations")
    clean, quarantined = deduplicate_operations(ops)
    rows = [tuple(r) for r in ops.collect()]
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], set()).add(r)
    want_clean = sorted((next(iter(v)) for v in by_id.values() if len(v) == 1), key=repr)
    want_q = sorted((r for r in rows if len(by_id[r[0]]) > 1), key=repr)
    assert sorted((tuple(r) for r in clean.collect()), key=repr) == want_clean
    assert sorted((tuple(r) for r in quarantined.collect()), key=repr) == want_q
    assert want_q


def test_validate_operations_names_each_column_once(spark):
    # made-up ledger rows breaking several rules at once
    rows = [(1, None, None, 70000, 0, None), (-5, dt.datetime(2026, 1, 1), 5000000000, 3, 2, Dec("-1")),
            (7, dt.datetime(2026, 1, 1), 1, 1, 1, Dec("1"))]
    got = {r.id_operation: r.violations for r in
           validate_operations(spark.createDataFrame(rows, schemas.OPERATIONS)).collect()}
    assert got == {1: ["dt", "id_user", "id_type_oper", "amount_oper"], -5: ["id_operation", "id_user"]}


def test_inbox_rules(spark):
    users = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], schemas.USERS)
    types = spark.createDataFrame([(5, "x", None)], schemas.TYPE_OPERS)
    at = dt.datetime(2026, 11, 9, 10, 0, 0)
    # made-up inbox rows: one good, one per broken field, padded and defaulted fields
    inbox = [
        (at, "2026-11-09 09:59:00", "1", "5", "-1", "10.5"),
        (at, None, " 2 ", "5", "1", "-3"),
        (at, "2026-02-30 10:00:00", "1", "5", "1", "1"),
        (at, "2026-11-09 09:59:00", "3", "5", "1", "1"),
        (at, "2026-11-09 09:59:00", "99999999999999999999", "5", "1", "1"),
        (at, "2026-11-09 09:59:00", "1", "6", "1", "1"),
        (at, "2026-11-09 09:59:00", "1", "5", "128", "1"),
        (at, "2026-11-09 09:59:00", "1", "5", "1", "1.1234567"),
        (at, "2026-11-09 09:59:00", "1", "5", "1", "1,5"),
        (at, "2026-11-09 09:59:00", "1", "5", "1", "123456789012345"),
        (at, "2026-11-09 09:59:00", "-1", None, None, None),
    ]
    parsed = parse_inbox(spark.createDataFrame(inbox, schemas.OPERATION_INBOX), users, types)
    ok = sorted(tuple(r)[1:] for r in accepted_rows(parsed).collect())
    assert ok == sorted([(dt.datetime(2026, 11, 9, 9, 59), 1, 5, -1, Dec("10.50000")),
                         (at, 2, 5, 1, Dec("-3.00000"))])
    failed = sorted(r.failed for r in rejected_rows(parsed).collect())
    assert failed == sorted([["dt"], ["id_user"], ["id_user"], ["id_type_oper"], ["move"],
                             ["amount_oper"], ["amount_oper"], ["amount_oper"],
                             ["id_user", "id_type_oper", "move", "amount_oper"]])


def test_name_limits_count_code_points(spark):
    """Made-up names: 50 emoji fit a 50-character limit, 51 do not; NULL is allowed."""
    from ledgerlake.operators.quality import validate_dimensions
    countries = [(1, "\U0001F600" * 50), (2, "\U0001F600" * 51), (3, None), (70000, "x")]
    ledger = Ledger(None, spark.createDataFrame([(1, 1, 1), (2, 70000, None)], "id_user bigint, id_currency int, id_country int"),
                    spark.createDataFrame([], schemas.CURRENCIES),
                    spark.createDataFrame(countries, schemas.COUNTRIES),
                    spark.createDataFrame([], schemas.TYPE_OPERS))
    got = sorted(tuple(r) for r in validate_dimensions(ledger).collect())
    assert got == [("countries", 2, "name_country"), ("countries", 70000, "id_country"),
                   ("users", 2, "id_country"), ("users", 2, "id_currency")]


def test_copies_are_not_combined_before_the_shuffle(spark):
    """Single rows, nearly all there are, must not fill the memory of the scans."""
    clean, _ = deduplicate_operations(read_table(spark, str(data_root() / "sf0.001"), "operations"))
    clean.collect()
    plan = clean._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[1]
    assert "HashAggregate" not in plan

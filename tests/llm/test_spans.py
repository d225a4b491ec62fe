"""Secrets and personal data.  All credentials, numbers and names here are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.pii import estimate_reliability, find_personal_data
from ledgerlake.llm.secrets import BASE_RULES, RULES, SecretRule, scan_history
from ledgerlake.llm.spans import pattern_spans
from ledgerlake.session import new_run_database


def spans(rows):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}


def test_pattern_spans_count_code_points(spark):
    texts = ["é12 345é6", "77", "", "none", "9" * 50 + " 😀 88"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", pattern_spans(F.col("text"), "[0-9]+", lambda m: F.char_length(m) > 1).alias("s")).collect()
    for r in rows:
        assert [tuple(s) for s in r.s] == [m.span() for m in re.finditer("[0-9]+", texts[r.i]) if len(m[0]) > 1]


def test_secrets_by_rule(spark):
    texts = ['é Password: "abcdefghijkl" token=short', "password: token: abcdefghijklmnop", "AKIAABCDEFGHIJKLMN",
             "deadbeefdeadbeef0", "AKIA123 deadbeef", None, "ghp_" + "a" * 36]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = spans(scan_history(docs, f"{new_run_database(spark, 'test_secrets')}.scanned").collect())
    assert got == {0: [("assign", 2, 25)], 1: [], 2: [("access", 0, 18)], 3: [("hex", 0, 17)], 4: [], 5: [],
                   6: [("forge_token", 0, 40), ("hex", 4, 40)]}


def test_long_passwords_in_addresses(spark):
    text = "see https://me:" + "Zx" * 50 + "@host"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = spans(scan_history(docs, f"{new_run_database(spark, 'test_address')}.scanned").collect())
    assert got == {1: [("url_password", 9, 116)]}


def test_texts_without_an_id_are_scanned(spark):
    docs = spark.createDataFrame([(None, "deadbeefdeadbeef"), (None, "AKIAABCDEFGHIJKLMN"), (1, "none")], "doc_id long, text string")
    got = scan_history(docs, f"{new_run_database(spark, 'test_no_id')}.scanned").collect()
    assert sorted(s.kind for r in got for s in r.spans) == ["access", "hex"]


def test_ledger_scans_only_unseen_pairs(spark):
    ledger = f"{new_run_database(spark, 'test_ledger')}.scanned"
    docs = spark.createDataFrame([(i, "deadbeefdeadbeef" if i % 2 else f"text {i % 4}") for i in range(40)],
                                 "doc_id long, text string")
    size = lambda: spark.table(ledger).count()
    assert sum(map(len, spans(scan_history(docs, ledger).collect()).values())) == 20
    assert size() == 3 * len(RULES)
    scan_history(docs.unionAll(spark.createDataFrame([(99, "new")], docs.schema)), ledger)
    assert size() == 4 * len(RULES)
    newer = (*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{8,}", 8, version=2))
    assert spans(scan_history(docs, ledger, newer).collect())[1] == [("hex", 0, 16)]
    assert size() == 4 * len(RULES) + 3
    assert scan_history(docs.limit(0), ledger).count() == 0


def test_personal_data(spark):
    texts = ["é x@y.com_foo@z.com q@r", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111-1111 1111 but 4111111111111112",
             "+1 (017) 555-7713 and +49 1", None, "call Dr. Emma Stone", "x" * 50_000 + "@"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = spans(find_personal_data(rows).collect())
    base = {i: [s for s in found if s[0] in ("email", "ip", "card", "phone")] for i, found in got.items()}
    assert base == {0: [("email", 2, 9), ("email", 9, 19)], 1: [("ip", 0, 7), ("ip", 8, 15)], 2: [("card", 0, 19)],
                    3: [("phone", 0, 17)], 4: [], 5: [], 6: []}
    assert find_personal_data(rows.limit(0)).count() == 0


def test_very_long_matches(spark):
    """Digits with and without spaces, and an address of very many parts."""
    texts = ["1 " * 200_000, "7" * 400_000, "a@" + "b." * 20_000 + "c", "x " + "4111 1111 1111 1111"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = spans(find_personal_data(rows).collect())
    assert got == {0: [], 1: [], 2: [("email", 0, len(texts[2]))], 3: [("card", 2, 21)]}


ANNOUNCED = ["please call phone 555-301-9284", "ssn 219-09-9134", "write to Dr. Emma Stone", "fax (555) 204-3318 now"]
OTHERS = ["account 4111 1111 1111 1112", "card 5500-0000-0000-0005", "order 555-301-9284", "we saw 555-301-9284", "ssn 000-12-3456",
          "invoice 219-09-9134"]


@pytest.mark.parametrize("more", [[], ["card 4111 1111 1111 1112"] * 600, ["see 555-301-9284"] * 600,
                                  ["mail a@b.com or call +1 (017) 555-7713"] * 600, ["phone 555-301-9284"] * 600])
def test_announced_numbers_count_and_failed_checksums_do_not(spark, more):
    """The verdicts on proposals are the same whatever else the corpus holds."""
    texts = ANNOUNCED + OTHERS + more
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = spans(find_personal_data(rows).where("doc_id < 10").collect())
    assert [len(got[i]) for i in range(10)] == [1] * 4 + [0] * 6


def test_reliable_labelers_decide():
    """Two labelers agree on 1,000 spans each way; the third votes at random."""
    patterns = {(1, 1, 1): 500, (1, 1, -1): 500, (-1, -1, 1): 500, (-1, -1, -1): 500, (1, 1, 0): 5}
    belief = estimate_reliability(patterns)
    assert belief[1, 1, -1] > 0.95 and belief[-1, -1, 1] < 0.05

"""Accounts linked by shared addresses, on made-up checks and on the stored log."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from ledgerlake.functions.text import string_under
from ledgerlake.operators.groups import linked_groups
from ledgerlake.plans.checks import linked_accounts, linked_accounts_job
from ledgerlake.sources.schemas import LOG_CHECK_USER
from ledgerlake.sources.tables import read_table

from .conftest import data_root


def groups_of(pairs):
    """Brute force: every member with its group's smallest member and size."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for member, value in pairs:
        if member is not None and value is not None:
            a, b = root(("m", member)), root(("v", value))
            parent[a] = b
    members = defaultdict(list)
    for kind, x in list(parent):
        if kind == "m":
            members[root((kind, x))].append(x)
    return {(x, min(group), len(group)) for group in members.values() if len(group) > 1 for x in group}


@pytest.mark.parametrize("pairs", [
    [],
    [(1, None), (None, "a"), (1, "a"), (2, "b")],
    [(i, f"{(i + k) // 2}") for i in range(60) for k in (0, 1)],                     # one long chain
    [(i, "everyone") for i in range(500)] + [(7, f"own {i}") for i in range(300)],    # a hot value and a hot member
    [(random.Random(i).randrange(400), f"{random.Random(-i).randrange(500)}") for i in range(1, 420)],
], ids=["empty", "alone", "chain", "hot", "random"])
def test_groups_equal_brute_force(spark, pairs):
    got = linked_groups(spark.createDataFrame(pairs * 2, "who bigint, what string"), "who", "what")
    assert got.columns == ["who", "group_id", "members"]
    assert Counter(map(tuple, got.collect())) == Counter(groups_of(pairs))


@pytest.mark.parametrize("text, want", [
    ('{"ip": "1.2.3.4"}', b"1.2.3.4"), (' {"\\u0069p":"\\u0031.2.3.4", "x": {"ip": "5"}}\n', b"1.2.3.4"),
    ('{"ip": ""}', b""), ('{"ip": "\\ud83d\\ude00"}', "😀".encode()), ('{"ip": "\\ud800"}', b"\xed\xa0\x80"),
    ('{"ip": 1}', None), ('{"ip": null}', None), ('{"ip": ["1"]}', None), ('{"x": {"ip": "1"}}', None), ('"ip"', None),
    ('["ip", "1"]', None), ('{"ip": "1"} x', None), ('{"ip": "1"', None), ('{"ip": "1", "ip": "1"}', None),
    ('{"ip": "1", "x": [{"k": 1, "k": 1}]}', None), ('{"ip": "1", "x": NaN}', None), ("", None)])
def test_address_in_a_request(text, want):
    assert string_under(text, "ip") == want


def test_address_in_a_very_deep_request():
    deep = '{"ip":' * 2 + '"inner"' + "}," + '"x":' + "[" * 100_000 + "]" * 100_000
    assert string_under(deep + "}", "ip") is None
    assert string_under(deep.replace('{"ip":', '{"y":', 1) + ', "ip" : "\\u0031"}', "ip") == b"1"
    assert string_under(deep + ', "ip": "1"}', "ip") is None


def test_only_readable_requests_link(spark):
    check = lambda user, payload: (dt.datetime(2024, 1, 1), user, 1, payload, None, 0)
    rows = [check(3, '{"ip": "a"}'), check(2, '{"ip": "\\u0061"}'), check(None, '{"ip": "a"}'), check(None, '{"ip": "b"}'),
            check(2, '{"ip": "b"}'), check(9, '{"ip": "b"}'), check(5, '{"ip": "a"'), check(6, '{"ip": "A"}'), check(7, None)]
    got = linked_accounts(spark.createDataFrame(rows, LOG_CHECK_USER))
    assert {tuple(r) for r in got.collect()} == {(2, 2, 3), (3, 2, 3), (9, 2, 3)}


def test_stored_log(spark):
    """Few accounts share an address there, so the largest table is needed."""
    tables, pairs = str(data_root() / "sf0.1"), []
    for row in read_table(spark, tables, "log_check_user").select("id_user", "incoming_params").collect():
        try:
            found = json.loads(row[1] or "", object_pairs_hook=lambda p: dict(p) if len(dict(p)) == len(p) else 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        ip = found.get("ip") if isinstance(found, dict) else None
        pairs.append((row[0], ip if isinstance(ip, str) else None))
    want = groups_of(pairs)
    assert want and Counter(map(tuple, linked_accounts_job(spark, tables).collect())) == Counter(want)

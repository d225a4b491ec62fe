"""Exact and near deduplication against brute force."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from ledgerlake.llm import near_dedup
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def word_runs(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(nodes, links):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def test_equal_texts_keep_the_longest_then_the_first(corpus, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    want = {i: (min(rows)[1], len(rows), min(rows)[1] == i, hashlib.sha256(text.encode()).hexdigest())
            for text, rows in groups.items() for _, i in rows}
    for tracked in (8192, 16):  # with few counters most groups take the ordinary way
        got = duplicate_groups(corpus, top=min(1000, tracked), tracked=tracked).collect()
        assert len(got) == len(texts) and {r[0]: tuple(r)[1:] for r in got} == want
    left = drop_exact_duplicates(corpus)
    assert left.columns == corpus.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, w in want.items() if w[2])


def test_repeated_rows_leave_one(corpus):
    assert drop_exact_duplicates(corpus.unionAll(corpus)).count() == drop_exact_duplicates(corpus).count()


def test_null_and_repeated_ids_lose_no_text(spark):
    rows = [(None, "one two three"), (None, "four five six"), (None, "four five six"), (7, "seven eight"), (7, "nine ten"),
            (8, "eleven")]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    want = sorted(set(rows), key=str)
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        left = drop(docs)
        assert left.columns == docs.columns and sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == want
    assert sorted(((r.doc_id, r.text) for r in mix_sources(docs).collect()), key=str) == sorted(rows, key=str)


def test_columns_may_have_any_name(spark):
    """Repeated ids, and columns named like those that the operators add."""
    names = ["_digest", "_row", "_copies", "_copy", "_number", "_id"]
    docs = spark.createDataFrame([(1, "one two", "s", *names), (1, "three", "s", *names), (None, "four", "s", *names)],
                                 f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in names)}")
    for run in (drop_exact_duplicates, drop_near_duplicates, mix_sources):
        left = run(docs)
        assert left.columns == docs.columns and normalised(left) == normalised(docs)


def normalised(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def test_near_duplicates_equal_brute_force(corpus, texts):
    for width in (4, 5):
        sets = {i: word_runs(text, width) for i, text in texts.items()}
        links = [(a, b) for a, b in itertools.combinations(sets, 2)
                 if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        lowest = smallest_reachable(sets, links)
        got = near_duplicate_groups(corpus, width=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
            i: (len(s), lowest[i], lowest[i] == i) for i, s in sets.items()}
    left = drop_near_duplicates(corpus)
    assert left.columns == corpus.columns and left.count() == len(set(lowest.values()))


def test_texts_linked_with_few_of_a_crowd_are_found(spark, monkeypatch):
    """Variants of one made-up text, many of them only just similar enough to a few others."""
    monkeypatch.setattr(near_dedup, "PASSES", ((1, 1, 1),))
    rng, texts = random.Random(8), {}
    for i in range(500):
        words = [f"w{n}" for n in range(120)]
        for at in rng.sample(range(120), rng.randint(1, 6)):
            words[at] = f"x{rng.randint(0, 3)}"
        texts[i] = " ".join(words)
    sets = {i: word_runs(text, 4) for i, text in texts.items()}
    lowest = smallest_reachable(sets, [(a, b) for a, b in itertools.combinations(sets, 2)
                                       if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    assert len(set(lowest.values())) > 1
    got = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: r.component_id for r in got} == lowest


def test_empty_tables(corpus):
    none = corpus.limit(0)
    assert drop_exact_duplicates(none).count() == 0 and drop_near_duplicates(none).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(1, 2), (2, 1), (3, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    lowest = smallest_reachable({n for link in links for n in link} - {3}, links[:-1])
    assert sorted(map(tuple, got)) == sorted(lowest.items())

"""Sharding, mixing, packing and quality rules on made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import packing
from ledgerlake.llm.mixing import mix_sources, plan_mix, source_targets
from ledgerlake.llm.packing import bucket_bounds, pack_documents
from ledgerlake.llm.quality_rules import RULES, first_rejection, judge_documents
from ledgerlake.llm.sharding import shard_of, write_shuffled_shards
from ledgerlake.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_hold_every_record_once_in_a_repeatable_random_order(spark, corpus):
    runs = [write_shuffled_shards(rows, f"{new_run_dir(spark, 'test-shards')}/rows", 3, bucket_bytes=20_000).collect()
            for rows in (corpus, corpus.repartition(2))]
    assert sorted(map(repr, runs[0])) == sorted(map(repr, runs[1]))
    assert sorted(repr(r.record) for r in runs[0]) == sorted(map(repr, corpus.collect()))
    slots = defaultdict(dict)
    for r in runs[0]:
        slots[r.shard][r.slot] = r.record.doc_id
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    order = [slots[0][i] for i in range(len(slots[0]))]
    assert order != sorted(order)
    assert write_shuffled_shards(corpus.limit(0), f"{new_run_dir(spark, 'test-shards')}/rows").count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(5000).select(shard_of(F.col("id"), 8, 1).alias("a"), shard_of(F.col("id"), 9, 1).alias("b"))
    changed = moved.where("a <> b").collect()
    assert {r.b for r in changed} == {8} and 400 < len(changed) < 720


def test_targets_share_all_words_within_limits(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 2.0), ("c", 0, 3.0), (None, 90, 1.0)],
                                    "source string, source_size long, weight double")
    got = {r.source: r.target for r in source_targets(sources).collect()}
    assert got == {"a": 30.0, "c": 0.0, None: 270.0, "b": 800.0}


def test_mix_comes_near_its_targets(corpus, texts):
    plan = plan_mix(corpus).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, plan_mix(corpus.repartition(3)).collect()))
    source = {r.doc_id: r.source for r in corpus.collect()}
    taken, rows = Counter(), {}
    for r in plan:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.taken
        rows[source[r.doc_id]] = (r.target, max(r.size, rows.get(source[r.doc_id], (0, 0))[1]))
    assert all(abs(taken[s] - target) <= largest for s, (target, largest) in rows.items())
    mixed = Counter(r.doc_id for r in mix_sources(corpus).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in plan if r.taken})
    assert mix_sources(corpus.limit(0)).count() == 0


def test_bucket_bounds_are_the_best():
    counts = np.array([0, 5, 1, 0, 7, 2, 0, 0, 3])
    padding = lambda bounds: sum(n * (min(b for b in bounds if b >= length) - length) for length, n in enumerate(counts) if n)
    best = min(padding((a, b, 8)) for a in range(1, 8) for b in range(1, 8))
    assert padding(bucket_bounds(counts, 3)) == best
    assert bucket_bounds(np.zeros(5, int), 3) == [0]


def test_batches_hold_whole_texts_within_the_budget(corpus, texts):
    rows = pack_documents(corpus, max_length=64, token_budget=256, buckets=4).collect()
    pieces, batches = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r.text
        batches[r.batch].append(r)
        assert r.length == len(WORD.findall(r.text)) <= r.padded_length <= 64
    assert {i: "".join(p[n] for n in range(len(p))) for i, p in pieces.items()} == texts
    for batch in batches.values():
        assert sum(r.padded_length for r in batch) <= 256 and sorted(r.slot for r in batch) == list(range(len(batch)))
    assert pack_documents(corpus.limit(0)).count() == 0


def measures(text):
    words, runs, inside = WORD.findall(text), defaultdict(list), set()
    for i in range(len(words) - 7):
        runs[tuple(words[i:i + 8])].append(i)
    for starts in runs.values():
        if len(starts) > 1:
            inside.update(i + k for i in starts for k in range(8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(inside))


def test_many_empty_texts_are_dealt_over_several_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "PART_BATCHES", 1)
    docs = spark.createDataFrame([(i, "" if i else "a b c d") for i in range(200)], "doc_id long, text string")
    rows = pack_documents(docs, max_length=8, token_budget=8).where("length = 0").collect()
    assert len(rows) == 199 and len({r.batch.split("-")[1] for r in rows}) > 1


def test_text_measures_equal_brute_force(spark):
    texts = ["a b c d e f g h a b c d e f g h i", "x " * 30, "é#\n é# \n\né#\n|\x0b|", "one two\n" * 5, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in judge_documents(docs).collect():
        assert tuple(r)[1:7] == measures(texts[r.doc_id] or "")


def test_rule_order_never_changes_a_verdict(spark, stored):
    documents, labels = stored
    judged = judge_documents(documents)
    text = judged.join(documents.select("doc_id", "text"), "doc_id")
    for rules in (RULES, RULES[::-1]):
        other = text.withColumn("other", first_rejection(list(rules)))
        assert other.where("(other IS NULL) <> (rejected_by IS NULL)").count() == 0
    found = judged.join(labels, "doc_id").where("n_words >= 20").groupBy("quality").agg(
        F.avg(F.col("rejected_by").isNull().cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in found}
    assert kept[1] > 0.99 and kept[0] < 0.1

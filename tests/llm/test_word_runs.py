"""Runs of repeated words against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.word_runs import collapsed_text, repeated_runs, runs_of


def runs_by_hand(words, powers, least):
    """Every stretch of each period that cannot be extended, kept for its smallest period."""
    found = {}
    for period in range(1, len(words) // powers + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, powers * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_words(rng):
    words = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
        words += part * rng.choice((1, 1, 3, 4, 5, 9)) + part[:rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("powers, least", [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_brute_force(powers, least):
    rng = random.Random(powers)
    for words in [made_words(rng) for _ in range(400)] + [["a"] * 3000, list("ab") * 40 + ["a"] * 50, ["a"], list("abcd")]:
        codes = np.unique(words, return_inverse=True)[1]
        assert runs_of(codes, powers, least) == runs_by_hand(words, powers, least), words


def test_texts_with_and_without_runs(spark):
    rng = random.Random(4)
    texts = [" ".join(made_words(rng)) for _ in range(200)]
    texts += [None, "", " \n", "one", "x " * 20_000, "é \t" * 6 + "é é\x0cÉ", " ".join(str(i) for i in range(300)) * 2,
              " ".join(f"w{i % 5000}" for i in range(20_500))]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    got = repeated_runs(docs.repartition(3)).select("doc_id", "runs", collapsed_text(F.col("words"), F.col("kept"))).collect()
    assert len(got) == len(texts)
    for i, runs, left in got:
        words = [w for w in (texts[i] or "").replace("\t", " ").replace("\n", " ").replace("\x0c", " ").split(" ") if w]
        want = runs_by_hand(words, 4, 6) if len(words) < 15_000 else [(0, len(words), 1 if words[0] == "x" else 5000)]
        assert [tuple(r) for r in runs] == want
        dropped = {n for start, length, period in want for n in range(start + period, start + length)}
        assert left == " ".join(w for n, w in enumerate(words) if n not in dropped)
    assert repeated_runs(docs.limit(0)).count() == 0

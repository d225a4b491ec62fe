"""Runs in texts: stretches of words that repeat with a fixed period, such as looping output.

Suffixes of a text that start with the same words form a tree of intervals.  Two places are a maximal
pair when the words from there on agree for as long as possible and the words to their left differ.
Where the agreement is long against the distance of the two places, the pair is a run: it starts at
the first place, its period is the distance, and it ends where the agreement ends.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import words_of

#: Words that are searched at once; a longer text is searched alone.
SLICE_WORDS = 1 << 17
RUNS = "array<struct<start:long,length:long,period:long>>"
SPANS = "array<struct<start:long,end:long>>"


def may_repeat(words: np.ndarray, text: np.ndarray, texts: int, powers: int, gram: int) -> np.ndarray:
    """Which texts can hold a run of ``powers`` periods or more and more than ``gram`` words.

    In a run of period ``p``, each of at least ``(powers - 1) * p - gram + 1`` places sees its next
    ``gram`` words again within ``p`` words.  A text without enough such places has no run.
    """
    count = len(words) - gram + 1
    if count < 2:
        return np.zeros(texts, bool)
    key = words[:count].astype(np.uint64)
    with np.errstate(over="ignore"):
        for i in range(1, gram):
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[i:i + count].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    again = (key[order[1:]] == key[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    distance, owner = (order[1:] - order[:-1])[again], text[order[:-1][again]]
    by_text = np.lexsort((distance, owner))
    distance, owner = distance[by_text], owner[by_text]
    within = np.arange(1, len(owner) + 1) - np.searchsorted(owner, owner)
    found = np.zeros(texts, bool)
    found[owner[within >= (powers - 1) * distance - gram + 1]] = True
    return found


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many words each shares with the one before, by doubling ranks."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    levels, size = [rank], len(words)
    while rank.max() < size - 1:
        width = 1 << len(levels) - 1
        after = np.zeros(size, np.int64)
        after[:max(0, size - width)] = rank[width:] + 1
        rank = np.unique(rank * (size + 1) + after, return_inverse=True)[1]
        levels.append(rank)
    order = np.argsort(rank)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(size, np.int64)
    for level in reversed(range(len(levels))):
        inside = np.maximum(a, b) + (1 << level) <= size
        same = np.flatnonzero(inside)[levels[level][a[inside]] == levels[level][b[inside]]]
        for moved in (a, b, shared[1:]):
            moved[same] += 1 << level
    return order, shared


class Interval:
    """Places whose suffixes share a prefix.  ``left`` is the word before all of them, or None if they differ."""

    __slots__ = ("places", "left")

    def __init__(self, place: int, left: int):
        self.places, self.left = [place], left


def maximal_pairs(order: np.ndarray, shared: np.ndarray, words: np.ndarray, powers: int,
                  least: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the maximal pairs that make runs, from the interval tree bottom up.

    Places of one left word form no maximal pair with each other, so intervals of the same single left
    word are joined without a search.  A place's partner at the smallest period is its neighbour.
    """
    before = np.append(-1, words[:-1]).tolist()

    def joined(a: Interval, b: Interval, agree: int) -> Iterator[tuple[int, int, int]]:
        """Put the smaller interval ``b`` into ``a``."""
        reach = agree // (powers - 1)
        differ = a.left is None or a.left != b.left
        for place in b.places:
            at = bisect_left(a.places, place)
            if differ:
                for other in a.places[max(0, at - 1):at + 1]:
                    period = abs(other - place)
                    if period <= reach and period + agree >= least and before[other] != before[place]:
                        yield min(place, other), max(place, other) + agree, period
        if a.places[-1] < b.places[0]:
            a.places += b.places
        elif len(b.places) * 8 < len(a.places):
            for place in b.places:
                insort(a.places, place)
        else:
            a.places = sorted(a.places + b.places)
        if differ:
            a.left = None

    shortest = -(-least * (powers - 1) // powers)  # runs agree with themselves one period on for this long
    open_intervals: list[tuple[int, Interval]] = []
    for place, agree in zip(order.tolist(), np.append(shared[1:], 0).tolist(), strict=True):
        if agree < shortest:
            agree = 0
            if not open_intervals:
                continue
        interval = Interval(place, before[place])
        while open_intervals and open_intervals[-1][0] >= agree:
            depth, other = open_intervals.pop()
            if len(other.places) < len(interval.places):
                other, interval = interval, other
            yield from joined(other, interval, depth)
            interval = other
        if agree:
            open_intervals.append((agree, interval))


def runs_of(words: np.ndarray, powers: int, least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of a sequence of word codes, in order."""
    found: dict[tuple[int, int], int] = {}
    for start, end, period in maximal_pairs(*sorted_suffixes(words), words, powers, least):
        found[start, end] = min(period, found.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def kept_spans(runs: list[tuple[int, int, int]], words: int) -> list[tuple[int, int]]:
    """The words left when every run keeps only its first period, as spans."""
    spans, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if start > at:
            spans.append((at, start))
        at = max(at, end)
    return spans + [(at, words)] if at < words else spans


def _searched(powers: int, least: int) -> Column:
    """The Arrow function from lists of words to their runs and kept spans."""
    least = max(least, powers)
    gram = min(4, -(-least * (powers - 1) // powers))  # a run agrees with itself, one period on, for longer

    def search(words: pa.ListArray) -> list[dict]:
        sizes = np.diff(words.offsets.to_numpy())
        codes = pc.dictionary_encode(words.flatten()).indices.to_numpy().astype(np.int64)
        wanted = may_repeat(codes, np.repeat(np.arange(len(sizes)), sizes), len(sizes), powers, gram)
        found = []
        for end, size, may in zip(np.cumsum(sizes).tolist(), sizes.tolist(), wanted, strict=True):
            runs = runs_of(codes[end - size:end], powers, least) if may else []
            found.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
                          "kept": [{"start": a, "end": b} for a, b in kept_spans(runs, size)]})
        return found

    fields = lambda *names: pa.list_(pa.struct([(name, pa.int64()) for name in names]))
    kind = pa.struct([("runs", fields("start", "length", "period")), ("kept", fields("start", "end"))])

    @F.arrow_udf(f"runs {RUNS}, kept {SPANS}")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            offsets, at, parts = words.offsets.to_numpy(), 0, []
            while at < len(words):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_WORDS, "right")) - 1)
                parts += search(words.slice(at, end - at))
                at = end
            yield pa.array(parts, kind)

    return run


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", powers: int = 4,
                  least: int = 6) -> DataFrame:
    """One row per input row: ``doc_id``, its ``words``, their ``runs`` by start and period, and the spans ``kept``.

    A run is a stretch of at least ``least`` words and ``powers`` times its smallest period that cannot be
    extended.  ``kept`` spans what is left when every run keeps its first period only.  Places are word
    numbers from 0, ends exclusive; words are runs of anything but ASCII white space, compared exactly.
    Null texts and texts without words have no runs and nothing to keep; repeated rows agree; an empty
    table gives an empty result.
    """
    if powers < 2:
        raise ValueError("a run has at least two periods")
    words = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    found = words.withColumn("found", _searched(powers, least)("words"))
    return found.select("doc_id", "words", "found.runs", "found.kept")


def collapsed_text(words: Column, kept: Column) -> Column:
    """The words in the spans ``kept``, joined by single spaces."""
    parts = F.transform(kept, lambda s: F.slice(words, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.flatten(parts), " ")

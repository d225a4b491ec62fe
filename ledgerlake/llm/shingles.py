"""Word-shingle sets of texts as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlake.llm.learning import text_slices

MAX_POWER = 1 << 12

_rng = np.random.default_rng(20)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTER = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_LETTER[_SPACE] = 0
with np.errstate(over="ignore"):
    _POWER = np.cumprod(np.full(MAX_POWER, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_PLACE = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashed(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of the texts that lie one after another in ``data``."""
    space = _SPACE[data]
    after_space = np.empty_like(space)
    after_space[1:], after_space[:1] = space[:-1], True
    after_space[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(after_space & ~space)
    if not len(starts):
        return [np.empty(0, np.uint64)] * (len(offsets) - 1)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
        np.concatenate([np.zeros(starts[0], np.int64),
                        np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    letters = _LETTER[data] * (_POWER[place % MAX_POWER] + (place // MAX_POWER).astype(np.uint64))
    words = mixed(np.add.reduceat(letters, starts))
    first = np.searchsorted(starts, offsets)
    count = len(words) - width + 1
    runs = mixed(sum(words[i:i + count] * _PLACE[i] for i in range(width))) if count > 0 else words[:0]
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        elif b > a:  # too short for a shingle: the whole sequence, told apart by its length
            sets.append(mixed((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of consecutive texts, a slice at a time, with the place of each slice.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text with fewer
    words than ``width`` has its whole word sequence as its one shingle; without words its set is
    empty, as for null.
    """
    with np.errstate(over="ignore"):
        for at, data, offsets in text_slices(texts):
            yield at, _hashed(data, offsets, width)

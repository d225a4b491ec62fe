"""What the byte-level models share: held-out rows, the optimiser, and texts as byte windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text bytes that a model works on at once; bounds the working memory.
SLICE_BYTES = 1 << 18


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, fixed by the id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


class Adam:
    """Adaptive moment estimation over a dict of arrays, updated in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.step), self.square[k] / (1 - 0.999 ** self.step)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def byte_windows(data: np.ndarray, offsets: np.ndarray, length: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``length`` bytes, ``step`` apart, that cover the texts, and the text each belongs to.

    Windows end in zero bytes where their text ends.  An empty text has no window.
    """
    sizes = np.diff(offsets)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - length) // step)), 0)
    owner = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = (offsets[:-1][owner] + number * step)[:, None] + np.arange(length)
    inside = at < offsets[1:][owner][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)] if len(data) else 0, 0).astype(np.uint8), owner


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as UTF-8: the place of each slice's first text, its bytes and its offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, with their offsets."""
    return np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)

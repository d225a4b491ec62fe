"""A document quality classifier: a convolutional network over bytes.

Learned filters slide over overlapping chunks that cover the whole text.  Each chunk keeps the
strongest response of every filter; the mean and the maximum over the chunks are combined into
one probability.  Trained with numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, uniform
from ledgerlake.llm.learning import Adam, byte_windows, held_out, joined, text_slices

#: Labelled documents per class for training, and the longest passage taken of each, in characters.
EXAMPLES, PASSAGE_CHARS = 1500, 4000
FILTERS, WIDTH, HIDDEN = 16, 6, 16
#: Chunks overlap by one filter width less one byte, so that no position is missed.
CHUNK = 256
STEP = CHUNK - WIDTH + 1
GOOD = 0.7


class QualityNet:
    """Filters as one table of responses per byte value and place, and a small layer over the pooled ones."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"filters": draw(WIDTH, 256, FILTERS, scale=0.3), "shift": np.zeros(FILTERS, np.float32),
                        "inner": draw(2 * FILTERS, HIDDEN, scale=0.2), "inner_shift": np.zeros(HIDDEN, np.float32),
                        "outer": draw(HIDDEN, scale=0.2), "outer_shift": np.zeros(1, np.float32)}

    def chunks(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of every filter in each chunk, and where it was."""
        size = windows.shape[1] - WIDTH + 1
        responses = self.weights["filters"][0].take(windows[:, :size], axis=0)
        for place in range(1, WIDTH):
            responses += self.weights["filters"][place].take(windows[:, place:place + size], axis=0)
        at = responses.argmax(axis=1) if places else None
        return np.tanh(responses.max(axis=1) + self.weights["shift"]), at

    def combine(self, pooled: np.ndarray, owner: np.ndarray, texts: int) -> dict[str, np.ndarray]:
        """Pooled chunk responses to one probability per text; ``owner`` is in ascending order."""
        count = np.bincount(owner, minlength=texts)
        mean, most = np.zeros((texts, FILTERS), np.float32), np.zeros((texts, FILTERS), np.float32)
        if len(owner):
            starts, full = np.flatnonzero(np.diff(owner, prepend=-1)), np.flatnonzero(count)
            mean[full] = np.add.reduceat(pooled, starts, axis=0) / count[full, None]
            most[full] = np.maximum.reduceat(pooled, starts, axis=0)
        features = np.concatenate([mean, most], axis=1)
        hidden = np.tanh(features @ self.weights["inner"] + self.weights["inner_shift"])
        score = 1 / (1 + np.exp(-(hidden @ self.weights["outer"] + self.weights["outer_shift"])))
        return {"count": count, "most": most, "features": features, "hidden": hidden, "score": score}

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality for every text; an empty text has its own constant one."""
        windows, owner = byte_windows(data, offsets, CHUNK, STEP)
        pooled = [self.chunks(windows[at:at + 64])[0] for at in range(0, len(windows), 64)]
        return self.combine(np.concatenate(pooled) if pooled else np.empty((0, FILTERS), np.float32),
                            owner, len(offsets) - 1)["score"]

    def train_step(self, windows: np.ndarray, owner: np.ndarray, labels: np.ndarray, optimiser: Adam) -> float:
        """One gradient step on whole texts; returns the mean loss."""
        pooled, at = self.chunks(windows, places=True)
        out = self.combine(pooled, owner, len(labels))
        error = ((out["score"] - labels) / len(labels)).astype(np.float32)
        on_hidden = error[:, None] * self.weights["outer"] * (1 - out["hidden"] ** 2)
        on_features = on_hidden @ self.weights["inner"].T
        highest = pooled == out["most"][owner]
        on_pooled = (on_features[owner, :FILTERS] / out["count"][owner, None]
                     + on_features[owner, FILTERS:] * highest) * (1 - pooled ** 2)
        on_filters = np.zeros_like(self.weights["filters"])
        for place in range(WIDTH):
            seen = np.take_along_axis(windows, at + place, axis=1)
            np.add.at(on_filters[place], (seen, np.arange(FILTERS)), on_pooled)
        optimiser.update({
            "filters": on_filters, "shift": on_pooled.sum(axis=0), "inner": out["features"].T @ on_hidden,
            "inner_shift": on_hidden.sum(axis=0), "outer": out["hidden"].T @ error, "outer_shift": error.sum(keepdims=True)})
        return float(-np.log(np.where(labels == 1, out["score"], 1 - out["score"]) + 1e-9).mean())


def train_quality_net(examples: list[tuple[str, int]], steps: int = 700, batch: int = 32, seed: int = 0) -> QualityNet:
    """Fit the network to (text, quality) pairs, half of each batch from either class.

    The same pairs in the same order give the same network.
    """
    net, rng = QualityNet(seed), np.random.default_rng(seed)
    texts, labels = [text.encode() for text, _ in examples], np.array([label for _, label in examples], np.float32)
    classes = [rows for rows in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)) if len(rows)]
    optimiser = Adam(net.weights, 0.01)
    for step in range(steps if classes else 0):
        optimiser.rate = 0.01 * (1 - step / steps)
        rows = np.concatenate([rng.choice(of, batch // len(classes)) for of in classes])
        windows, owner = byte_windows(*joined([texts[i] for i in rows]), CHUNK, STEP)
        if len(windows):
            net.train_step(windows, owner, labels[rows], optimiser)
    return net


def labelled_examples(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES, seed: int = 6) -> list[tuple[str, int]]:
    """At most about ``per_class`` labelled documents of each quality, none of the held-out quarter."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").cast("int").alias("quality")).distinct())
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    share = F.when(F.col("quality") == 1, per_class / counts.get(1, 1)).otherwise(per_class / counts.get(0, 1))
    start = F.floor(uniform(seed + 1, F.col("doc_id"))
                    * F.greatest(F.char_length("text") - PASSAGE_CHARS, F.lit(0))).cast("int") + 1
    # about two times per_class ids, so the texts stay where they are
    chosen = F.broadcast(known.where(uniform(seed, F.col("doc_id")) < share))
    rows = docs.join(chosen, "doc_id").select(
        "doc_id", F.coalesce(F.substring("text", start, F.lit(PASSAGE_CHARS)), F.lit("")).alias("text"), "quality")
    return [(row["text"], row["quality"]) for row in sorted(rows.collect())]


def _scorer(net: QualityNet) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                scores = net.documents(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(scores)),
                                                  pa.array(scores.astype(float))], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``, the probability that its quality is 1.

    ``labels`` (``doc_id``, ``quality`` of 0 or 1) marks some documents; those outside the held-out
    quarter train the network.  Null texts count as empty and get the same score as empty ones;
    repeated texts agree.  Without any label the network is untrained and scores mean nothing.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    net = train_quality_net(labelled_examples(texts, labels))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scorer(net), f"doc_id {kind}, score double")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the ``labels`` of three quarters of them."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scores = score_quality(read_documents(spark, tables_dir), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))

"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows from both sides, labels every byte position, and the
document's probabilities are the mean over all its positions.  It is trained with numpy by
backpropagation through time on a bounded sample of labelled passages.  To filter a corpus, generated
passages without any language are added, so that the network also tells how much of a text is noise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, staged, uniform, with_row_key, without
from ledgerlake.llm.learning import Adam, byte_windows, held_out, joined, text_slices

#: Labelled passages per language that the network is trained on, and their length in characters.
PASSAGES, PASSAGE_CHARS = 400, 512
HIDDEN, WINDOW, TRAIN_WINDOW = 8, 128, 64
#: Windows that are read side by side; their states stay in the processor's cache.
SIDE_BY_SIDE = 512
UNKNOWN = "und"
#: The label for noise of a network that knows it.  It is always the last one.
NOISE = "noise"
#: A text is noise from this share of its bytes on, or from the share that all but one in a thousand
#: labelled passages and their first words stay below, if that is higher.
LEAST_NOISE = 0.5
#: So many more bytes of language are counted for every text, as a few bytes prove little.
BENEFIT_BYTES = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class LanguageNet:
    """Gated recurrent units in both directions with one language distribution per position.

    ``byte`` holds the input weights of every byte value for the update gate, the reset gate and
    the new state.  Byte 0 pads windows: its update gate is shut, so the state passes unchanged.
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.languages, self.hidden = languages, hidden
        self.noise_limit: float | None = None  # None while the network knows languages only
        self.weights = {"byte": draw(2, 256, 3 * hidden, scale=0.3), "state": draw(2, hidden, 3 * hidden, scale=0.3),
                        "out": draw(2, hidden, len(languages), scale=0.3),
                        "bias": np.zeros(len(languages), np.float32)}
        self._shut()

    def _shut(self) -> None:
        self.weights["byte"][:, 0, :self.hidden] = -30

    def _read(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, by direction, position and window; ``keep`` collects what training needs."""
        h, steps = self.hidden, windows.shape[1]
        states = np.zeros((2, steps, len(windows), h), np.float32)
        state = np.zeros((2, len(windows), h), np.float32)
        columns = np.ascontiguousarray(windows.T)
        inputs = np.empty((2, len(windows), 3 * h), np.float32)
        for t in range(steps):
            seen = (columns[t], columns[steps - 1 - t])
            for d in (0, 1):
                self.weights["byte"][d].take(seen[d], axis=0, out=inputs[d], mode="clip")
            inner = state @ self.weights["state"]
            gates = _sigmoid(inputs[..., :2 * h] + inner[..., :2 * h])
            update, reset = gates[..., :h], gates[..., h:]
            new = reset * inner[..., 2 * h:]
            new += inputs[..., 2 * h:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((seen, state, update, reset, new, inner[..., 2 * h:]))
            state = state + update * (new - state)
            states[0, t], states[1, steps - 1 - t] = state
        return states

    def positions(self, windows: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States, and language probabilities by position and window."""
        states = self._read(windows, keep)
        scores = states[0] @ self.weights["out"][0] + states[1] @ self.weights["out"][1] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return states, scores / scores.sum(axis=-1, keepdims=True)

    def train_step(self, windows: np.ndarray, labels: np.ndarray, optimiser: Adam) -> float:
        """One step of backpropagation through time; returns the mean loss per position."""
        h, steps, kept = self.hidden, windows.shape[1], []
        states, found = self.positions(windows, kept)
        real = (windows.T != 0)[..., None]
        wanted = np.eye(len(self.languages), dtype=np.float32)[labels]
        loss = -(np.log(found + 1e-9) * wanted * real).sum() / real.sum()
        error = ((found - wanted) * real / real.sum()).astype(np.float32)
        gradients = {k: np.zeros_like(w) for k, w in self.weights.items()}
        gradients["bias"] = error.sum(axis=(0, 1))
        gradients["out"] = np.einsum("dtbh,tbl->dhl", states, error, optimize=True)
        to_state = np.stack([error @ self.weights["out"][0].T, (error @ self.weights["out"][1].T)[::-1]])
        later = np.zeros_like(kept[0][1])
        for t in reversed(range(steps)):
            seen, state, update, reset, new, inner = kept[t]
            down = later + to_state[:, t]
            on_new = down * update * (1 - new * new)
            on_update = down * (new - state) * update * (1 - update)
            on_reset = on_new * inner * reset * (1 - reset)
            on_inner = np.concatenate([on_update, on_reset, on_new * reset], axis=-1)
            on_input = np.concatenate([on_update, on_reset, on_new], axis=-1)
            gradients["state"] += state.transpose(0, 2, 1) @ on_inner
            for d in (0, 1):
                gradients["byte"][d] += np.eye(256, dtype=np.float32)[seen[d]].T @ on_input[d]
            later = down * (1 - update) + on_inner @ self.weights["state"].transpose(0, 2, 1)
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        optimiser.update({k: g * min(1.0, 1.0 / (norm + 1e-9)) for k, g in gradients.items()})
        self._shut()
        return float(loss)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities over all positions of each text; zeros for an empty text."""
        windows, owner = byte_windows(data, offsets, WINDOW, WINDOW)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for at in range(0, len(windows), SIDE_BY_SIDE):
            part = windows[at:at + SIDE_BY_SIDE]
            found = np.einsum("tbl,tb->bl", self.positions(part)[1], (part.T != 0).astype(np.float32))
            np.add.at(total, owner[at:at + SIDE_BY_SIDE], found)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def noise_passages(count: int = PASSAGES, seed: int = 9) -> list[tuple[str, str]]:
    """Random characters of several alphabets, as in encoded data, with and without spaces."""
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [letters + letters.upper() + digits + "+/", digits + "abcdef", letters + letters.upper() + digits,
                 "".join(map(chr, range(33, 127))), letters.upper() + "234567", "".join(map(chr, range(33, 592)))]
    rng, found = np.random.default_rng(seed), []
    for i in range(count):
        text = rng.choice(list(alphabets[i % len(alphabets)]), PASSAGE_CHARS)
        if i // len(alphabets) % 2:
            text[rng.random(PASSAGE_CHARS) < 1 / rng.integers(5, 40)] = " "
        found.append(("".join(text), NOISE))
    return found


def noise_shares(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of noise in each text, from its label probabilities and length."""
    sizes = np.diff(offsets)
    return found[:, -1] * sizes / (sizes + BENEFIT_BYTES)


def train_language_net(passages: list[tuple[str, str]], tell_noise: bool = False, steps: int = 300, batch: int = 192,
                       seed: int = 0) -> LanguageNet:
    """Fit the network to (text, language) pairs; the same pairs in the same order give the same network.

    With ``tell_noise`` it also learns generated noise.
    """
    languages = sorted({language for _, language in passages}) + [NOISE] * tell_noise
    clean = [text for text, _ in passages]
    passages = passages + (noise_passages() if tell_noise else [])
    net, rng = LanguageNet(languages, seed=seed), np.random.default_rng(seed)
    data, offsets = joined([text.encode() for text, _ in passages])
    windows, owner = byte_windows(data, offsets, TRAIN_WINDOW, TRAIN_WINDOW)
    labels = np.array([languages.index(language) for _, language in passages])[owner]
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    optimiser = Adam(net.weights, 0.01)
    for step in range(steps):
        optimiser.rate = 0.01 * (1 - step / steps) + 0.0005
        rows = np.concatenate([rng.choice(of, -(-batch // len(languages))) for of in by_language if len(of)])
        net.train_step(windows[rows], labels[rows], optimiser)
    if not tell_noise:
        return net
    heads = [" ".join(text.split()[:words]) for text in clean for words in (2, 5, 15)]
    data, offsets = joined([text.encode() for text in clean + heads])
    net.noise_limit = max(LEAST_NOISE, float(np.quantile(noise_shares(net.documents(data, offsets), offsets), 0.999)))
    return net


def labelled_passages(docs: DataFrame, per_language: int = PASSAGES, seed: int = 4) -> list[tuple[str, str]]:
    """About ``per_language`` passages of each language from documents outside the held-out quarter."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, per_language / n)])
    start = F.floor(uniform(seed + 1, F.col("doc_id"))
                    * F.greatest(F.char_length("text") - PASSAGE_CHARS, F.lit(0))).cast("int") + 1
    rows = (known.where(uniform(seed, F.col("doc_id")) < F.try_element_at(share, F.col("lang")))
            .select("doc_id", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("text"), "lang").collect())
    return [(row["text"], row["lang"]) for row in sorted(rows)]


def _labeller(net: LanguageNet) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text")):
                found = net.documents(data, offsets)
                noise = np.zeros(len(found), bool)
                if net.noise_limit is not None:
                    noise = noise_shares(found, offsets) > net.noise_limit
                    found = found[:, :-1] / np.maximum(found[:, :-1].sum(axis=1, keepdims=True), 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(found)), batch.column("letters").slice(at, len(found)),
                     pa.array([net.languages[i] for i in found.argmax(axis=1)]), pa.array(found.max(axis=1)),
                     pa.array(noise)], ["doc_id", "letters", "lang", "score", "noise"])

    return run


def identify_languages(docs: DataFrame, net: LanguageNet | None = None, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang", tell_noise: bool = False) -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score``, its mean probability over the text, and ``noise``.

    With ``tell_noise``, ``noise`` also marks texts in which the network finds no language; ``lang_pred`` is
    then the nearest one.

    Without ``net`` one is trained on ``lang_col`` of the documents outside the held-out quarter.
    Null texts and texts without a letter are ``und`` with score 0 and noise, as is everything when no
    labelled text exists.  Predictions use the text alone, so repeated texts agree.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    if net is None:
        passages = labelled_passages(texts)
        net = train_language_net(passages, tell_noise) if passages else None
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    if net is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.lit(True).alias("noise"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.select("doc_id", "text", letters).mapInArrow(
        _labeller(net), f"doc_id {kind}, letters boolean, lang string, score double, noise boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
                        (~F.col("letters") | F.col("noise")).alias("noise"))


def keep_identified(docs: DataFrame, least_score: float = 0.0, id_col: str = "doc_id") -> DataFrame:
    """The documents in a recognised language, with their own columns.

    Texts without a letter go, and those that the network finds to be noise, such as encoded data;
    with ``least_score`` also those whose language is less sure.  Rows are judged one by one, also where
    ids are null or repeated.
    """
    rows, key = with_row_key(docs, id_col, "text", repeats=True)
    found = identify_languages(rows, id_col=key, tell_noise=True)
    rejected = staged(found.where(F.col("noise") | (F.col("score") < least_score)).select("doc_id"),
                      "language-rejects")
    return without(rows, rejected, key).select(*docs.columns)


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ``documents`` table."""
    found = identify_languages(read_documents(spark, tables_dir))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

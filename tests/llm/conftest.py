"""Small corpora made up for the tests."""

import random

import pytest

from tests.conftest import data_root, spark

DOCUMENTS = "doc_id long, text string, lang string, source string, kept string, keep_id long"


def made_text(rng, words):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words))


def made_corpus():
    """Odd rows, copies and near copies; the last two columns clash with result names."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "Einzeln", "12 34", "a b c", "A  b\nC"]
    for words in (30, 200, 900, 5000):
        text = made_text(rng, words)
        texts += [text, text, text.replace(" ", "\n"), text + " fin", text.upper()]
    hot = made_text(rng, 60)
    texts += [hot] * 60 + [f"{hot} {made_text(rng, 2)}" for _ in range(40)] + [made_text(rng, 40) for _ in range(60)]
    return [(i, text, rng.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 7}" if i % 5 else None, "x", -1)
            for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus(spark):
    return spark.createDataFrame(made_corpus(), DOCUMENTS).repartition(5)


@pytest.fixture(scope="session")
def texts():
    return {row[0]: row[1] or "" for row in made_corpus()}


@pytest.fixture(scope="session")
def stored(spark):
    """The stored documents with their labels."""
    folder = data_root() / "sf0.01"
    return [spark.read.parquet(str(folder / f"{name}.parquet")) for name in ("documents", "labels")]

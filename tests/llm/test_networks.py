"""The byte-level networks: gradients, held-out accuracy and odd rows."""

import base64
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.language_id import (LanguageNet, identify_languages, keep_identified,
                                        train_language_net)
from ledgerlake.llm.learning import byte_windows, held_out, joined
from ledgerlake.llm.quality_net import QualityNet, score_quality


class Keep:
    """Takes the gradients instead of applying them."""

    def update(self, gradients):
        self.gradients = gradients


def check_gradient(net, loss, gradients, name, at, scale=1.0):
    weight = net.weights[name]
    before = weight[at]
    weight[at] = before + 1e-2
    up = loss()
    weight[at] = before - 1e-2
    down = loss()
    weight[at] = before
    assert abs((up - down) / 2e-2 - gradients[name][at] * scale) < 2e-3


def test_backpropagation_through_time_matches_differences():
    net, keep = LanguageNet(["a", "b"], hidden=4), Keep()
    windows, owner = byte_windows(*joined([b"abcabcab", b"xyzx"]), 8, 8)
    loss = lambda: net.train_step(windows, np.array([0, 1])[owner], keep)
    loss()
    gradients = {k: g.copy() for k, g in keep.gradients.items()}
    for name, at in (("byte", (0, 97, 9)), ("byte", (1, 120, 5)), ("state", (0, 1, 2)), ("state", (1, 2, 10)), ("out", (1, 3, 0))):
        check_gradient(net, loss, gradients, name, at)


def test_convolution_gradient_matches_differences():
    net, keep = QualityNet(), Keep()
    windows, owner = byte_windows(*joined([b"good text here", b"#### bad ####"]), 16, 11)
    loss = lambda: net.train_step(windows, owner, np.array([1, 0], np.float32), keep)
    loss()
    gradients = {k: g.copy() for k, g in keep.gradients.items()}
    for name, at in (("filters", (0, 35, 3)), ("shift", (2,)), ("inner", (5, 5)), ("outer", (4,))):
        check_gradient(net, loss, gradients, name, at)


def test_windows_cover_every_byte():
    texts = [b"", b"x", bytes(range(1, 251)) * 3]
    windows, owner = byte_windows(*joined(texts), 100, 95)
    assert list(np.unique(owner)) == [1, 2]
    parts = [row[:95].tobytes() for row in windows[owner == 2][:-1]] + [windows[-1].tobytes()]
    assert b"".join(parts).rstrip(b"\0") == texts[2]


def test_languages_of_held_out_documents(stored):
    documents, _ = stored
    found = identify_languages(documents).join(documents.select("doc_id", "lang"), "doc_id")
    right = found.where(held_out(F.col("doc_id"))).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_noise_goes_and_every_labelled_document_stays(stored):
    """The noise is made up: encoded random bytes and random letters."""
    documents, _ = stored
    rng = random.Random(3)
    noise = [base64.b64encode(rng.randbytes(300)).decode(), rng.randbytes(200).hex(),
             " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=9)) for _ in range(40))]
    rows = documents.sparkSession.createDataFrame([(-1 - i, text) for i, text in enumerate(noise)], "doc_id long, text string")
    left = keep_identified(documents.unionByName(rows, allowMissingColumns=True))
    assert left.where("doc_id < 0").count() == 0
    assert left.count() == documents.count()


def test_rows_are_judged_one_by_one(stored):
    """Letterless rows share their ids, or have none, with good texts made up for the test."""
    documents, _ = stored
    text = documents.where("lang = 'en' AND length(text) > 300").first().text
    rows = documents.sparkSession.createDataFrame([(-1, text), (-1, "12 34"), (None, "56"), (None, text), (None, text)],
                                                  "doc_id long, text string")
    left = keep_identified(documents.unionByName(rows, allowMissingColumns=True))
    assert left.columns == documents.columns and left.count() == documents.count() + 3
    assert {(r.doc_id, r.text) for r in left.where("doc_id < 0 OR doc_id IS NULL").collect()} == {(-1, text), (None, text)}


def test_languages_are_learned_from_labelled_texts_only(monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.language_id.noise_passages", None)
    net = train_language_net([("aaaa", "a"), ("bbbb", "b")], steps=2)
    assert net.languages == ["a", "b"] and net.noise_limit is None


def test_quality_of_held_out_documents(stored):
    documents, labels = stored
    found = score_quality(documents, labels).join(labels, "doc_id").where(held_out(F.col("doc_id")))
    means = {r.quality: r.score for r in found.groupBy("quality").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > 0.85 and means[0] < 0.35


def test_rows_without_text_or_labels(spark, corpus):
    found = {r.doc_id: r for r in identify_languages(corpus).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2, 4))
    assert found[3].lang_pred in ("de", "en")
    unlabelled = corpus.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(unlabelled).collect()} == {"und"}
    assert identify_languages(corpus.limit(0)).count() == 0
    scores = {r.doc_id: r.score for r in score_quality(
        corpus, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores.values())

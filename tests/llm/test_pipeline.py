"""The corpus pipeline over a small corpus, stage by stage."""

import corpus_pipeline
from ledgerlake.llm.common import staged


def test_every_stage_keeps_what_it_should(spark, corpus):
    docs, left = corpus, []
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, ""), "test-pipeline")
        left.append(docs.count())
        if name != "pack_batches":
            assert docs.columns == corpus.columns
    assert left[0] == corpus.count() - 4  # null, empty, blank and the one without a letter
    assert left[0] > left[1] > left[2] and left[4] >= left[3] > 0

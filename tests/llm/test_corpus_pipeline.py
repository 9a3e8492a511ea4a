"""The pipeline's stages keep clean documents and act on the others."""

from __future__ import annotations

import corpus_pipeline
from gridpanel.llm.texts import read


def test_stages(spark, sf01):
    docs = read(spark, sf01, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01).checkpoint()
        assert kept.dtypes == docs.dtypes
        assert 0.7 * docs.count() < kept.count() <= docs.count()
        docs = kept
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert encoded.count() == encoded.where("round_trip").count() == docs.count()

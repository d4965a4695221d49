"""The corpus pipeline's stages, each on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        counts.append(kept.count())
        docs = kept
    toxic, near, passages, mixed = counts[1:]
    assert counts[0] >= toxic >= near >= passages > counts[0] / 2
    assert mixed >= passages
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert tokens.count() == mixed


def test_pipeline_runs_on_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0

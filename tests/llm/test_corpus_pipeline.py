"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import sentence

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rng = random.Random(9)
    a, b, c = (sentence(rng, 200) for _ in range(3))
    texts = [(1, a), (1, a), (None, a), (2, b), (2, a + " end"), (None, c), (None, c), (3, None), (3, None)]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in texts], DOCUMENTS).repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (3, None), (3, None)], key=str)

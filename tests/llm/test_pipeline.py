"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_an_id_stay(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(1, text, "a"), (2, text, "a"), (None, "one of its own kind", "a"), (None, None, None), (3, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, (r for r in docs.collect() if r.doc_id != 2)))
    mix = corpus_pipeline.mixed(spark, docs.filter("source = 'a'"), "")
    assert mix.columns == docs.columns and mix.filter("doc_id is null").count() > 0

"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from costpulse.llm import suffix_dedup


def test_stages_pass_documents_on(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    assert 0 < docs.select("doc_id").distinct().count() <= before


def test_run_packs_the_table(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    assert pieces.count() > 0 and pieces.selectExpr("max(offset + length)").first()[0] <= 2048


def test_cut_documents_carry_their_text_once(spark, small, monkeypatch):
    carried = []
    cut = suffix_dedup.cut_repeats
    monkeypatch.setattr(suffix_dedup, "cut_repeats", lambda docs, keep, **options: carried.extend(keep) or cut(docs, keep=keep, **options))
    passage = "one passage of well over fifty bytes that two documents share "
    rows = [(1, passage, "en", "a", 0), (2, passage + "end", "en", None, 0), (3, None, None, "b", 0), (4, "", "en", "b", 0)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{small}/documents.parquet").schema)
    found = {r.doc_id: r for r in corpus_pipeline.repeated_passages(spark, docs, small).collect()}
    assert "text" not in carried
    assert {i: r.text for i, r in found.items()} == {1: passage, 2: "end", 3: None, 4: ""}
    assert found[2].source is None and found[2].n_chars == 3 and found[3].n_chars is None


def test_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0

"""The stages one after the other, on the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, small_dir, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{scratch}/{k}")
        kept = docs
        docs = spark.read.parquet(f"{scratch}/{k}")
        assert k == len(corpus_pipeline.STAGES) - 1 or (docs.columns == columns and 0.8 * before < docs.count() <= before)
    assert {r[0] for r in docs.select("doc_id").distinct().collect()} == {r[0] for r in kept.select("doc_id").collect()}
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_stages_take_rows_without_ids_texts_or_neighbours(spark, small_dir):
    """The rows are made up: NULLs in every column, blank texts, repeated rows, equal texts and a near copy."""
    text = "the river runs past the old mill and the children count the boats"
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, "12 !"), (6, text + " today"), (7, text[::-1] + " " + text[:20]), (None, None)]
    docs = spark.createDataFrame(
        [(i, t, "en" if i == 1 else None, None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
    left = sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    assert left == [(0, ""), (0, text), (1, text), (1, text), (7, text[::-1] + " " + text[:20])]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == len(left)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs.limit(0), small_dir) if "doc_id" in docs.columns else docs
        assert docs.isEmpty()

"""The pipeline from documents to token ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, rows, tables), "test-stage")
        assert left.schema.names == docs.schema.names
        assert left.where("n_chars != length(text)").isEmpty()
        assert 0.7 * rows.count() < left.count() <= rows.count()
        assert left.select("doc_id").distinct().count() == left.count()
        rows = left
    ids = corpus_pipeline.run(spark, tables)
    assert ids.columns == ["doc_id", "ids"] and ids.count() == rows.count()


def test_a_copy_that_lacks_a_passage_goes(spark, tables):
    """Made-up words; the second document lacks the last 18 % of the first, the third the last 25 %."""
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(words[:n])) for i, n in enumerate([400, 328, 300])] + [(3, "another text")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.where("doc_id != 2"), tables)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3]
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.where("doc_id != 1"), tables)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


def test_rows_that_share_an_id(spark, tables):
    """Made-up rows: equal ones, and a clean text with the id of a copy."""
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text), (2, "a clean text of its own"), (None, text), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit(0))
    kept = sorted(((r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, tables).collect()), key=repr)
    assert len(kept) == 4 and sum(t == text for _, t in kept) == 1
    assert {(2, "a clean text of its own"), (None, None), (3, None)} < set(kept)


def test_clashing_names_and_no_rows(spark, odd_docs, no_docs, tables):
    names = ("n_lines", "n_dropped", "_key", "_hash", "row", "others", "component_id", "node", "hits", "bits", "place", "rejected_key")
    for rows in (odd_docs.withColumns({name: F.lit(7) for name in names}), no_docs):
        for name, stage in corpus_pipeline.STAGES:
            found = corpus_pipeline.stored(stage(spark, rows, tables), "test-stage")
            assert name == corpus_pipeline.STAGES[-1][0] or found.columns == rows.columns
            assert (found.count() == 0) == (rows is no_docs)


def test_odd_documents(spark, odd_docs, tables):
    rows = odd_docs
    for _, stage in corpus_pipeline.STAGES:
        rows = corpus_pipeline.stored(stage(spark, rows, tables), "test-stage")
    assert rows.count() > 0

"""The stages of the corpus pipeline on documents as raw corpora bring them.

All texts are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a"), (2, "12 %", None, "a"), (3, None, None, "a"), (4, "é", None, "a")], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(1, "some words", None, "a"), (4, "é", None, "a")}


def test_repeated_rows_count_once(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, text, "x", "a")] * 5 + [(2, text, "x", "a"), (3, "quite another text", "x", "a")], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


def test_repeated_rows_are_mixed_row_by_row(spark):
    docs = spark.createDataFrame([(1, "one two three", "x", "a")] * 5 + [(2, "four five", "x", "a")], SCHEMA)
    assert corpus_pipeline.mix_sources(spark, docs, "").filter("doc_id = 1").count() <= 2 * 5

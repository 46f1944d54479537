"""Stages of the corpus pipeline on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_near_duplicates_keep_the_smallest_id(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "en", "web", 33), (1, text, "en", "web", 33), (2, text, None, None, None), (3, None, "en", "web", 0),
            (4, "", "en", None, 0), (None, text, "en", "web", 33), (5, "quite another text of more than five words", "en", "web", 42)]
    # Columns named like those that the join itself adds.
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("component_id", F.lit("x")).withColumn("n_shingles", F.lit("y"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 3, 4, 5]


def test_redaction_keeps_rows_and_counts_characters(spark):
    # The address is made up for the test.
    rows = [(1, "write to someone@example.com today", "en", "web", 34), (2, None, None, None, None), (None, "", "en", "web", 0)]
    kept = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert set(kept) == {1, 2, None}
    assert "someone@example.com" not in kept[1].text and kept[1].n_chars == len(kept[1].text)


def test_stages_accept_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_personal_data, corpus_pipeline.mix_sources):
        result = stage(spark, empty, "")
        assert result.columns == empty.columns and result.count() == 0


def test_stages_keep_extra_columns_of_any_name(spark):
    # The address is made up for the test.
    rows = [(i, f"write to someone{i}@example.com today", "en", "web", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    own = ("more", "base", "spans", "topic", "n_tokens", "probability", "kind")
    docs = docs.select("*", *(F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in own))
    for stage in (corpus_pipeline.redact_personal_data, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(r[c] == f"{c} {r.doc_id}" for r in found for c in own)

"""The stages of the corpus pipeline on documents whose ids are null or repeated."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_in_files_are_numbered_without_a_copy(spark, scratch):
    spark.range(50).selectExpr("id % 5 AS doc_id", "'same' AS text").repartition(3).write.parquet(f"{scratch}/numbered.parquet")
    docs = spark.read.parquet(f"{scratch}/numbered.parquet")
    rows = corpus_pipeline._numbered(docs)
    assert sorted(rows.inputFiles()) == sorted(docs.inputFiles())
    assert rows.select("_row").distinct().count() == 50
    # Rows that share a place in a file get numbers of their own.
    twice = corpus_pipeline._numbered(docs.selectExpr("*", "explode(array(1, 2)) AS n"))
    assert twice.select("_row").distinct().count() == 100

"""The corpus pipeline on the odd tables and on an empty one."""

from __future__ import annotations

import corpus_pipeline
from emitwise.llm.storage import write_and_read


def test_every_stage_keeps_its_columns_and_does_its_part(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
        if name == "exact duplicates":
            assert docs.groupBy("text").count().where("count > 1").isEmpty()
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert tokens.count() == counts[4] and tokens.where("n_tokens = 0").isEmpty()


def test_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = write_and_read(stage(spark, docs, odd), "test-stage")
        assert docs.count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "'some words here' AS text", "concat('s', id % 3) AS source", "id AS repeats", "id AS turn", "id AS `row`", "id AS col")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixed.where("repeats <> doc_id OR turn <> doc_id OR `row` <> doc_id OR col <> doc_id").count() == 0

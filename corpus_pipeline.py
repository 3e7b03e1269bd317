"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all rows that the one before it
kept, and returns the columns of ``docs`` (the last one returns token digests). Every
result is written before the next stage reads it, so a lost executor costs part of one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.llm import bpe, exact_dedup, mixing, near_dups, quality
from emitwise.llm.storage import write_and_read
from emitwise.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; only those few ids move if they are small enough to broadcast."""
    return docs.join(write_and_read(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or the classifier."""
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text. Rows that repeat a ``doc_id`` stay or go together."""
    return _without(docs, exact_dedup.exact_groups(docs, keep_largest=True).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% or more of its five-word shingles."""
    return _without(docs, near_dups.near_groups(docs, width=5, percent=80).where("doc_id <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their weights."""
    drawn = mixing.mix_sources(docs, (5, 2, 1)).groupBy("doc_id").agg(F.max("repeats").alias("repeats"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats").cast("long")))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(drawn.where("repeats > 0"), "doc_id")
    return rows.select("row", times).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes every text of the mix and decodes it again; returns digests of both."""
    return bpe.round_trip_digests(docs, bpe.tokenizer_definition())


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

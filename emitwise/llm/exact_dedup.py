"""Exact duplicates by sorting contents.

Spark splits the texts at sampled splitters into ranges and sorts each range, spilling
to disk where needed. Equal texts then stand next to each other, and comparing each
text in full with the one before it finds them without any hash table.

The splitters are short keys (start of the text, hash, row id), so they stay small for
long texts, and a text that fills a third of the table still spreads over many ranges.
Such a group reaches over the edge of its range; the few groups at the edges are put
together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emitwise.llm.storage import write_and_read
from emitwise.sources.tables import read_table

KEY_CHARACTERS = 32


def exact_groups(docs: DataFrame, text: Column | None = None, keep_largest: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``text`` is the content to compare, by default the column ``text`` as it is; pass an
    expression to normalise it first. Null counts as empty, so null and empty texts form
    one group. Of equal texts the row with the smallest ``doc_id`` is kept, or the
    largest with ``keep_largest``. Rows that repeat a ``doc_id`` with equal text are one
    group; all of them carry the id that stays. Rows without an id count in their group, but
    only stay if no row of it has one.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers the runs of equal texts; the first row of a partition's first and last run keeps its text."""
        run = (TaskContext.get().partitionId() << 36) - 1
        first, before = True, None
        held = None  # rows since the last yield always end with the open run's first text
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text").cast(pa.large_string())
            same = [texts[0].as_py() == before, *pc.equal(texts[1:], texts[:-1]).to_pylist()]
            starts = [i for i, s in enumerate(same) if not s]
            numbers = []
            for s in same:
                run += not s
                numbers.append(run)
            rows = [batch.column("doc_id"), batch.column("digest"), pa.array(numbers, pa.int64())]
            edges = [None] * len(same)
            if first:
                edges[0] = texts[0].as_py()
            yield pa.record_batch([*rows, pa.array(edges, pa.string())], names)
            if starts:
                held = (numbers[starts[-1]], texts[starts[-1]].as_py())
            first, before = False, texts[-1].as_py()
        if held:  # not a document, only the text of the last run
            yield pa.record_batch([pa.array([None], pa.int64()), pa.array([None], pa.string()), pa.array([held[0]], pa.int64()), pa.array([held[1]])], names)

    names = ["doc_id", "digest", "run", "edge"]
    content = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    keyed = docs.select("doc_id", content.alias("text")).select(
        "doc_id", "text", F.substring("text", 1, KEY_CHARACTERS).alias("begin"), F.xxhash64("text").alias("hash")
    )
    ordered = keyed.repartitionByRange("begin", "hash", "doc_id").sortWithinPartitions("begin", "hash", "text")
    numbered = ordered.select("doc_id", "text", F.sha2("text", 256).alias("digest")).mapInArrow(
        runs, "doc_id long, digest string, run long, edge string"
    )
    numbered = write_and_read(numbered, "equal-runs")
    rows = numbered.where("digest IS NOT NULL")
    pick = F.max if keep_largest else F.min
    sizes = rows.groupBy("run").agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # at most two runs for each partition can go on in another one
    edges = numbered.where("edge IS NOT NULL").select("run", "edge").distinct().join(sizes, "run")
    same = Window.partitionBy("edge")
    joined = edges.select("run", pick("keep_id").over(same).alias("all_keep"), F.sum("group_size").over(same).alias("all_size"))
    groups = sizes.join(joined, "run", "left").select(
        "run", F.coalesce("all_keep", "keep_id").alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size")
    )
    return rows.join(groups, "run").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents by their text as it is; the largest ``doc_id`` of each group stays."""
    return exact_groups(read_table(spark, tables_dir, "documents"), keep_largest=True)

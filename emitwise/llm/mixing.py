"""Mixing sources to target weights.

Every source asks for its weighted share of all words. A source can be repeated only so
often, so shares above that are clamped and the excess goes to the other sources in
proportion to their weights, round after round, until no share is too high.

A target of 1.4 times a source's size means one whole repetition of each document and a
second one of a seeded selection with 0.4 of the words. Long documents are selected
before short ones, and the short ones make up for what whole documents leave over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emitwise.llm.storage import write_and_read
from emitwise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def count_words(text: str) -> Column:
    """Number of words in a text column; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def fill_level(sources: DataFrame, total: int) -> float:
    """The level at which ``least(weight * level, most)`` over all ``sources`` adds up to ``total``.

    Each round clamps the sources that reach ``most`` and shares the rest among the
    others; the level only rises, so the rounds end when no further source is clamped.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("most")
        row = sources.agg(F.sum(F.when(full, F.col("most"))).alias("clamped"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row.open:
            return level
        higher = (total - (row.clamped or 0)) / row.open
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def _select_extra(docs: DataFrame, needs: DataFrame, seed: int) -> DataFrame:
    """Marks documents in seeded order until ``need`` words of their source are reached (column ``extra``).

    Only the bucket in which a source reaches its need is ordered row by row, so a source
    with a third of all rows does not meet in one task.
    """
    docs = docs.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    so_far = Window.partitionBy("source_no").orderBy("bucket")
    sums = docs.groupBy("source_no", "bucket").agg(F.sum("size").alias("words")).withColumn("until", F.sum("words").over(so_far))
    cuts = (
        sums.join(needs, "source_no")
        .where("until >= need")
        .groupBy("source_no")
        .agg(F.min("bucket").alias("cut"), F.min_by(F.col("need") - F.col("until") + F.col("words"), "bucket").alias("left"))
    )
    cuts = write_and_read(cuts, "mix-cuts")
    placed = docs.join(cuts, "source_no", "left").withColumn("cut", F.coalesce("cut", F.lit(BUCKETS)))
    running = F.sum("size").over(Window.partitionBy("source_no").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    at_cut = placed.where("bucket = cut").withColumn("extra", running - F.col("size") / 2 <= F.col("left"))
    others = placed.where("bucket <> cut").withColumn("extra", F.col("bucket") < F.col("cut"))
    return others.unionByName(at_cut).drop("order", "bucket", "cut", "left")


def mix_sources(docs: DataFrame, weights: tuple[int, ...], max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``source``, ``text``).

    Sources in code point order, null last, get the ``weights`` in turn and share as many
    words as all documents have. Returns ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of the source), ``taken`` (``repeats`` times ``size``) and
    ``repeats``. The same rows and seed give the same mix. Documents without words are
    taken as often as others but add nothing; rows with the same ``doc_id`` are drawn alike.
    """
    sized = write_and_read(docs.select("doc_id", "source", count_words("text").alias("size")), "mix-sizes")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row for each source
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size")).withColumn("source_no", number)
    turn = F.array(*map(F.lit, weights))[(F.col("source_no") - 1) % len(weights)]
    sources = write_and_read(sources.withColumn("weight", turn).withColumn("most", F.col("source_size") * max_epochs), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least(F.col("weight") * F.lit(fill_level(sources, total)), F.col("most").cast("double"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    sources = sources.withColumn("target", target).withColumn("whole", F.floor(epochs + 1e-9)).withColumn("part", F.greatest(epochs - F.col("whole"), F.lit(0.0)))

    named = sources.withColumnRenamed("source", "name")
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_no", (F.col("size") > F.col("mean_size")).alias("long")
    )
    long, short = rows.where("long"), rows.where("NOT long")
    long_size = long.groupBy("source_no").agg(F.sum("size").alias("words"))
    needs = sources.join(long_size, "source_no", "left").select("source_no", (F.col("part") * F.coalesce("words", F.lit(0))).alias("need"))
    long = write_and_read(_select_extra(long, needs, seed), "mix-long")
    drawn = long.where("extra").groupBy("source_no").agg(F.sum("size").alias("words"))
    needs = sources.join(drawn, "source_no", "left").select(
        "source_no", (F.col("part") * F.col("source_size") - F.coalesce("words", F.lit(0))).alias("need")
    )
    chosen = long.unionByName(_select_extra(short, needs, seed)).select("doc_id", "size", "source_no", "extra")
    repeats = F.col("whole") + F.when(F.col("extra") & (F.col("part") > 0), 1).otherwise(0)
    return chosen.join(sources, "source_no").select(
        "doc_id", "size", "source_size", "target", (repeats * F.col("size")).alias("taken"), repeats.alias("repeats")
    )


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes all documents with source weights 5, 2, 1 and at most three repetitions."""
    return mix_sources(read_table(spark, tables_dir, "documents"), (5, 2, 1))

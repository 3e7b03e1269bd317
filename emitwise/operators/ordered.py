"""Ordered statistics within groups that stay parallel under skew.

A plain ``Window.partitionBy(g).orderBy(x)`` sends every row of a group to
one task. With a handful of groups (states, sectors, countries) and one of
them holding a third of all rows, that task does a third of the work. The
operator here cuts the sorted rows into ranges instead of groups:

1. ``repartitionByRange`` sorts all rows over the partitions by group, value
   and a tie-breaker; each row keeps the number of its partition. Large
   groups and heavy ties (many zeros, many NULLs) spread over several.
2. One window per group and partition computes local row numbers, ranks,
   running sums and previous values. Its result is written once, so every
   later step sees the same rows and the same doubles, even if the input
   would come out slightly different when computed again.
3. One small row per group and partition holds its totals and edge values. A
   window over these rows gives what came before each partition, and a join
   adds that to the local values. A value that continues from the partition
   before keeps the rank it had there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emitwise.sources.tables import ensure_checkpoint_dir, write_and_read

ROW_NUMBER = "row_number"
RANK = "rank"
DENSE_RANK = "dense_rank"
RUNNING_SUM = "running_sum"
RUNNING_MAX = "running_max"
PREVIOUS = "previous"
GROUP_ROWS = "group_rows"
ALL_OUTPUTS = (ROW_NUMBER, RANK, DENSE_RANK, RUNNING_SUM, RUNNING_MAX, PREVIOUS, GROUP_ROWS)

PART = "_ow_part"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on ``keys`` where NULL equals NULL, keeping one copy of each key."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` under ``spark.checkpoint.dir``, computing it only once.

    A reliable checkpoint writes in a second pass; holding the rows
    (memory, spilling to disk) meanwhile keeps that pass from recomputing the
    input. Later plans read the checkpoint files, so an input used by several
    branches of a plan is computed once, and the lineage is cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = held.checkpoint(eager=True)
    held.unpersist()
    return fixed


def ordered_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    descending: bool,
    nulls_largest: bool = True,
    outputs: Sequence[str] = ALL_OUTPUTS,
    prefix: str = "",
    maximum_of: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ordered statistics of ``value`` within each group of ``keys``.

    The order is ``value`` descending or ascending; NULL counts as larger
    than every number when ``nulls_largest`` (so it comes first when
    descending), else as smaller. NULL keys form a group of their own. With
    no keys the whole table is one group.

    Added columns (each with ``prefix``):

    * ``row_number``: position 1..n; equal values in open order
    * ``rank``: 1 + number of rows before the row's peers
    * ``dense_rank``: 1 + number of distinct values before it
    * ``running_sum``: sum of non-NULL ``value`` over the rows up to and
      including this one (NULL while only NULL values were passed)
    * ``running_max``: largest non-NULL ``maximum_of`` (by default ``value``) of the rows up to
      this one's last peer, peers being rows with an equal ``value``
    * ``previous``: ``value`` of the row just before it (NULL for the first)
    * ``group_rows``: rows in the group

    ``partitions`` sets the number of ranges; without it Spark chooses.
    """
    keys, columns = list(keys), df.columns
    v = F.col(value)
    nulls_first = nulls_largest == descending
    if descending:
        order = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        order = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()

    # 1. sorted ranges; the row number within the input only tells rows with equal content apart
    tied = df.select("*", F.xxhash64(*columns).alias("_ow_tie"), F.monotonically_increasing_id().alias("_ow_id"))
    by = [*keys, order, "_ow_tie", "_ow_id"]
    ranged = tied.repartitionByRange(partitions, *by) if partitions else tied.repartitionByRange(*by)
    ranged = ranged.drop("_ow_tie", "_ow_id").withColumn(PART, F.spark_partition_id())

    # 2. statistics within each group and partition
    sums = RUNNING_SUM in outputs
    own = Window.partitionBy(*keys, PART).orderBy(order)
    local = {
        "_ow_row": F.row_number().over(own),
        "_ow_rank": F.rank().over(own),
        "_ow_dense": F.dense_rank().over(own),
        "_ow_previous": F.lag(v).over(own),
    }
    if sums:
        local["_ow_sum"] = F.sum(v).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    maxima = RUNNING_MAX in outputs
    if maxima:
        local["_ow_max"] = F.max(maximum_of or value).over(own)
    rows = write_and_read(ranged.select("*", *[e.alias(n) for n, e in local.items()]), "ordered-rows")

    # 3. what came before each partition of a group
    def of_last_row(name: str) -> Column:
        return F.max_by(name, "_ow_row")

    parts = rows.groupBy(*keys, PART).agg(
        F.max("_ow_row").alias("_n"),
        F.max("_ow_rank").alias("_last_rank"),
        F.max("_ow_dense").alias("_distinct"),
        F.min_by(value, "_ow_row").alias("_first"),
        of_last_row(value).alias("_last"),
        *([of_last_row("_ow_sum").alias("_sum")] if sums else []),
        *([of_last_row("_ow_max").alias("_max"), F.min_by("_ow_max", "_ow_row").alias("_first_max")] if maxima else []),
    )
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    in_order = group.orderBy(PART)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "*",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_ow_rows_before"),
        F.sum("_n").over(group).alias("_ow_group_rows"),
        F.lag("_last").over(in_order).alias("_ow_last_before"),
        (F.lag("_n").over(in_order).isNotNull() & F.col("_first").eqNullSafe(F.lag("_last").over(in_order))).alias("_ow_continues"),
        *([F.sum("_sum").over(earlier).alias("_ow_sum_before")] if sums else []),
    )
    if maxima:  # peers of a partition's first or last value may stand in the partitions after it
        parts = parts.withColumns({"_ow_max_before": F.max("_max").over(earlier), "_ow_max_first": F.max("_first_max").over(Window.partitionBy(*keys, "_first"))})
        goes_on = F.col("_last").eqNullSafe(F.lead("_first").over(in_order))
        parts = parts.withColumns({"_ow_last_rank": F.col("_last_rank"), "_ow_max_last": F.when(goes_on, F.lead("_ow_max_first").over(in_order))})
    same_last = Window.partitionBy(*keys, "_last")
    parts = parts.withColumn("_last_value_rank", F.min(F.col("_ow_rows_before") + F.col("_last_rank")).over(same_last))
    new_values = F.col("_distinct") - F.col("_ow_continues").cast("int")
    parts = parts.select(
        "*",
        F.lag("_last_value_rank").over(in_order).alias("_ow_continued_rank"),
        F.coalesce(F.sum(new_values).over(earlier), F.lit(0)).alias("_ow_values_before"),
    )
    before = write_and_read(parts.select(*keys, PART, *[c for c in parts.columns if c.startswith("_ow_") and c != PART]), "ordered-parts")
    joined = null_safe_join(rows, before, [*keys, PART])

    continued = F.col("_ow_continues") & (F.col("_ow_rank") == 1)
    found: dict[str, Column] = {
        ROW_NUMBER: (F.col("_ow_rows_before") + F.col("_ow_row")).cast("long"),
        RANK: F.when(continued, F.col("_ow_continued_rank")).otherwise(F.col("_ow_rows_before") + F.col("_ow_rank")).cast("long"),
        DENSE_RANK: (F.col("_ow_values_before") + F.col("_ow_dense") - F.col("_ow_continues").cast("int")).cast("long"),
        PREVIOUS: F.when(F.col("_ow_row") > 1, F.col("_ow_previous")).otherwise(F.col("_ow_last_before")),
        GROUP_ROWS: F.col("_ow_group_rows").cast("long"),
    }
    if sums:
        total = F.coalesce("_ow_sum_before", F.lit(0)) + F.coalesce("_ow_sum", F.lit(0))
        found[RUNNING_SUM] = F.when(F.coalesce("_ow_sum_before", "_ow_sum").isNotNull(), total)
    if maxima:
        first, last = (F.when(F.col("_ow_rank") == rank, F.col(held)) for rank, held in ((1, "_ow_max_first"), (F.col("_ow_last_rank"), "_ow_max_last")))
        found[RUNNING_MAX] = F.greatest("_ow_max_before", "_ow_max", first, last)
    return joined.select(*columns, *[found[name].alias(prefix + name) for name in ALL_OUTPUTS if name in outputs])


def group_stats(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Adds whole-group aggregates to every row (a window without order).

    Aggregates first (partial aggregation before the shuffle, so hot groups
    cost nothing extra), then joins the one-row-per-group result back with
    NULL keys matching. The group table is small, so adaptive execution
    broadcasts it; a sort-merge join takes over when it is not.
    """
    keys = list(keys)
    stats = df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
    if not keys:
        return df.crossJoin(F.broadcast(stats))
    return null_safe_join(df, stats, keys, "left")

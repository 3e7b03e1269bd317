"""Incremental loads: a high-water-mark filter and a key merge.

A merge finds the partitions that hold matched rows and writes these and the ones
that get new rows; the rest of the table is neither read in full nor written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emitwise.sources.tables import Warehouse


class MergeConflict(ValueError):
    """Several source rows match the same target row."""


def high_water_filter(src: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Rows of ``src`` whose ``col`` is strictly above the target's maximum.

    The maximum is one row, broadcast to every task. An empty target (NULL
    maximum) or a NULL ``col`` lets nothing through.
    """
    mark = target.agg(F.max(col).alias("_hw"))
    return src.crossJoin(F.broadcast(mark)).where(F.col(col) > F.col("_hw")).drop("_hw")


def merge_conflicts(target: DataFrame, src: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that match a target row and occur on several source rows."""
    keys = list(keys)
    matched = src.join(target.select(*keys).distinct(), keys, "left_semi")
    return matched.groupBy(*keys).count().where(F.col("count") > 1)


def merge_upsert(target: DataFrame, src: DataFrame, keys: Sequence[str]) -> DataFrame:
    """SQL ``MERGE``: update matched target rows, insert the rest, delete nothing.

    Target rows without a match stay; each target row with a match takes the
    source row's values (a source row matching several target rows updates
    each); unmatched source rows are inserted. Call
    :func:`merge_conflicts` first: several source rows for one target row is
    an error, as in SQL.
    """
    keys = list(keys)
    cols = target.columns
    src = src.select(*cols)
    untouched = target.join(src.select(*keys).distinct(), keys, "left_anti")
    updated = target.select(*keys).join(src, keys, "inner").select(*cols)
    inserted = src.join(target.select(*keys).distinct(), keys, "left_anti")
    return untouched.unionByName(updated).unionByName(inserted)


def apply_merge(warehouse: Warehouse, layer: str, table: str, batch: DataFrame, keys: Sequence[str], partition_by: str) -> DataFrame:
    """Merges ``batch`` into a stored table by ``keys`` and returns the table.

    ``partition_by`` is the column by which the table is partitioned; only partitions with matched rows
    or with rows of the batch are written. Raises :class:`MergeConflict` when several batch rows match
    one stored row.
    """
    target, keys = warehouse.read(layer, table), list(keys)
    if not merge_conflicts(target, batch, keys).isEmpty():
        raise MergeConflict(f"several source rows match one row of {layer}.{table} on {keys}")
    matched = target.join(batch.select(*keys).distinct(), keys, "left_semi")
    # at most one row for each partition of the table
    touched = [row[0] for row in matched.select(partition_by).union(batch.select(partition_by)).distinct().collect()]
    if not touched:
        return target
    among = reduce(Column.__or__, (F.col(partition_by).eqNullSafe(value) for value in touched))
    return warehouse.replace_partitions(merge_upsert(target.where(among), batch, keys), layer, table, partition_by, touched)

"""Grouped aggregates that stay cheap on skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Keeps one row per key: one with the largest ``order`` value.

    Among rows sharing that value any one may be kept. Written as an
    aggregation (``max_by`` over a struct), so Spark combines map-side before
    the shuffle and a key with many records costs no single large task, unlike
    a ``row_number`` window that sorts every record of the key in one task.
    """
    keys = list(keys)
    rest = [c for c in columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*columns)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Key values found on two or more rows (NULL keys skipped), with their row count."""
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def approx_distinct(
    df: DataFrame, keys: Sequence[str], col: str, name: str, *, extra: dict[str, Column] | None = None, log2_entries: int = 14
) -> DataFrame:
    """Estimated distinct non-NULL ``col`` per group, beside the ``extra`` aggregates.

    One pass with a theta sketch per group, combined before the shuffle. A sketch counts
    exactly until it holds ``2 ** log2_entries`` values; beyond that its relative standard
    error is about ``2 ** (-log2_entries / 2)``, 0.8% by default.
    """
    estimate = F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, log2_entries)), F.lit(0)).cast("long")
    return df.groupBy(*keys).agg(*(e.alias(n) for n, e in (extra or {}).items()), estimate.alias(name))

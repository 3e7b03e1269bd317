"""Changes to tables and sorting, as DataFrame functions.

Each change returns the new rows, which the caller writes as the table
(:class:`emitwise.sources.tables.Warehouse`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Removes rows where ``cond`` is true; a NULL condition keeps the row (SQL ``DELETE``)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """Sets columns on rows matching ``cond`` (all rows when None), as SQL ``UPDATE``."""
    if cond is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def retype_column(df: DataFrame, col: str, value: Column) -> DataFrame:
    """Replaces ``col`` by ``value``, the same content read as another type; the column ends up last."""
    return df.select(*[c for c in df.columns if c != col], value.alias(col))


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]], nulls_largest: bool = True) -> DataFrame:
    """Sorts by (column, descending) pairs with NULL placement stated explicitly.

    With ``nulls_largest`` a NULL sorts after every value ascending and
    before every value descending.
    """
    order = []
    for col, desc in keys:
        c = F.col(col)
        if desc:
            order.append(c.desc_nulls_first() if nulls_largest else c.desc_nulls_last())
        else:
            order.append(c.asc_nulls_last() if nulls_largest else c.asc_nulls_first())
    return df.orderBy(*order)

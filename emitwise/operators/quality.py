"""Declared data checks and the report of their results.

Each check counts violating rows (or values) of one table column. The report
evaluates many checks with few passes: all row-level checks of a table
(``not_null``, ``share_not_null``, ``positive``, ``in_range``) share one
aggregation; ``unique`` and ``relationship`` checks add one aggregation
each. A check's status is ``pass`` when it finds nothing, else its severity;
raising on ``error`` is left to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"
ROW_CHECKS = ("not_null", "share_not_null", "positive", "in_range")


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str
    severity: str
    parent: tuple[str, str] | None = None  # (model, column) for relationship checks
    bounds: tuple[float, float] | None = None  # for in_range checks


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value found on two or more rows, with its count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is zero or negative; NULL passes."""
    return df.where(F.col(col) <= 0)


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows where ``col`` lies outside [lo, hi]; NULL passes."""
    return df.where((F.col(col) < lo) | (F.col(col) > hi))


def _row_failure(check: Check) -> Column:
    c = F.col(check.column)
    if check.check in ("not_null", "share_not_null"):
        return F.count_if(c.isNull())
    if check.check == "positive":
        return F.count_if(c <= 0)
    if check.check == "in_range":
        lo, hi = check.bounds
        return F.count_if((c < lo) | (c > hi))
    raise ValueError(check.check)


def quality_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluates ``checks`` over ``tables`` (by model name).

    Returns one row per check: model, column_name, check, severity,
    failures, status.
    """
    parts: list[DataFrame] = []

    def labelled(chk: Check, failures: Column) -> list[Column]:
        return [
            F.lit(chk.model).alias("model"),
            F.lit(chk.column).alias("column_name"),
            F.lit(chk.check).alias("check"),
            F.lit(chk.severity).alias("severity"),
            failures.cast("long").alias("failures"),
        ]

    by_model: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.check in ROW_CHECKS:
            by_model.setdefault(chk.model, []).append(chk)
    for model, model_checks in by_model.items():
        results = F.array(*[F.struct(*labelled(chk, _row_failure(chk))) for chk in model_checks])
        parts.append(tables[model].agg(results.alias("results")).select(F.inline("results")))
    for chk in checks:
        if chk.check == "unique":
            found = check_unique(tables[chk.model], chk.column)
        elif chk.check == "relationship":
            pmodel, pcol = chk.parent
            found = check_relationship(tables[chk.model], chk.column, tables[pmodel], pcol)
        else:
            continue
        parts.append(found.agg(*labelled(chk, F.count(F.lit(1)))))
    report = reduce(DataFrame.unionByName, parts)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)


def failed_errors(report: DataFrame) -> DataFrame:
    """The rows of a report whose status is ``error``."""
    return report.where(F.col("status") == ERROR)


class CheckFailed(RuntimeError):
    """A check with severity ``error`` found violations."""


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Raises :class:`CheckFailed` when any check has status ``error``; returns the report.

    Warnings never stop a pipeline. The failing rows are few (one per
    check), so they are brought to the driver only to build the message.
    """
    errors = failed_errors(report).select("model", "column_name", "check", "failures").collect()
    if errors:
        detail = ", ".join(f"{r['model']}.{r['column_name']} {r['check']} ({r['failures']})" for r in errors)
        raise CheckFailed(f"error checks failed: {detail}")
    return report

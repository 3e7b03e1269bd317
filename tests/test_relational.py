"""Table-change and relational helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emitwise.functions.scalars import parse_date_strict, parse_number_strict, to_whole_number
from emitwise.operators import incremental, quality, relational as rel
from emitwise.operators.aggregates import approx_distinct


def test_table_changes(spark):
    df = spark.createDataFrame([(1, "n/a", "europe"), (2, "12", None), (3, None, "EMEA")], "id int, frs string, region string")
    kept = rel.delete_where(df, F.col("frs").isNull())
    assert [r["id"] for r in kept.collect()] == [1, 2]
    upd = rel.update_where(df, {"region": F.lit("EMEA")}, F.col("region") == "europe")
    assert [r["region"] for r in upd.collect()] == ["EMEA", None, "EMEA"]
    rt = rel.retype_column(df, "frs", to_whole_number("frs"))
    assert rt.columns[-1] == "frs" and [r["frs"] for r in rt.collect()] == [None, 12, None]


def test_sort_with_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0)], "id int, x double")
    assert [r["id"] for r in rel.sort_rows(df, [("x", True)]).collect()] == [2, 3, 1]
    assert [r["id"] for r in rel.sort_rows(df, [("x", False)]).collect()] == [1, 3, 2]


def test_merge_and_checks(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    src = spark.createDataFrame([("b", 9), ("c", 4)], "k string, v int")
    merged = sorted(tuple(r) for r in incremental.merge_upsert(target, src, ["k"]).collect())
    assert merged == [("a", 1), ("b", 9), ("b", 9), ("c", 4)]
    assert incremental.merge_conflicts(target, src.unionByName(src), ["k"]).count() == 1
    batch = spark.createDataFrame([("b", 9), ("c", 4), ("d", 3), ("e", None)], "k string, y int")
    hw = incremental.high_water_filter(batch, target.withColumnRenamed("v", "y"), "y")
    assert sorted(r["k"] for r in hw.collect()) == ["b", "c"]
    empty = incremental.high_water_filter(batch, target.withColumnRenamed("v", "y").limit(0), "y")
    assert empty.count() == 0
    t = spark.createDataFrame([(1, None, -1.0), (1, "x", 2.0), (2, "y", None)], "id int, p string, q double")
    checks = [
        quality.Check("t", "id", "unique", quality.WARN),
        quality.Check("t", "p", "not_null", quality.ERROR),
        quality.Check("t", "q", "positive", quality.WARN),
        quality.Check("t", "q", "in_range", quality.ERROR, bounds=(0.0, 1.0)),
    ]
    rep = {r["check"]: (r["failures"], r["status"]) for r in quality.quality_report({"t": t}, checks).collect()}
    assert rep == {"unique": (1, "warn"), "not_null": (1, "error"), "positive": (1, "warn"), "in_range": (2, "error")}

    import pytest

    with pytest.raises(quality.CheckFailed):
        quality.raise_on_errors(quality.quality_report({"t": t}, checks))
    ok = quality.quality_report({"t": t}, [quality.Check("t", "q", "positive", quality.WARN)])
    assert quality.raise_on_errors(ok).count() == 1


def test_row_checks_of_a_table_share_one_aggregation(spark):
    t = spark.createDataFrame([(1, -1.0), (None, 0.0), (None, 5.0), (4, None)], "k int, x double")
    checks = [quality.Check("t", "k", "not_null", quality.ERROR), quality.Check("t", "x", "positive", quality.WARN)]
    checks.append(quality.Check("t", "x", "in_range", quality.WARN, bounds=(0, 4)))
    report = quality.quality_report({"t": t}, checks)
    assert [(r["column_name"], r["check"], r["failures"]) for r in report.collect()] == [("k", "not_null", 2), ("x", "positive", 2), ("x", "in_range", 2)]
    assert str(report._jdf.queryExecution().optimizedPlan()).count("Aggregate") == 1


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_dates_and_numbers_fail_in_any_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.createDataFrame([("2025-03-01",), ("2025-03-01 10:00:00",), (None,)], "d string")
        assert [r[0] for r in good.select(parse_date_strict("d")).collect()] == [dt.date(2025, 3, 1), dt.date(2025, 3, 1), None]
        for text in ("2025-3-1", "2025", "2025-02-30", ""):
            with pytest.raises(PySparkException, match="not a date"):
                spark.createDataFrame([(text,)], "d string").select(parse_date_strict("d")).collect()
        numbers = spark.createDataFrame([("1e3",), (" 24.5",), (None,)], "n string")
        assert [r[0] for r in numbers.select(parse_number_strict("n")).collect()] == [1000.0, 24.5, None]
        for text in ("n.a.", "1,5", ""):
            with pytest.raises(PySparkException, match="not a number"):
                spark.createDataFrame([(text,)], "n string").select(parse_number_strict("n")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_distinct_estimate(spark):
    small = spark.range(3000).select((F.col("id") % 3).alias("k"), F.when(F.col("id") % 3 > 0, F.col("id") % 100).alias("v"))
    assert {tuple(r) for r in approx_distinct(small, ["k"], "v", "n").collect()} == {(0, 0), (1, 100), (2, 100)}
    many = approx_distinct(spark.range(200_000).withColumn("k", F.lit(None).cast("int")), ["k"], "id", "n").first()["n"]
    assert abs(many - 200_000) < 0.05 * 200_000

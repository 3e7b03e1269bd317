"""Warehouse tables: replaced, appended to, and merged without touching other partitions."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from emitwise.operators.incremental import MergeConflict, apply_merge
from emitwise.sources.tables import Warehouse, shared_dir

ROWS = "key string, year int, value int"


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"{shared_dir(spark)}/test-warehouse-{uuid.uuid4().hex}")


def content(warehouse, table="t"):
    return sorted(tuple(r) for r in warehouse.read("core", table).select("key", F.coalesce("year", F.lit(0)), "value").collect())


def files_of(warehouse, year):
    rows = warehouse.read("core", "t").where(F.col("year").eqNullSafe(year))
    return {os.path.basename(r[0]) for r in rows.select(F.input_file_name()).distinct().collect()}


def test_create_append_replace(spark, warehouse):
    assert not warehouse.exists("core", "t")
    with pytest.raises(AnalysisException):
        warehouse.read("core", "t")
    assert warehouse.create_empty(ROWS, "core", "t").count() == 0 and warehouse.exists("core", "t")
    warehouse.append(spark.createDataFrame([("a", 1, 1)], ROWS), "core", "t")
    warehouse.append(spark.createDataFrame([("b", 2, 2)], ROWS), "core", "t")
    assert content(warehouse) == [("a", 1, 1), ("b", 2, 2)]
    again = warehouse.replace(warehouse.read("core", "t").where("key = 'b'"), "core", "t")  # from its own rows
    assert [tuple(r) for r in again.collect()] == content(warehouse) == [("b", 2, 2)]
    assert warehouse.truncate("core", "t").columns == ["key", "year", "value"] and content(warehouse) == []


def test_a_failed_write_leaves_the_old_table(spark, warehouse):
    warehouse.replace(spark.createDataFrame([("a", 1, 1)], ROWS), "core", "t")
    broken = spark.createDataFrame([("a", 1, 1)], ROWS).withColumn("value", F.raise_error(F.lit("made up for this test")).cast("int"))
    with pytest.raises(Exception, match="made up for this test"):
        warehouse.replace(broken, "core", "t")
    assert content(warehouse) == [("a", 1, 1)]


def test_merge_writes_only_the_years_it_touches(spark, warehouse):
    rows = [("a", 2023, 1), ("b", 2024, 1), ("c", 2024, 1), ("d", None, 1), ("e", 2025, 1)]
    warehouse.replace(spark.createDataFrame(rows, ROWS), "core", "t", partition_by="year")
    before = {year: files_of(warehouse, year) for year in (2023, 2024, 2025, None)}
    apply_merge(warehouse, "core", "t", spark.createDataFrame([("b", 2024, 2), ("f", 2026, 2)], ROWS), ["key"], "year")
    assert content(warehouse) == [("a", 2023, 1), ("b", 2024, 2), ("c", 2024, 1), ("d", 0, 1), ("e", 2025, 1), ("f", 2026, 2)]
    after = {year: files_of(warehouse, year) for year in before}
    assert [year for year in before if before[year] != after[year]] == [2024]

    # rows that move to another year leave theirs, which may then be empty
    apply_merge(warehouse, "core", "t", spark.createDataFrame([("e", 2023, 3), ("d", 2023, 3)], ROWS), ["key"], "year")
    assert content(warehouse) == [("a", 2023, 1), ("b", 2024, 2), ("c", 2024, 1), ("d", 2023, 3), ("e", 2023, 3), ("f", 2026, 2)]
    apply_merge(warehouse, "core", "t", spark.createDataFrame([("g", None, 4)], ROWS), ["key"], "year")
    assert ("g", 0, 4) in content(warehouse)
    with pytest.raises(MergeConflict):
        apply_merge(warehouse, "core", "t", spark.createDataFrame([("a", 2023, 5), ("a", 2024, 5)], ROWS), ["key"], "year")

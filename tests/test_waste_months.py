"""The waste fact loaded month by month, on rows worked by hand."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from emitwise.plans import waste
from emitwise.sources.tables import Warehouse, shared_dir
from emitwise.streaming import waste_stream

RAW = (
    "source_id long, source_name string, iso3_country string, subsector string, start_time string, end_time string,"
    " emissions_quantity string, emissions_factor_units string, activity double, activity_units string, loaded_at timestamp"
)


def row(site, start, landed):
    return (site, "made-up site", "IND", "solid-waste-disposal", start, "2024-01-31", "10", "t", 2.0, "t", datetime(*landed))


def load(spark, rows):
    feed = spark.createDataFrame(rows, RAW)
    folder = Warehouse(spark, f"{shared_dir(spark)}/test-waste-{uuid.uuid4().hex}")
    return sorted((r.reporting_year or 0) for r in waste.load_fact_by_month(folder, feed, feed.limit(0)).collect())


def test_only_newer_years_come_in_after_the_first_month(spark):
    rows = [
        row(1, "01-01-2023", (2023, 2, 3)),
        row(2, None, (2023, 2, 4)),  # the first run takes rows without a year
        row(3, "02-01-2023", (2023, 3, 3)),  # late month of a loaded year: ignored
        row(4, None, (2023, 3, 3)),
        row(5, "01-01-2024", (2024, 2, 3)),
        row(6, "01-01-2024", (2024, 2, 28)),  # same run as the row before
        row(7, "02-01-2024", (2024, 3, 3)),
    ]
    assert load(spark, rows) == [0, 2023, 2024, 2024]


def test_a_first_run_without_years_stays_as_it_is(spark):
    assert load(spark, [row(1, None, (2023, 2, 3)), row(2, "01-01-2024", (2024, 2, 3))]) == [0]


def test_empty_feeds(spark):
    assert load(spark, []) == []


def test_the_stream_goes_on_after_a_stop_and_equals_the_batch_load(spark):
    rows = [
        row(1, "01-01-2023", (2023, 2, 3)),
        row(2, None, (2023, 2, 4)),
        row(3, "02-01-2023", (2023, 3, 3)),
        row(5, "01-01-2024", (2024, 2, 3)),
        row(5, "01-01-2024", (2024, 2, 3)),  # repeated rows stay
        row(7, "02-01-2024", (2024, 3, 3)),
    ]
    root = f"{shared_dir(spark)}/test-waste-{uuid.uuid4().hex}"
    folder = Warehouse(spark, f"{root}/tables")
    feed = spark.createDataFrame(rows, RAW).withColumn("feed", F.lit(waste_stream.SOLID))
    for name, part in (("a", "loaded_at < '2023-03-01'"), ("b", "loaded_at >= '2023-03-01'"), ("none", "false")):
        feed.where(part).write.parquet(f"{root}/landing/{name}")
        query = waste_stream.start_waste_feed(spark, f"{root}/landing/*", feed.schema, folder, f"{root}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    assert sorted((r.reporting_year or 0) for r in waste_stream.streamed_fact(folder).collect()) == load(spark, rows)

"""The waste asset fact fed from landing files, with one run for each landing month.

Each landing file holds raw rows of the solid and industrial feeds (a ``feed``
column names the feed, ``loaded_at`` the landing time). Whenever files arrive,
:func:`emitwise.plans.waste.load_fact_by_month` runs for the calendar months
that are not finished yet, over every row landed so far, so the fact equals
that of a batch load over the same rows however the files are cut.

The end of the last finished month is stored beside the fact. A month that is
run again after a failure finds its years already loaded and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emitwise.plans import waste
from emitwise.sources.tables import Warehouse

SOLID = "solid"
INDUSTRIAL = "industrial"


def start_waste_feed(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Feeds the fact from the files that match ``landing``.

    A month counts as finished once a batch brought rows of it; land a month's files together.
    """

    def process(batch: DataFrame, _batch_id: int) -> None:
        until = batch.agg(F.max(waste.month_end("loaded_at"))).first()[0]
        if until is None:
            return
        known = warehouse.exists("core", "waste_months")
        after = warehouse.read("core", "waste_months").agg(F.max("finished")).first()[0] if known else None
        if after is not None and until <= after:
            return
        landed = spark.read.schema(schema).parquet(landing)
        solid, industrial = (landed.where(F.col("feed") == feed).drop("feed") for feed in (SOLID, INDUSTRIAL))
        waste.load_fact_by_month(warehouse, solid, industrial, after, until)
        warehouse.replace(spark.createDataFrame([(until,)], "finished timestamp"), "core", "waste_months")

    writer = spark.readStream.schema(schema).parquet(landing).writeStream
    writer = writer.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def streamed_fact(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("core", "fct_waste_assets").select(*waste.FACT_COLUMNS)

"""Clean orders and the fulfillment mart, kept current from record streams.

Arriving records are cleaned and added to a table through Spark's Parquet file sink. The sink
notes which files belong to finished batches, so a batch that stops midway or runs twice
leaves neither gaps nor repeats. A record never changes a stored one: readers take the latest
record of each order, whatever the order of arrival, and the mart joins these orders
with all shipments. A shipment that arrives before its order shows up with the order.

No state is held by the streams, whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emitwise.operators.aggregates import latest_per_key
from emitwise.plans.fulfillment import ORDER_COLUMNS, fulfillment_fact, orders_view, repair_regions, shipments_clean

ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, region string, order_cost decimal(18,2)"
SHIPMENTS = (
    "shipment_id long, order_id long, carrier string, shipping_date date, delivery_date date,"
    " shipping_cost decimal(18,2), delivery_status string"
)


def _start(
    spark: SparkSession, source: str, schema: T.StructType, clean: Callable[[DataFrame], DataFrame], table: str, available_now: bool, interval: str
) -> StreamingQuery:
    rows = clean(spark.readStream.schema(schema).parquet(source))
    writer = rows.writeStream.format("parquet").option("path", f"{table}/rows").option("checkpointLocation", f"{table}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def start_orders(
    spark: SparkSession, source: str, schema: T.StructType, table: str, *, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Adds the raw order records that land in ``source`` (a folder or glob) to ``table``.

    ``available_now`` processes what has landed and stops; a later start goes on from there.
    """
    return _start(spark, source, schema, lambda raw: orders_view(repair_regions(raw)), table, available_now, interval)


def start_shipments(
    spark: SparkSession, source: str, schema: T.StructType, table: str, *, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Adds the raw shipment records that land in ``source`` to ``table``, as :func:`start_orders` does for orders."""
    return _start(spark, source, schema, shipments_clean, table, available_now, interval)


def kept_orders(spark: SparkSession, table: str) -> DataFrame:
    """The latest record of every order that has arrived."""
    return latest_per_key(spark.read.schema(ORDERS).parquet(f"{table}/rows"), ["order_id"], "order_date", ORDER_COLUMNS)


def streamed_mart(spark: SparkSession, orders: str, shipments: str) -> DataFrame:
    """The fulfillment mart over all orders and shipments that have arrived in the two tables."""
    return fulfillment_fact(kept_orders(spark, orders), spark.read.schema(SHIPMENTS).parquet(f"{shipments}/rows"))

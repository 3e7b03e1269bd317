"""Order fulfillment: raw orders and shipments to the fulfillment mart.

* ``orders_view``: raw orders under staging names, untouched.
* ``orders_clean``: the dirty label ``europe`` mapped to ``EMEA`` (other
  spellings stay), then the latest record of each order.
* ``shipments_clean``: timestamps to dates and a delivered flag.
* ``fulfillment_fact``: every clean order with each of its shipments (or
  one row without shipment), lead times in days, net margin and a status.

The grain of the mart is the shipment: shipments are not deduplicated, so
an order shipped twice gives two rows and its cost repeats.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emitwise.functions.scalars import days_between, month_start, recode
from emitwise.operators.aggregates import approx_distinct, duplicate_keys, latest_per_key
from emitwise.operators.ordered import null_safe_join
from emitwise.operators.relational import update_where
from emitwise.sources.tables import Warehouse, publish_view, read_table, write_and_read

PROJECT = "fulfillment"
# Region labels rewritten by the cleaning step (exact text only).
REGION_FIXES = {"europe": "EMEA"}
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "region", "order_cost"]
SHIPMENT_COLUMNS = [
    "shipment_id",
    "order_id",
    "carrier",
    "shipping_date",
    "delivery_date",
    "shipping_cost",
    "delivery_status",
]
FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "region",
    "order_cost",
    "shipping_cost",
    "carrier",
    "shipping_date",
    "delivery_date",
    "lead_time_shipping",
    "lead_time_delivery",
    "net_margin_usd",
    "order_status",
]


#: Orders that take so many days to leave count as delayed.
OVERDUE_DAYS = 2


def orders_view(raw_orders: DataFrame) -> DataFrame:
    """Raw orders renamed: order time as ``order_date``, total as ``order_cost``."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        F.col("order_at").alias("order_date"),
        "region",
        F.col("total_usd").alias("order_cost"),
    )


def repair_regions(raw_orders: DataFrame) -> DataFrame:
    """Raw orders with exact ``europe`` labels replaced; everything else unchanged."""
    return update_where(raw_orders, {"region": recode("region", REGION_FIXES)}, F.col("region").isin(*REGION_FIXES))


def orders_clean(raw_orders: DataFrame) -> DataFrame:
    """Region fix, then one row per order from a record with its latest ``order_at``."""
    return latest_per_key(orders_view(repair_regions(raw_orders)), ["order_id"], "order_date", ORDER_COLUMNS)


def order_history(raw_orders: DataFrame) -> DataFrame:
    """Every version of each order, with the time span in which it held.

    A version starts with each ``order_at`` and ends where the next one starts (NULL for the
    current one). Of records with the same order and time, the one with the greatest
    total supplies the values, then the greatest region and customer, so the order of
    arrival does not matter.
    """
    records = orders_view(repair_regions(raw_orders))
    versions = records.groupBy("order_id", "order_date").agg(F.max(F.struct("order_cost", "region", "customer_id")).alias("held"))
    in_time = Window.partitionBy("order_id").orderBy("order_date")
    until = F.lead("order_date").over(in_time)
    return versions.select(
        "order_id",
        F.row_number().over(in_time).alias("version"),
        "held.customer_id",
        "held.region",
        "held.order_cost",
        F.col("order_date").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def revenue_ledger(history: DataFrame) -> DataFrame:
    """Revenue by booking month: a new version of an order books its cost and takes the former version's back.

    Later corrections thus appear as adjustments in the month they arrive, and earlier months never change.
    """
    in_time = Window.partitionBy("order_id").orderBy("version")
    nothing = F.lit(0).cast("decimal(18,2)")
    cost = F.coalesce("order_cost", nothing)
    versions = history.select(
        month_start("valid_from").alias("booking_month"),
        month_start(F.first("valid_from").over(in_time)).alias("order_month"),
        (F.col("version") == 1).cast("int").alias("new"),
        F.struct("region", cost.alias("booked"), nothing.alias("reversed")).alias("own"),
        F.when(F.col("version") > 1, F.struct(F.lag("region").over(in_time).alias("region"), nothing.alias("booked"), F.lag(cost).over(in_time).alias("reversed"))).alias("former"),
    )
    entries = versions.select("booking_month", "order_month", F.posexplode(F.array_compact(F.array("own", "former"))).alias("place", "entry"), "new")
    entries = entries.groupBy("booking_month", "order_month", "entry.region").agg(
        F.sum(F.when(F.col("place") == 0, F.col("new")).otherwise(0)).alias("new_orders"),
        F.sum("entry.booked").alias("booked_usd"),
        F.sum("entry.reversed").alias("reversed_usd"),
    )
    return entries.withColumn("net_usd", (F.col("booked_usd") - F.col("reversed_usd")).cast("decimal(28,2)"))


def book_months(warehouse: Warehouse, ledger: DataFrame, since: date | None = None) -> DataFrame:
    """Stores the booking months of ``ledger`` from ``since`` on, one after the other, and returns the stored ledger.

    Months before ``since`` keep their files; a month that is booked again is replaced.
    """
    if not warehouse.exists("marts", "revenue_ledger"):
        warehouse.replace(ledger.limit(0), "marts", "revenue_ledger", partition_by="booking_month")
    rows = write_and_read(ledger.where(F.col("booking_month") >= since) if since else ledger, "ledger")
    months = [r[0] for r in rows.select("booking_month").distinct().collect()]  # as many as the calendar has
    return warehouse.replace_partitions(rows, "marts", "revenue_ledger", "booking_month", months).select(*ledger.columns)


def delivery_curve(raw_shipments: DataFrame) -> DataFrame:
    """Share of each carrier's shipments delivered within so many days (Kaplan-Meier estimate).

    Shipments under way count as waiting up to the last date in the table, instead of being left out.
    """
    sent, arrived = F.to_date("shipped_at").alias("sent"), F.to_date("delivered_at").alias("arrived")
    shipments = raw_shipments.groupBy("shipment_id").agg(F.min(F.struct("carrier", sent, arrived)).alias("held")).select("held.*")
    last = shipments.agg(F.max(F.greatest("sent", "arrived")).alias("last"))  # one row
    lasted = F.date_diff(F.coalesce("arrived", "last"), "sent")
    days = shipments.crossJoin(F.broadcast(last)).select("carrier", lasted.alias("day"), F.col("arrived").isNotNull().alias("done")).where("day >= 0")
    days = days.groupBy("carrier", "day").agg(F.count("*").alias("ended"), F.count_if("done").alias("delivered"))
    carrier = Window.partitionBy("carrier")
    days = days.withColumn("at_risk", F.sum("ended").over(carrier.orderBy(F.desc("day")))).where("delivered > 0")
    waiting = F.product(1 - F.col("delivered") / F.col("at_risk")).over(carrier.orderBy("day"))
    return days.select("carrier", "day", "at_risk", "delivered", (1 - waiting).alias("delivered_share"))


def order_backlog_daily(raw_orders: DataFrame, raw_shipments: DataFrame, overdue_days: int = OVERDUE_DAYS) -> DataFrame:
    """For every day and region label: orders placed but not shipped by then, and those waiting ``overdue_days`` or longer.

    An order adds one on the day it is placed and takes one away on the day its first shipment leaves;
    a running sum over the calendar, which ends with the last placed order, gives the open ones.
    Orders that agree in region and both days are counted together first, and everything else starts from these counts.
    """
    records = raw_orders.withColumn("customer_id", F.lit(None).cast("long"))  # never decides a version's region, so it need not be read
    placed = order_history(records).where("is_current").select("order_id", "region", F.to_date("valid_from").alias("placed"))
    shipped = raw_shipments.groupBy("order_id").agg(F.min(F.to_date("shipped_at")).alias("shipped"))
    orders = placed.join(shipped, "order_id", "left").groupBy("region", "placed", "shipped").agg(F.count("*").alias("n"))
    orders = write_and_read(orders, "order-days")
    steps = []
    for late, name in ((0, "open_orders"), (overdue_days, "overdue_orders")):
        start = F.date_add("placed", late)
        counts = F.coalesce(F.col("shipped") > start, F.lit(True))
        steps += [F.when(counts, F.struct(start.alias("day"), F.lit(name).alias("name"), F.col("n").alias("step")))]
        steps += [F.when(counts & F.col("shipped").isNotNull(), F.struct(F.col("shipped").alias("day"), F.lit(name).alias("name"), (-F.col("n")).alias("step")))]
    events = orders.select("region", F.explode(F.array_compact(F.array(*steps))).alias("event")).select("region", "event.*")
    changes = {name: F.sum(F.when(F.col("name") == name, F.col("step"))).alias(name) for name in ("open_orders", "overdue_orders")}
    events = events.groupBy("region", "day").agg(*changes.values())

    span = orders.agg(F.min("placed").alias("first"), F.max("placed").alias("last"))  # one row
    days = orders.select("region").distinct().crossJoin(F.broadcast(span)).select("region", F.explode(F.sequence("first", "last")).alias("day"))
    daily = null_safe_join(days, events, ["region", "day"], "left")
    so_far = Window.partitionBy("region").orderBy("day")
    return daily.select("day", "region", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in changes])


def shipments_clean(raw_shipments: DataFrame) -> DataFrame:
    """Shipments with calendar dates and ``Delivered`` / ``Not Delivered``."""
    delivery = F.col("delivered_at").cast("date")
    return raw_shipments.select(
        "shipment_id",
        "order_id",
        "carrier",
        F.col("shipped_at").cast("date").alias("shipping_date"),
        delivery.alias("delivery_date"),
        "shipping_cost",
        F.when(delivery.isNull(), F.lit("Not Delivered")).otherwise(F.lit("Delivered")).alias("delivery_status"),
    )


def order_status(lead_shipping, lead_delivery, delivery_date):
    """``LOST_OR_DELAYED`` if undelivered after 2+ days, else ``FAST_TRACK`` if delivered within a day."""
    return (
        F.when(delivery_date.isNull() & (lead_shipping >= OVERDUE_DAYS), F.lit("LOST_OR_DELAYED"))
        .when(lead_delivery <= 1, F.lit("FAST_TRACK"))
        .otherwise(F.lit("STANDARD"))
    )


def fulfillment_rows(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """The mart's rows plus ``order_date`` and ``has_shipment`` for downstream summaries."""
    s = shipments.select(
        "order_id", "carrier", "shipping_date", "delivery_date", "shipping_cost", F.lit(True).alias("has_shipment")
    )
    j = orders.join(s, "order_id", "left")
    lead_ship = days_between(F.col("order_date"), F.col("shipping_date"))
    lead_del = days_between(F.col("shipping_date"), F.col("delivery_date"))
    return j.select(
        "order_id",
        "customer_id",
        "region",
        "order_cost",
        "shipping_cost",
        "carrier",
        "shipping_date",
        "delivery_date",
        lead_ship.alias("lead_time_shipping"),
        lead_del.alias("lead_time_delivery"),
        (F.col("order_cost") - F.col("shipping_cost")).alias("net_margin_usd"),
        order_status(lead_ship, lead_del, F.col("delivery_date")).alias("order_status"),
        "order_date",
        F.coalesce(F.col("has_shipment"), F.lit(False)).alias("has_shipment"),
    )


def fulfillment_fact(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """The fulfillment mart (see module docstring)."""
    return fulfillment_rows(orders, shipments).select(*FACT_COLUMNS)


def carrier_performance(rows: DataFrame) -> DataFrame:
    """Per carrier over rows with a shipment: counts by status and mean delivery lead."""
    shipped = rows.where(F.col("has_shipment"))
    return shipped.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("delivery_date").alias("delivered"),
        F.count_if(F.col("order_status") == "LOST_OR_DELAYED").alias("lost_or_delayed"),
        F.count_if(F.col("order_status") == "FAST_TRACK").alias("fast_track"),
        F.avg("lead_time_delivery").alias("avg_lead_time_delivery"),
    )


def region_monthly_margin(rows: DataFrame) -> DataFrame:
    """Per region and order month: orders, rows, shipping cost and net margin totals."""
    return rows.groupBy("region", month_start("order_date").alias("order_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("shipping_cost").alias("shipping_cost_total"),
        F.sum("net_margin_usd").alias("net_margin_total"),
    )


def lead_time_percentiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of delivery lead time per carrier."""
    q = F.percentile_approx("lead_time_delivery", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("lead_time_delivery").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "carrier",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def customer_order_summary(raw_orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, raw records, first and last order time.

    The distinct count is planned as an aggregation by (customer, order)
    first, so one customer with a large share of all orders is spread over
    many tasks.
    """
    return raw_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.min("order_at").alias("first_order_at"),
        F.max("order_at").alias("last_order_at"),
    )


def customer_count_approx(raw_orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per region label and order month."""
    df = raw_orders.select("region", month_start("order_at").alias("order_month"), "customer_id")
    return approx_distinct(
        df,
        ["region", "order_month"],
        "customer_id",
        "approx_customers",
        extra={"raw_rows": F.count(F.lit(1))},
    )


def region_values(raw_orders: DataFrame) -> DataFrame:
    """Distinct region labels as written (NULL included)."""
    return raw_orders.select("region").distinct()


def duplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Order ids on two or more raw rows, with their row count."""
    return duplicate_keys(raw_orders, ["order_id"], "n_rows")


def orphan_shipments(raw_shipments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Shipments whose order id matches no raw order (repeats kept)."""
    return raw_shipments.join(raw_orders.select("order_id"), "order_id", "left_anti").select(*raw_shipments.columns)


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "raw_orders"), read_table(spark, tables_dir, "raw_shipments")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, shipments = _raw(spark, tables_dir)
    return fulfillment_rows(orders_clean(orders), shipments_clean(shipments))


def orders_staging_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes ``stg_orders`` over the raw table."""
    return publish_view(orders_view(_raw(spark, tables_dir)[0]), "stg_orders")


def orders_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes ``orders_clean`` over the raw table."""
    return publish_view(orders_clean(_raw(spark, tables_dir)[0]), "orders_clean")


def order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes ``marts/dim_order_history``: every version of each order."""
    history = order_history(_raw(spark, tables_dir)[0])
    return Warehouse.for_input(spark, PROJECT, tables_dir).replace(history, "marts", "dim_order_history")


def revenue_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes ``marts/revenue_ledger``, one booking month after the other."""
    return book_months(Warehouse.for_input(spark, PROJECT, tables_dir), revenue_ledger(order_history(_raw(spark, tables_dir)[0])))


def delivery_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each carrier's shipments delivered within so many days."""
    return delivery_curve(_raw(spark, tables_dir)[1])


def order_backlog_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and overdue orders for every day and region label."""
    return order_backlog_daily(*_raw(spark, tables_dir))


def shipments_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes ``shipments_clean`` over the raw table."""
    return publish_view(shipments_clean(_raw(spark, tables_dir)[1]), "shipments_clean")


def fulfillment_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes both staging views and writes ``marts/fct_fulfillment``."""
    orders, shipments = _raw(spark, tables_dir)
    o = publish_view(orders_clean(orders), "orders_clean")
    s = publish_view(shipments_clean(shipments), "shipments_clean")
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    return wh.replace(fulfillment_fact(o, s), "marts", "fct_fulfillment")


def carrier_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: shipments, deliveries, status counts and mean delivery lead time."""
    return carrier_performance(_rows(spark, tables_dir))


def region_monthly_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and order month: orders, mart rows, shipping cost and net margin."""
    return region_monthly_margin(_rows(spark, tables_dir))


def lead_time_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of delivery lead time per carrier."""
    return lead_time_percentiles(_rows(spark, tables_dir))


def customer_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: distinct orders, raw records, first and last order time."""
    return customer_order_summary(_raw(spark, tables_dir)[0])


def customer_count_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per region label and order month."""
    return customer_count_approx(_raw(spark, tables_dir)[0])


def order_region_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct region labels in the raw orders."""
    return region_values(_raw(spark, tables_dir)[0])


def orders_region_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the warehouse's copy of the raw orders with the region fix.

    The given input folder is never written; the repaired table replaces
    ``raw/raw_orders`` in the project's warehouse.
    """
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    return wh.replace(repair_regions(_raw(spark, tables_dir)[0]), "raw", "raw_orders")


def orders_duplicate_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids found on two or more raw rows, with their row count."""
    return duplicate_orders(_raw(spark, tables_dir)[0])


def shipments_orphan_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose order id matches no raw order."""
    orders, shipments = _raw(spark, tables_dir)
    return orphan_shipments(shipments, orders)

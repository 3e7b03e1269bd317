"""Streams reach the batch results after a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from emitwise.plans import fulfillment as ful
from emitwise.sources.tables import read_table
from emitwise.streaming import fulfillment_stream as fs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def _chunks(df, n):
    tagged = df.withColumn("_c", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [tagged.where(F.col("_c") == i).drop("_c") for i in range(n)]


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_orders_stream_goes_on_after_a_stop(spark, odd):
    root = tempfile.mkdtemp(prefix="orders-stream-")
    raw = read_table(spark, odd, "raw_orders")
    parts = _chunks(raw, 3)
    for landed in ((2, 0), (1,), ()):  # the last start finds nothing new
        for i in landed:
            parts[i].write.parquet(f"{root}/landing/c{i}")
        _run(fs.start_orders(spark, f"{root}/landing/c*/*.parquet", raw.schema, f"{root}/orders"))
    kept = fs.kept_orders(spark, f"{root}/orders")
    batch = ful.orders_clean(raw)
    assert kept.count() == batch.count()
    assert _rows(kept.select("order_id", "order_date")) == _rows(batch.select("order_id", "order_date"))


def test_a_batch_that_stops_midway_or_runs_twice_changes_nothing(spark, odd):
    root = tempfile.mkdtemp(prefix="orders-stream-")
    raw = read_table(spark, odd, "raw_orders")
    for i, part in enumerate(_chunks(raw, 2)):
        part.write.parquet(f"{root}/landing/c{i}")
        _run(fs.start_orders(spark, f"{root}/landing/c*/*.parquet", raw.schema, f"{root}/orders"))
    stored = spark.read.parquet(f"{root}/orders/rows")
    before = stored.count()
    assert before == raw.count()
    # as after a stop in mid-batch: files that no finished batch names, and a last batch not marked as done
    stored.limit(5).write.parquet(f"{root}/left-over")
    for name in os.listdir(f"{root}/left-over"):
        if name.endswith(".parquet"):
            os.rename(f"{root}/left-over/{name}", f"{root}/orders/rows/{name}")
    done = f"{root}/orders/checkpoint/commits"
    os.rename(f"{done}/1", f"{root}/1")
    os.rename(f"{done}/.1.crc", f"{root}/.1.crc")
    _run(fs.start_orders(spark, f"{root}/landing/c*/*.parquet", raw.schema, f"{root}/orders"))
    assert os.path.exists(f"{done}/1")
    assert spark.read.parquet(f"{root}/orders/rows").count() == before


def test_fulfillment_stream_matches_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="fulfillment-stream-")
    orders = read_table(spark, odd, "raw_orders")
    ships = read_table(spark, odd, "raw_shipments")
    o, s = _chunks(orders, 2), _chunks(ships, 2)
    for first, second in ((0, 1), (1, 0)):  # half of the shipments land before their orders
        s[first].write.parquet(f"{root}/ships/c{first}")
        o[second].write.parquet(f"{root}/orders/c{second}")
        _run(fs.start_shipments(spark, f"{root}/ships/c*/*.parquet", ships.schema, f"{root}/tables/shipments"))
        _run(fs.start_orders(spark, f"{root}/orders/c*/*.parquet", orders.schema, f"{root}/tables/orders"))
    mart = fs.streamed_mart(spark, f"{root}/tables/orders", f"{root}/tables/shipments")
    batch = ful.fulfillment_fact(ful.orders_clean(orders), ful.shipments_clean(ships))
    cols = ["order_id", "shipping_cost", "carrier", "shipping_date", "delivery_date", "lead_time_delivery"]
    assert mart.count() == batch.count()
    assert _rows(mart.select(*cols)) == _rows(batch.select(*cols))

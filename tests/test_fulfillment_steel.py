"""Fulfillment and steel jobs against reference SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from emitwise.plans import fulfillment as ful
from emitwise.plans import fulfillment_sql, steel, steel_sql

SQL_CASES = [
    (ful.customer_order_summary_job, fulfillment_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    (ful.orders_staging_view_job, fulfillment_sql.ORDERS_STAGING_VIEW_SQL),
    (ful.shipments_clean_job, fulfillment_sql.SHIPMENTS_CLEAN_SQL),
    (ful.order_region_values_job, fulfillment_sql.ORDER_REGION_VALUES_SQL),
    (ful.orders_region_repair_job, fulfillment_sql.ORDERS_REGION_REPAIR_SQL),
    (ful.orders_duplicate_check_job, fulfillment_sql.ORDERS_DUPLICATE_CHECK_SQL),
    (ful.shipments_orphan_check_job, fulfillment_sql.SHIPMENTS_ORPHAN_CHECK_SQL),
    (ful.carrier_performance_job, fulfillment_sql.CARRIER_PERFORMANCE_SQL),
    (steel.sources_stage_job, steel_sql.STEEL_SOURCES_STAGE_SQL),
    (steel.ownership_stage_job, steel_sql.STEEL_OWNERSHIP_STAGE_SQL),
    (steel.attribution_job, steel_sql.STEEL_ATTRIBUTION_SQL),
    (steel.giants_job, steel_sql.STEEL_GIANTS_SQL),
    (steel.giants_by_entity_job, steel_sql.STEEL_GIANTS_BY_ENTITY_SQL),
    (steel.country_benchmark_job, steel_sql.STEEL_COUNTRY_BENCHMARK_SQL),
    (steel.country_share_job, steel_sql.STEEL_COUNTRY_SHARE_SQL),
    (steel.missing_shares_job, steel_sql.STEEL_MISSING_SHARES_SQL),
    (steel.zero_emitters_job, steel_sql.STEEL_ZERO_EMITTERS_SQL),
    (steel.share_range_check_job, steel_sql.OWNERSHIP_SHARE_RANGE_CHECK_SQL),
]


@pytest.mark.parametrize("job,ref", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, ref, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, ref)


def test_orders_clean_keeps_a_latest_record(spark, odd):
    got = ful.orders_clean_job(spark, odd)
    assert got.count() == got.select("order_id").distinct().count()
    cols, latest = duckdb_rows(odd, "SELECT order_id, max(order_at) FROM raw_orders GROUP BY order_id")
    exp = {r[0]: r[1] for r in latest}
    assert {r["order_id"]: r["order_date"] for r in got.collect()} == exp
    assert got.where(F.col("region") == "europe").count() == 0


def test_fact_grain_and_counts(spark, odd):
    fact = ful.fulfillment_fact_job(spark, odd)
    _, exp = duckdb_rows(
        odd,
        "WITH o AS (SELECT DISTINCT order_id FROM raw_orders) SELECT count(*) FROM o LEFT JOIN raw_shipments s USING (order_id)",
    )
    assert fact.count() == exp[0][0]
    perf = ful.carrier_performance_job(spark, odd)
    _, shipped = duckdb_rows(odd, "SELECT count(*) FROM raw_shipments s WHERE order_id IN (SELECT order_id FROM raw_orders)")
    assert perf.agg(F.sum("shipments")).first()[0] == shipped[0][0]


def test_fulfillment_small_cases(spark):
    ts = dt.datetime
    orders = spark.createDataFrame(
        [
            (1, 10, ts(2026, 1, 1, 8), "europe", Decimal("100.00")),
            (1, 10, ts(2026, 1, 1, 9), "Europe", Decimal("120.00")),
            (2, 11, ts(2026, 1, 1, 23), "EMEA", Decimal("50.00")),
            (3, 12, ts(2026, 1, 1, 0), "APAC", Decimal("70.00")),
            (4, 13, ts(2026, 1, 1, 0), "APAC", Decimal("80.00")),
            (5, 14, ts(2026, 1, 1, 0), None, Decimal("90.00")),
        ],
        "order_id long, customer_id long, order_at timestamp_ntz, region string, total_usd decimal(18,2)",
    )
    ships = spark.createDataFrame(
        [
            (100, 2, "DHL", ts(2026, 1, 2, 5), ts(2026, 1, 3, 0), Decimal("5.00")),
            (101, 3, "UPS", ts(2026, 1, 3, 0), None, Decimal("5.00")),
            (102, 4, "UPS", ts(2026, 1, 2, 0), None, Decimal("5.00")),
            (103, 1, "UPS", ts(2026, 1, 2, 0), ts(2026, 1, 6, 0), Decimal("5.00")),
            (104, 1, "UPS", ts(2026, 1, 2, 0), ts(2026, 1, 6, 0), Decimal("6.00")),
        ],
        "shipment_id long, order_id long, carrier string, shipped_at timestamp_ntz, delivered_at timestamp_ntz, shipping_cost decimal(18,2)",
    )
    clean = ful.orders_clean(orders)
    assert {r["order_id"]: r["region"] for r in clean.collect()}[1] == "Europe"
    fact = ful.fulfillment_fact(clean, ful.shipments_clean(ships))
    rows = {}
    for r in fact.collect():
        rows.setdefault(r["order_id"], []).append(r)
    assert (rows[2][0]["lead_time_shipping"], rows[2][0]["lead_time_delivery"], rows[2][0]["order_status"]) == (1, 1, "FAST_TRACK")
    assert rows[3][0]["order_status"] == "LOST_OR_DELAYED"
    assert rows[4][0]["order_status"] == "STANDARD"
    assert rows[5][0]["net_margin_usd"] is None and rows[5][0]["order_status"] == "STANDARD"
    assert len(rows[1]) == 2 and {r["net_margin_usd"] for r in rows[1]} == {Decimal("115.00"), Decimal("114.00")}


def test_steel_small_cases(spark):
    ts = dt.datetime
    sources = spark.createDataFrame(
        [
            (1, "a", "CHN", "s", "iron", ts(2023, 1, 1), ts(2023, 1, 31), 1000.0, "t"),
            (2, "b", "CHN", "s", "iron", ts(2023, 1, 1), ts(2023, 1, 31), 1000.0, "t"),
            (3, "c", "IND", "s", "iron", ts(2023, 1, 1), ts(2023, 1, 31), 1000.0, "t"),
            (4, "d", "IND", "s", "iron", ts(2022, 12, 31), ts(2023, 1, 31), 5.0, "t"),
            (5, "e", "IND", "s", "iron", ts(2025, 12, 1), ts(2026, 1, 1), 5.0, "t"),
        ],
        "source_id long, source_name string, iso3_country string, sector string, subsector string,"
        " start_time timestamp_ntz, end_time timestamp_ntz, emissions_quantity double, emissions_factor_units string",
    )
    owners = spark.createDataFrame(
        [
            (1, "p1", "o", "P1", "company", "60"),
            (1, "p2", "o", "P2", "company", " 40.0"),
            (2, "p1", "o", "P1", "company", "60"),
            (2, "p3", "o", "P3", "company", None),
        ],
        "source_id long, parent_entity_id string, immediate_source_owner string, parent_name string,"
        " parent_entity_type string, overall_share_percent string",
    )
    s = steel.sources_stage(sources)
    assert sorted(r["source_id"] for r in s.collect()) == [1, 2, 3]
    fact = steel.attribution(s, steel.ownership_stage(owners))
    w = sorted((r["source_id"], r["parent_id"], r["weighted_emissions_co2e"]) for r in fact.collect() if r["parent_id"])
    assert w == [(1, "p1", 600.0), (1, "p2", 400.0), (2, "p1", 600.0), (2, "p3", 1000.0)]
    unowned = [r for r in fact.collect() if r["source_id"] == 3]
    assert len(unowned) == 1 and unowned[0]["weighted_emissions_co2e"] == 1000.0
    bench = {r["country_code"]: r for r in steel.country_benchmark(fact).collect()}
    assert bench["CHN"]["total_weighted_emissions"] == 2600.0 and bench["IND"]["total_weighted_emissions"] == 1000.0
    assert bench["CHN"]["variance_from_global_avg"] == 800.0 and bench["IND"]["variance_from_global_avg"] == -800.0
    giants = {r["parent_name"]: (r["category_rank"], r["global_rank"]) for r in steel.giants(fact).collect()}
    assert giants == {"P1": (1, 1), "P3": (2, 2), "P2": (3, 3)}


def test_bad_share_text_fails(spark):
    owners = spark.createDataFrame(
        [(1, "p1", "o", "P1", "company", "sixty")],
        "source_id long, parent_entity_id string, immediate_source_owner string, parent_name string,"
        " parent_entity_type string, overall_share_percent string",
    )
    with pytest.raises(Exception):
        steel.ownership_stage(owners).collect()


def test_steel_quality_report(spark, sf001):
    rep = steel.quality_report_job(spark, sf001)
    rows = rep.collect()
    assert len(rows) == 18
    by = {(r["model"], r["column_name"], r["check"]): r for r in rows}
    rel = by[("ownership", "source_id", "relationship")]
    _, exp = duckdb_rows(sf001, steel_sql._STAGES + " SELECT count(*) FROM ownership WHERE source_id NOT IN (SELECT source_id FROM sources)")
    assert rel["failures"] == exp[0][0] and rel["status"] == ("pass" if exp[0][0] == 0 else "error")
    assert all(r["status"] in ("pass", r["severity"]) for r in rows)

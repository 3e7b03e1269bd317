"""Order history, backlog, joint owners, emissions inventory and load audit: reference SQL and hand-worked rows."""

from __future__ import annotations

import math
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from emitwise.functions.scalars import to_whole_number
from emitwise.plans import facilities, facility_jobs, fulfillment, fulfillment_sql, inventory, inventory_sql, steel, steel_sql, waste
from emitwise.sources.tables import Warehouse, read_table, shared_dir, write_and_read

CASES = [
    (fulfillment.order_history_job, fulfillment_sql.ORDER_HISTORY_SQL),
    (fulfillment.order_backlog_daily_job, fulfillment_sql.ORDER_BACKLOG_DAILY_SQL),
    (steel.joint_owners_job, steel_sql.STEEL_JOINT_OWNERS_SQL),
    (inventory.monthly_series_job, inventory_sql.EMISSIONS_MONTHLY_SERIES_SQL),
    (inventory.yearly_inventory_job, inventory_sql.EMISSIONS_INVENTORY_SQL),
    (inventory.owner_yearly_change_job, inventory_sql.OWNER_YEARLY_CHANGE_SQL),
    (inventory.inventory_vintages_job, inventory_sql.INVENTORY_VINTAGES_SQL),
    (fulfillment.revenue_ledger_job, fulfillment_sql.REVENUE_LEDGER_SQL),
    (fulfillment.delivery_curve_job, fulfillment_sql.DELIVERY_CURVE_SQL),
]
ORDERS = "order_id long, customer_id long, order_at timestamp_ntz, region string, total_usd decimal(18,2)"
SHIPMENTS = "shipment_id long, order_id long, shipped_at timestamp_ntz"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_laws_of_the_order_history(spark, odd):
    raw = read_table(spark, odd, "raw_orders")
    history = fulfillment.order_history(raw)
    rows = sorted(history.collect())
    for one, after in zip(rows, rows[1:], strict=False):
        assert one.valid_to == (after.valid_from if one.order_id == after.order_id else None)  # no gap, no overlap
        assert one.is_current == (one.order_id != after.order_id)  # exactly one current version
    latest = {r.order_id: r.order_date for r in fulfillment.orders_clean(raw).collect()}
    assert {r.order_id: r.valid_from for r in rows if r.is_current} == latest
    shuffled = raw.union(raw).orderBy(F.xxhash64(*raw.columns))  # another order of arrival, every record twice
    assert sorted(fulfillment.order_history(shuffled).collect()) == rows


def test_backlog_by_hand(spark):
    day = [datetime(2025, 1, d, 12) for d in range(1, 8)]
    orders = [
        (1, 1, day[0], "europe", 1), (1, 1, day[1], "EMEA", 1),  # placed on the 2nd, as the current version says
        (2, 1, day[0], None, 1),  # never shipped
        (3, 1, day[2], "EMEA", 1), (4, 1, day[5], "EMEA", 1),
    ]
    shipments = [(1, 1, day[4]), (2, 1, day[5]), (2, 1, day[5]), (3, 3, day[2]), (4, 2, None), (5, 99, day[1])]
    frames = spark.createDataFrame([(*o[:4], float(o[4])) for o in orders], ORDERS.replace("decimal(18,2)", "double")), spark.createDataFrame(shipments, SHIPMENTS)
    found = fulfillment.order_backlog_daily(*frames)
    rows = {(r.region, r.day.day): (r.open_orders, r.overdue_orders) for r in found.collect()}
    assert [rows["EMEA", d] for d in range(1, 7)] == [(0, 0), (1, 0), (1, 0), (1, 1), (0, 0), (1, 0)]
    assert [rows[None, d] for d in range(1, 7)] == [(1, 0), (1, 0)] + [(1, 1)] * 4
    assert len(rows) == 12
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Cross") + plan.count("Join Inner\n") == 1  # only the one row with the ends of the calendar


def test_backlog_of_odd_rows(spark):
    day = [datetime(2025, 1, d, 12) for d in range(1, 5)]
    orders = [(None, 1, day[0], "EMEA", 1.0), (None, 2, day[1], "APAC", 1.0), (1, 1, None, "LATAM", 1.0)]  # no id: one order of two versions
    orders += [(2, 1, day[3], "APAC", 1.0)] * 2 + [(3, 1, day[1], "APAC", None)]
    shipments = spark.createDataFrame([(1, None, day[2]), (2, 3, day[2]), (2, 3, day[2])], SHIPMENTS)
    frame = spark.createDataFrame(orders, ORDERS.replace("decimal(18,2)", "double"))
    rows = {(r.region, r.day.day): (r.open_orders, r.overdue_orders) for r in fulfillment.order_backlog_daily(frame, shipments).collect()}
    assert rows == {("APAC", 2): (2, 0), ("APAC", 3): (1, 0), ("APAC", 4): (2, 1)} | {("LATAM", d): (0, 0) for d in (2, 3, 4)}
    assert fulfillment.order_backlog_daily(frame.limit(0), shipments).collect() == []


def test_backlog_reads_each_table_once(spark, sf001, monkeypatch):
    frames = []
    monkeypatch.setattr(fulfillment, "write_and_read", lambda df, name: frames.append(df) or write_and_read(df, name))
    frames.append(fulfillment.order_backlog_daily_job(spark, sf001))
    plans = "\n".join(df._jdf.queryExecution().optimizedPlan().toString() for df in frames)
    scans = [line for line in plans.splitlines() if "Relation [" in line]
    assert [sum(column in line for line in scans) for column in ("total_usd", "delivered_at")] == [1, 1]
    read = [line for line in frames[0]._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert len(read) == 2 and "customer_id" not in "".join(read)


def test_joint_owners_by_hand(spark, monkeypatch):
    fact = [(1, "a", 5.0), (1, "a", 5.0), (1, "b", None), (1, None, 9.0), (2, "a", 1.0), (2, "b", 2.0), (2, "c", 4.0), (3, "c", 7.0)]
    frame = spark.createDataFrame(fact, "source_id long, parent_id string, weighted_emissions_co2e double")
    expected = [("a", "b", 2, 11.0, 2.0), ("a", "c", 1, 1.0, 4.0), ("b", "c", 1, 2.0, 4.0)]
    for together in (1000, 1):
        monkeypatch.setattr(steel, "OWNERS_TOGETHER", together)
        assert sorted(map(tuple, steel.joint_owners(frame).collect())) == expected


def test_series_and_inventory_by_hand(spark):
    month = [date(2024, m, 1) for m in range(1, 13)]
    late, later = datetime(2025, 1, 1), datetime(2025, 2, 1)
    reports = [
        ("solid", 1, None, month[0], 10.0, late), ("solid", 1, "IND", month[0], 4.0, later), ("solid", 1, "IND", month[0], 3.0, later),
        ("solid", 1, "USA", month[3], 10.0, late), ("solid", 1, "USA", month[2], None, late), ("solid", 1, "CHN", None, 5.0, late),
        ("steel", 1, None, month[1], 1.0, None), ("steel", 1, None, date(2026, 2, 1), 25.0, None),
    ]
    frame = spark.createDataFrame(reports, "feed string, source_id long, country string, month date, emissions double, loaded_at timestamp")
    series = inventory.monthly_series(frame)
    solid = sorted((r.month.month, r.emissions, r.status, r.country) for r in series.where("feed = 'solid'").collect())
    assert solid == [(1, 4.0, "reported", "USA"), (2, 6.0, "estimated", "USA"), (3, 8.0, "estimated", "USA"), (4, 10.0, "reported", "USA")]
    assert sorted(series.collect()) == sorted(inventory.monthly_series(frame.union(frame)).collect())
    totals = {(r.feed, r.year): r for r in inventory.yearly_inventory(series).collect()}
    steel_2025 = totals["steel", 2025]
    assert (steel_2025.site_months, steel_2025.estimated_months, steel_2025.previous_emissions) == (12, 12, sum(range(1, 12)))
    gap = inventory.yearly_inventory(series.where("feed = 'steel' AND year(month) <> 2025"))
    assert [r.previous_emissions for r in gap.collect()] == [None, None]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_audit_adds_up(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = {r.layer: r for r in sorted(facility_jobs.load_audit_job(spark, tables).collect())}
    assert [r.step for r in rows.values()] == [1, 2, 3, 4] and list(rows) == ["file", "bronze", "silver", "fact"]
    assert rows["file"].rows == read_table(spark, tables, "ghg_reports").count() and rows["file"].pct_of_file == 100
    bronze, silver = facility_jobs.bronze_load_job(spark, tables), facility_jobs.silver_clean_job(spark, tables)
    for layer, frame in (("bronze", bronze), ("silver", silver), ("fact", facility_jobs.fact_emissions_job(spark, tables))):
        n, emissions = frame.agg(F.count("*"), F.sum("total_reported_direct_emissions")).first()
        assert rows[layer].rows == n and rows[layer].total_emissions == pytest.approx(emissions)
    assert rows["silver"].rows_change == rows["silver"].rows - rows["bronze"].rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_emissions_peak_matches_sql(spark, request, which):
    """Without the month of the peak, which is open among equal sums; it must hold the peak, though."""
    tables = request.getfixturevalue(which)
    peaks = inventory.emissions_peak_job(spark, tables).persist()
    assert_same_rows(peaks.drop("peak_month"), tables, f"SELECT * EXCLUDE (peak_month) FROM ({inventory_sql.EMISSIONS_PEAK_SQL})")
    sums = peaks.select("feed", "source_id", F.col("month").alias("peak_month"), F.col("rolling_emissions").alias("at_peak"))
    assert peaks.join(sums, ["feed", "source_id", "peak_month"]).where("at_peak = peak_emissions").count() == peaks.count()


def test_closed_months_of_the_ledger_keep_their_files(spark):
    warehouse = Warehouse(spark, f"{shared_dir(spark)}/test-ledger-{uuid.uuid4().hex}")
    orders = [(1, 1, datetime(2025, 1, 5), "EMEA", 10.0), (2, 1, datetime(2025, 2, 5), None, 5.0)]
    later = [(1, 1, datetime(2025, 2, 7), "APAC", 12.0), (3, 1, datetime(2025, 3, 1), "EMEA", None)]
    kind = ORDERS.replace("decimal(18,2)", "double")

    def book(rows, since=None):
        raw = spark.createDataFrame(rows, kind).withColumn("total_usd", F.col("total_usd").cast("decimal(18,2)"))
        stored = fulfillment.book_months(warehouse, fulfillment.revenue_ledger(fulfillment.order_history(raw)), since)
        files = {r[0]: r[1] for r in stored.select("booking_month", F.input_file_name()).distinct().collect()}
        return sorted((r.booking_month.month, r.region or "", r.new_orders, float(r.booked_usd), float(r.reversed_usd)) for r in stored.collect()), files

    first, files = book(orders)
    assert first == [(1, "EMEA", 1, 10.0, 0.0), (2, "", 1, 5.0, 0.0)]
    second, after = book(orders + later, date(2025, 2, 1))
    assert second == [(1, "EMEA", 1, 10.0, 0.0), (2, "", 1, 5.0, 0.0), (2, "APAC", 0, 12.0, 0.0), (2, "EMEA", 0, 0.0, 10.0), (3, "EMEA", 1, 0.0, 0.0)]
    assert files[date(2025, 1, 1)] == after[date(2025, 1, 1)] and files[date(2025, 2, 1)] != after[date(2025, 2, 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sites_are_what_registry_ids_connect(spark, request, which):
    bronze = facility_jobs.bronze_load_job(spark, request.getfixturevalue(which))
    chain = spark.createDataFrame([(-i, f"{(i + 1) // 2}E{3 + i % 2}") for i in range(1, 60)], "facility_id long, frs_id string")
    rows = bronze.select("facility_id", "frs_id").union(chain).union(chain)
    links, registered = {}, rows.select("facility_id", to_whole_number("frs_id")).where("facility_id IS NOT NULL").distinct().collect()
    for facility, registry in registered:
        links.setdefault(("facility", facility), set())
        if registry is not None:
            links[("facility", facility)].add(("registry", registry))
            links.setdefault(("registry", registry), set()).add(("facility", facility))
    expected, seen = [], set()
    for start in links:
        if start not in seen:
            site, ahead = {start}, [start]
            while ahead:
                ahead = [n for node in ahead for n in links[node] if n not in site and not site.add(n)]
            seen |= site
            ids = [i for kind, i in site if kind == "facility"]
            expected += [(i, min(ids), len(ids), len(site) - len(ids)) for i in ids]
    assert sorted(map(tuple, facilities.site_master(rows).collect())) == sorted(expected)


def distance(a, b):
    (lat, lon), (to_lat, to_lon) = ((math.radians(x) for x in point) for point in (a, b))
    half = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_hotspots_equal_comparing_all_pairs(spark, sf001):
    # made-up places at a pole, on both sides of the 180th meridian, at one point, and out of range
    made_up = [(-1, 90.0, 0.0, 1.0), (-2, 89.95, 180.0, 2.0), (-3, 0.0, 179.99, 3.0), (-4, 0.0, -179.99, None), (-5, 5.0, 5.0, 1.0), (-6, 5.0, 5.0, None)]
    made_up += [(-6, 5.0, 5.0, 7.0), (-7, 95.0, 5.0, 1.0), (-8, None, 5.0, 1.0), (None, 5.0, 5.0, 1.0), (-9, 70.0, 70.0, None)]
    columns = ["facility_id", "latitude", "longitude", "total_reported_direct_emissions"]
    rows = facility_jobs.bronze_load_job(spark, sf001).select(*columns)
    rows = rows.union(spark.createDataFrame(made_up, "a long, b double, c double, d double"))
    best = {}
    for facility, lat, lon, emissions in rows.collect():
        if facility is not None and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            best[facility] = max(best.get(facility, ()), ((emissions is not None, emissions or 0), lat, lon))
    found = {r.facility_id: r for r in facilities.hotspots(rows).collect()}
    assert found.keys() == best.keys()
    for facility, (_, lat, lon) in best.items():
        near = [e for e, *place in best.values() if distance((lat, lon), place) <= 10]
        known = [e for there, e in near if there]
        row = found[facility]
        assert row.neighbours == len(near) - 1
        assert row.area_emissions == (pytest.approx(sum(known)) if known else None)


def places_around(lat, lon, n, spread):
    """Made-up places, spread evenly and the same in every run."""
    return [(max(-90.0, min(90.0, lat + spread * (i * 0.618 % 1 - 0.5))), (lon + spread * (i * 0.755 % 1 - 0.5) + 180) % 360 - 180) for i in range(n)]


def test_hotspots_in_dense_areas(spark):
    places = [(0.0, 0.0), (-0.0, 0.0), *places_around(0, 180, 80, 0.4), *places_around(-90, 20, 40, 0.4), *places_around(41, -87, 80, 0.4)]
    rows = [(i, *place, None if i % 7 == 0 else float(i)) for i, place in enumerate(places)]
    frame = spark.createDataFrame(rows, "facility_id long, latitude double, longitude double, total_reported_direct_emissions double")
    found = {r.facility_id: (r.neighbours, r.area_emissions) for r in facilities.hotspots(frame.union(frame)).collect()}
    for i, *place, _ in rows:
        near = [emissions for _, *other, emissions in rows if distance(place, other) <= 10]
        assert found.pop(i) == (len(near) - 1, pytest.approx(sum(e for e in near if e is not None)))
    assert not found and facilities.hotspots(frame.limit(0)).collect() == []


def test_cubes_to_search_meet_all_neighbours_once(spark):
    radius, axes = 600.0, ["x", "y", "z"]
    points = {}
    for i, (lat, lon) in enumerate(places_around(0, 0, 150, 0.6) + places_around(35, 100, 150, 0.6) + places_around(90, 0, 50, 0.6)):
        lat, lon = math.radians(lat), math.radians(lon)
        points[i] = tuple(radius * at for at in (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)))
    frame = spark.createDataFrame([(i, *at) for i, at in points.items()], "id int, at_x double, at_y double, at_z double")
    searched = [(r.id, (r.x, r.y, r.z)) for r in facilities._cubes_to_search(frame, axes, radius).collect()]
    home, cubes = {i: tuple(map(math.floor, at)) for i, at in points.items()}, set(searched)
    assert len(cubes) == len(searched) < 9 * len(points)  # of the 27 cubes around each
    for a in points:
        for b in points:
            if a < b and math.dist(points[a], points[b]) < 1:
                assert ((a, home[b]) in cubes) + ((b, home[a]) in cubes) == (2 if home[a] == home[b] else 1)


def test_forecast_beats_the_year_before_and_knows_nothing_later(spark, sf001):
    rows = write_and_read(inventory.reports(*(read_table(spark, sf001, name) for name in ("emissions_sources", *waste.FEEDS))), "test-reports")
    series = write_and_read(inventory.monthly_series(rows), "test-series")
    found = inventory.forecast(series).persist()
    assert found.where("forecast IS NULL OR isnan(forecast) OR (kind = 'forecast') <> (actual IS NULL)").count() == 0
    counts = found.groupBy("feed", "source_id", "kind").count()
    assert counts.where("count <> 12").count() == 0 and counts.where("kind = 'forecast'").count() == series.select("feed", "source_id").distinct().count()
    before = series.select("feed", "source_id", F.add_months("month", 12).alias("month"), F.col("emissions").alias("naive"))
    errors = found.where("kind = 'backtest'").join(before, ["feed", "source_id", "month"])
    ours, naive = errors.agg(F.median(F.abs(F.col("forecast") - F.col("actual"))), F.median(F.abs(F.col("naive") - F.col("actual")))).first()
    assert ours < naive

    last = series.groupBy("feed", "source_id").agg(F.add_months(F.max("month"), -12).alias("until"))
    changed = rows.join(last, ["feed", "source_id"]).withColumn("emissions", F.when(F.col("month") > F.col("until"), F.col("emissions") * 3 + 1).otherwise(F.col("emissions")))
    again = inventory.forecast(inventory.monthly_series(changed.select(rows.columns))).where("kind = 'backtest'")
    columns = ["feed", "source_id", "month", "forecast"]
    assert sorted(again.select(columns).collect()) == sorted(found.where("kind = 'backtest'").select(columns).collect())

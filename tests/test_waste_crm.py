"""Waste staging, intensity, incremental merge and marts; CRM hierarchies."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from emitwise.operators.incremental import MergeConflict
from emitwise.plans import crm, waste
from emitwise.sources.tables import Warehouse, shared_dir

RAW = (
    "source_id long, source_name string, iso3_country string, subsector string, start_time string,"
    " end_time string, emissions_quantity string, emissions_factor_units string, activity double,"
    " activity_units string, loaded_at timestamp_ntz"
)
T0 = dt.datetime(2025, 4, 1)


def solid(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_solid_dates_keys_and_units(spark):
    rows = [
        (1, "s1", "USA", "solid-waste-disposal", "03-01-2025", "2025-03-31", "10", "t of CO2e_20yr per t of waste", 5.0, "t of waste", T0),
        (1, "s1", "USA", "solid-waste-disposal", "2025-03-01", "2025-03-31", "1.5E+1", None, 0.0, "T OF WASTE", T0),
        (2, "s2", "USA", "other", "3-1-2025", "2025-03-31", None, "x", None, None, T0),
    ]
    st = waste.solid_stage(solid(spark, rows)).collect()
    assert st[0]["start_date"] == dt.date(2025, 3, 1) and st[1]["start_date"] is None and st[2]["start_date"] is None
    assert st[0]["emissions_uom"] == "MT CO2e" and st[0]["waste_uom"] == "tonnes" and st[1]["waste_uom"] == "T OF WASTE"
    assert st[2]["waste_type"] == "other" and st[1]["emissions_quantity"] == 15.0
    it = waste.intensity(waste.unioned_rows(waste.solid_stage(solid(spark, rows)))).collect()
    assert it[0]["asset_intensity_ratio"] == 2.0 and it[0]["intensity_uom"] == "CO2e"
    assert it[1]["asset_intensity_ratio"] is None and it[1]["intensity_uom"] is None
    assert it[0]["reporting_month"] == "Mar" and it[0]["reporting_year"] == 2025


def test_domestic_key(spark):
    rows = [(7, "d", "USA", "domestic-wastewater-treatment-and-discharge", "2025-01-01", "2025-01-31", "1", None, 1.0, None, T0)]
    st = waste.domestic_stage(spark.createDataFrame(rows, RAW)).first()
    assert st["primary_key"] == "18df691389af92a82b541f2262218cf1"
    other = waste.domestic_stage(spark.createDataFrame([(7, "d", "USA", "Domestic-X", "2025-01-01", "2025-01-31", "1", None, 1.0, None, T0)], RAW)).first()
    assert other["waste_type"] is None


def _rows(spark, items):
    raw = [
        (sid, f"s{sid}", "USA", "solid-waste-disposal", f"{m:02d}-01-{y}", f"{y}-{m:02d}-28", str(q), None, 1.0, None, T0)
        for sid, y, m, q in items
    ]
    return waste.intensity(waste.unioned_rows(waste.solid_stage(solid(spark, raw))))


def test_incremental_only_newer_years(spark):
    wh = Warehouse(spark, f"{shared_dir(spark)}/test-waste-{uuid.uuid4().hex[:8]}")
    first = waste.load_fact(wh, _rows(spark, [(1, 2024, 1, 10), (1, 2024, 2, 10)]))
    assert first.count() == 2
    second = waste.load_fact(wh, _rows(spark, [(1, 2024, 3, 10), (1, 2025, 1, 20), (2, 2025, 1, 5)]))
    years = sorted(r["reporting_year"] for r in second.collect())
    assert years == [2024, 2024, 2025, 2025]
    again = waste.load_fact(wh, _rows(spark, [(1, 2025, 1, 20)]))
    assert again.count() == 4


def test_merge_conflict_raises(spark):
    wh = Warehouse(spark, f"{shared_dir(spark)}/test-waste-{uuid.uuid4().hex[:8]}")
    dom = [(7, "d", "USA", "domestic-wastewater-treatment-and-discharge", f"{y}-{m:02d}-01", f"{y}-{m:02d}-28", "1", None, 1.0, None, T0)
           for y, m in [(2024, 1), (2025, 1), (2025, 2)]]
    rows = waste.intensity(waste.unioned_rows(waste.domestic_stage(spark.createDataFrame(dom, RAW))))
    waste.load_fact(wh, rows.where("reporting_year = 2024"))
    with pytest.raises(MergeConflict):
        waste.load_fact(wh, rows)


def test_marts_and_checks(spark, sf001):
    b = waste.benchmark_job(spark, sf001)
    assert b.count() > 0
    zero = b.where("country_sector_avg_intensity = 0 and intensity_variance is not null").count()
    assert zero == 0
    rep = waste.quality_report_job(spark, sf001).collect()
    assert len(rep) == 19
    dim = {(r["column_name"], r["check"]): r["failures"] for r in rep if r["model"] == "sites"}
    assert dim[("source_id", "unique")] == 0 and dim[("source_id", "not_null")] == 0


def test_benchmark_variance(spark):
    rows = spark.createDataFrame(
        [("k1", 1, "a", "USA", "solid-waste", 2025, "Jan", 1.0, 1.0, 1.0), ("k2", 2, "b", "USA", "solid-waste", 2025, "Jan", 3.0, 1.0, 3.0)],
        "waste_asset_key string, source_id long, source_name string, country string, waste_type string, reporting_year int,"
        " reporting_month string, emissions_mt_co2e double, waste_quantity_mt double, intensity_ration_co2e double",
    )
    out = {r["waste_asset_key"]: r for r in waste.benchmark_rows(rows, "intensity_ration_co2e", "emissions_mt_co2e").collect()}
    assert out["k1"]["intensity_variance"] == -0.5 and out["k2"]["intensity_variance"] == 0.5
    assert out["k2"]["sector_rank_in_country"] == 1


def brute_parents(rows):
    parent = {a: (p if p else None) for a, p in rows}
    out = {}
    for a in parent:
        seen, cur, depth = {a}, a, 0
        while True:
            p = parent[cur]
            if p is None:
                out[a] = ("top", a, 0) if cur == a else ("ok", cur, depth)
                break
            if p not in parent:
                out[a] = ("dangling", cur, depth)
                break
            if p in seen:
                out[a] = ("cycle", None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_ultimate_parents(spark, odd):
    # made-up account names for the test
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("e", "d"), ("x", "y"), ("y", "x"), ("z", "x"), ("t", "")]
    df = spark.createDataFrame(
        [(a, None, None, None, None, None, p) for a, p in rows],
        "account string, sector string, year_established int, revenue double, employees int, office_location string, subsidiary_of string",
    )
    got = {r["account"]: (r["status"], r["ultimate_parent"], r["depth"]) for r in crm.ultimate_parents(df).collect()}
    assert got == brute_parents(rows)
    real = spark.read.parquet(f"{odd}/crm_accounts.parquet")
    pairs = [(r["account"], r["subsidiary_of"]) for r in real.select("account", "subsidiary_of").collect()]
    got = {r["account"]: (r["status"], r["ultimate_parent"], r["depth"]) for r in crm.ultimate_parents(real).collect()}
    assert got == brute_parents(pairs)


def test_crm_tables_match_sql(spark, odd):
    from compare import assert_same_rows
    from emitwise.plans import crm_sql

    assert_same_rows(crm.crm_tables_job(spark, odd), odd, crm_sql.CRM_ACCOUNTS_SQL)


def test_ultimate_parents_match_sql(spark, odd, sf001):
    from compare import assert_same_rows
    from emitwise.plans import crm_sql

    for tables in (odd, sf001):
        assert_same_rows(crm.account_ultimate_parent_job(spark, tables), tables, crm_sql.ACCOUNT_ULTIMATE_PARENT_SQL)


def test_site_totals_keep_one_period_per_dated_site(spark):
    solid_rows = [(1, "s1", "USA", "solid-waste-disposal", f"{m:02d}-01-2025", f"2025-{m:02d}-28", "10", None, 1.0, None, T0) for m in (1, 2, 3)]
    dom_rows = [(2, "d1", "USA", "domestic-wastewater-treatment-and-discharge", f"2025-{m:02d}-01", f"2025-{m:02d}-28", "10", None, 1.0, None, T0)
                for m in (1, 2, 3)]
    rows = waste.intensity(
        waste.unioned(
            waste.solid_stage(spark.createDataFrame(solid_rows, RAW)),
            waste.domestic_stage(spark.createDataFrame(dom_rows, RAW)),
            waste.industrial_stage(spark.createDataFrame([], RAW)),
        )
    )
    totals = {r["source_name"]: r["total_emissions_mtco2e"] for r in waste.site_totals(waste.fact_rows(rows), waste.dim_sites(rows)).collect()}
    assert totals == {"s1": 10.0, "d1": 30.0}

"""Approximate queries against exact answers; tie-dependent reports against plain windows."""

from __future__ import annotations

import math

from compare import duckdb_rows
from emitwise.plans import facility_jobs as fj
from emitwise.plans import facility_sql
from emitwise.plans import fulfillment as ful
from emitwise.plans import steel, steel_sql
from emitwise.sources.tables import read_table


def _within(est: int, exact: int) -> bool:
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_estimates(spark, sf001):
    got = {(r["region"], r["order_month"]): (r["raw_rows"], r["approx_customers"]) for r in ful.customer_count_approx_job(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT region, CAST(date_trunc('month', order_at) AS DATE), count(*), count(DISTINCT customer_id) FROM raw_orders GROUP BY 1, 2",
    )
    assert len(got) == len(exact)
    for region, month, rows, customers in exact:
        est_rows, est = got[(region, month)]
        assert est_rows == rows and _within(est, customers)
    assets = {(r["country_code"], r["emission_year"]): r["approx_assets"] for r in steel.country_asset_count_approx_job(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001, steel_sql._STAGES + " SELECT country_code, year(start_date), count(DISTINCT source_id) FROM attribution GROUP BY 1, 2"
    )
    assert len(assets) == len(exact) and all(_within(assets[(c, y)], n) for c, y, n in exact)


def _rank_ok(values: list, estimate, q: float) -> bool:
    """The estimate is one of the values and its rank is within 1% of n of the exact rank."""
    vals = sorted(values)
    n = len(vals)
    if estimate not in vals:
        return False
    lo = vals.index(estimate) + 1
    hi = n - vals[::-1].index(estimate)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_percentile_estimates(spark, sf001):
    orders = read_table(spark, sf001, "raw_orders")
    rows = ful.fulfillment_rows(ful.orders_clean(orders), ful.shipments_clean(read_table(spark, sf001, "raw_shipments")))
    by_carrier = {}
    for r in rows.where("lead_time_delivery is not null").select("carrier", "lead_time_delivery").collect():
        by_carrier.setdefault(r[0], []).append(r[1])
    for r in ful.lead_time_percentiles(rows).collect():
        values = by_carrier[r["carrier"]]
        assert r["n"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, r[col], q), (r["carrier"], col)
    _, star = duckdb_rows(sf001, facility_sql._with("SELECT industry_type_sectors, total_reported_direct_emissions FROM star"))
    by_sector, everything = {}, []
    for sector, x in star:
        if x is not None:
            by_sector.setdefault(sector, []).append(x)
            everything.append(x)
    for r in fj.sector_median_approx(spark, sf001).collect():
        values = by_sector.get(r["industry_type_sectors"], [])
        assert r["n"] == len(values)
        assert (r["approx_median"] is None) if not values else _rank_ok(values, r["approx_median"], 0.5)
    b = fj.national_quartile_bounds_approx(spark, sf001).first()
    assert b["n"] == len(everything)
    assert all(_rank_ok(everything, b[c], q) for c, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)))


def _multiset(rows):
    """Rows as comparable tuples: floats rounded, NULL as a marker that sorts first."""
    norm = [tuple(("", "") if v is None else ("v", round(v, 4) if isinstance(v, float) else v) for v in r) for r in rows]
    return sorted(norm, key=str)


def test_tie_dependent_reports_match_plain_windows(spark, odd):
    x = "total_reported_direct_emissions"
    cum = facility_sql._with(f"""
        SELECT state, {x}, running, total, CAST(ROUND(CAST(running / NULLIF(total, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS pct
        FROM (SELECT state, {x}, sum({x}) OVER (PARTITION BY state ORDER BY {x} {{order}} ROWS UNBOUNDED PRECEDING) AS running,
                     sum({x}) OVER (PARTITION BY state) AS total FROM star)""")
    for job, order in ((fj.state_cumulative_share, "ASC NULLS LAST"), (fj.state_cumulative_share_largest_first, "DESC NULLS FIRST")):
        got = job(spark, odd).select("state", x, "running_total_emissions", "state_wise_emissions", "running_total_percentage").collect()
        _, exp = duckdb_rows(odd, cum.replace("{order}", order))
        exp = [r for r in exp if r[4] is not None and r[4] <= 80]
        assert _multiset(got) == _multiset(exp)
    got = fj.state_threshold_crossing(spark, odd).select("state", "cumulative_emissions").collect()
    _, exp = duckdb_rows(odd, cum.replace("{order}", "DESC NULLS FIRST"))
    first = {}
    for state, _x, running, _t, _p in exp:
        if running is not None and running >= 1_000_000:
            first[state] = min(first.get(state, math.inf), running)
    assert {(s, round(c, 3)) for s, c in got} == {(s, round(c, 3)) for s, c in first.items()}
    gap = fj.state_gap_to_previous(spark, odd).select("state", "dense_rank", "total_reported_emissions").collect()
    _, exp = duckdb_rows(odd, facility_sql._with(
        f"SELECT state, dense_rank() OVER (PARTITION BY state ORDER BY {x} DESC NULLS FIRST), {x} FROM star"))
    assert _multiset(gap) == _multiset(exp)


def test_registration_dedup_and_keys(spark, odd):
    dedup = fj.registration_dedup_job(spark, odd)
    _, exp = duckdb_rows(odd, facility_sql._with(
        "SELECT frs_id, min(facility_id) FROM silver WHERE frs_id IS NOT NULL GROUP BY frs_id"))
    got = {r["frs_id"]: r["facility_id"] for r in dedup.where("frs_id is not null").collect()}
    assert got == {f: i for f, i in exp}
    _, nulls = duckdb_rows(odd, facility_sql._with("SELECT count(*) FROM silver WHERE frs_id IS NULL"))
    assert dedup.where("frs_id is null").count() == nulls[0][0]
    keys = fj.industry_key_job(spark, odd).collect()
    pairs = {}
    for r in keys:
        pairs.setdefault(r["facility_industry_key"], set()).add((r["facility_id"], r["primary_naics_code"]))
    assert all(len(v) == 1 for v in pairs.values())
    assert len(pairs) == len({(r["facility_id"], r["primary_naics_code"]) for r in keys})


def test_gas_long_matches_unpivot(spark, sf001):
    got = fj.gas_long_job(spark, sf001).select("gas", "emissions").collect()
    gases = ["co2_emissions_non_biogenic", "methane_ch4_emissions", "nitrous_oxide_n2o_emissions", "hfc_emissions",
             "pfc_emissions", "sf6_emissions", "nf3_emissions"]
    union = " UNION ALL ".join(f"SELECT '{g}' AS gas, {g} AS emissions FROM fact WHERE {g} IS NOT NULL" for g in gases)
    _, exp = duckdb_rows(sf001, facility_sql._with(union))
    assert _multiset(got) == _multiset(exp)

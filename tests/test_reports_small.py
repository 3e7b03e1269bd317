"""Window reports on a small star with ties, zeros and NULLs, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emitwise.plans import reports as rep

STAR_ROWS = [
    ("TX", "A", "P", 600000.0),
    ("TX", "B", "P", 300000.0),
    ("TX", "C", "W", 300000.0),
    ("TX", "D", "W", 50000.0),
    ("CA", "E", "P", 1000000.0),
    ("CA", "F", "W", 0.0),
    ("NY", "G", "W", None),
    ("NY", "H", "P", 100.0),
]


@pytest.fixture(scope="module")
def star(spark):
    schema = "state string, facility_name string, industry_type_sectors string, total_reported_direct_emissions double"
    return spark.createDataFrame(STAR_ROWS, schema)


def by_name(df, *cols):
    return {r["facility_name"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_rank_comparison(star):
    r = rep.rank_comparison(star).collect()
    got = [(x["state"], x["total_reported_direct_emissions"], x["rank"], x["dense_rank"]) for x in r]
    assert ("TX", 300000.0, 2, 2) in got and ("TX", 50000.0, 4, 3) in got
    assert ("NY", None, 1, 1) in got and ("NY", 100.0, 2, 2) in got
    tx_rows = sorted(x["row_number"] for x in r if x["state"] == "TX")
    assert tx_rows == [1, 2, 3, 4]


def test_running_total_and_shares(star):
    rt = by_name(rep.running_total(star), "running_total_emissions", "total_emissions_by_state")
    assert rt["A"] == (600000.0, 1250000.0)
    assert rt["D"] == (1250000.0, 1250000.0)
    assert rt["G"] == (None, 100.0) and rt["H"] == (100.0, 100.0)
    sh = by_name(rep.share_of_group(star), "percentage_emissions_of_facility")
    assert sh["A"] == (48.0,) and sh["D"] == (4.0,) and sh["G"] == (None,) and sh["H"] == (100.0,)


def test_gap_to_previous(star):
    g = by_name(rep.gap_to_previous(star), "previous_rank_emission", "difference_in_emissions")
    assert g["A"] == (0.0, -600000.0)
    assert g["D"] == (300000.0, 250000.0)
    assert g["E"] == (0.0, -1000000.0) and g["F"] == (1000000.0, 1000000.0)
    assert g["G"] == (0.0, None) and g["H"] == (None, None)


def test_quartiles(star):
    q = by_name(rep.global_quartiles(star), "emissions_quartile")
    assert q["G"] == (1,) and q["E"] == (1,) and q["A"] == (2,) and q["D"] == (3,) and q["F"] == (4,) and q["H"] == (4,)
    assert sorted(v[0] for v in q.values()) == [1, 1, 2, 2, 3, 3, 4, 4]


def test_trail_behind_leader(star):
    t = by_name(rep.trail_behind_leader(star), "max_per_sector", "difference")
    assert t["A"] == (1000000.0, 400000.0) and t["C"] == (300000.0, 0.0) and t["G"] == (None, None)


def test_filters_and_cumulative(star):
    above = {r["facility_name"] for r in rep.above_group_mean(star).collect()}
    assert above == {"A", "E"}
    cs = by_name(rep.cumulative_share(star), "running_total_percentage")
    assert set(cs) == {"D", "B", "C", "F"} or set(cs) == {"D", "C", "B", "F"}
    assert cs["D"] == (4.0,) and cs["F"] == (0.0,)
    tc = {r["facility_name"] for r in rep.threshold_crossing(star).collect()}
    assert tc in ({"C", "E", "F"}, {"B", "E", "F"})
    ci = {r["state"]: (r["facility_count_for_top_50"], r["total_facilities_in_state"]) for r in rep.concentration_index(star).collect()}
    assert ci == {"TX": (2, 4), "CA": (1, 2)}


def test_median(star):
    m = by_name(rep.distance_from_median(star), "sector_median")
    assert m["A"] == (450000.0,) and m["C"] == (50000.0,)


def test_sigma_outliers(spark):
    rows = [("S", f"n{i}", float(v)) for i, v in enumerate([10, 10, 10, 10, 10, 10, 10, 10, 10, 100])]
    df = spark.createDataFrame(rows, "industry_type_sectors string, facility_name string, total_reported_direct_emissions double")
    out = rep.sigma_outliers(df).collect()
    assert [r["facility_name"] for r in out] == ["n9"] and out[0]["outlier_flag"] == "OUTLIER"


def test_open_order_reports_match_plain_windows(spark, sf001):
    """Running totals and previous values agree with a one-task window up to the order of ties."""
    from emitwise.plans.facilities import star_from_raw

    star = star_from_raw(spark, sf001).cache()
    got = rep.running_total(star).groupBy("state").agg(
        F.sort_array(F.collect_list("running_total_emissions")).alias("v")
    )
    w = Window.partitionBy("state").orderBy(F.col("total_reported_direct_emissions").desc_nulls_first())
    exp = star.select(
        "state", F.sum("total_reported_direct_emissions").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("r")
    ).groupBy("state").agg(F.sort_array(F.collect_list("r")).alias("v"))
    a = {r["state"]: [round(x, 3) for x in r["v"]] for r in got.collect()}
    b = {r["state"]: [round(x, 3) for x in r["v"]] for r in exp.collect()}
    assert a == b
    q = rep.global_quartiles(star).groupBy("emissions_quartile").count().orderBy("emissions_quartile").collect()
    n = star.count()
    sizes = [r["count"] for r in q]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)

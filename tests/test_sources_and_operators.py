"""CSV loading, scalar functions and the skew-safe ordered operator."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from emitwise.functions import scalars
from emitwise.operators.ordered import ordered_stats
from emitwise.plans import facilities as fac
from emitwise.plans import reports as rep

HEADER = ",".join(fac.FACILITY_COLUMNS)


def _line(facility_id="1", frs="110000000001", name="Plant", lat="30.1", naics="221112", x="10.5", extra=None):
    fields = [facility_id, frs, name, "City", "TX", "01234", "1 Main St", "County", lat, "-90.0", naics, "C", "Power Plants", x]
    fields += ["0"] * 13
    if extra is not None:
        fields = fields[:extra] if extra < len(fields) else fields + ["9"] * (extra - len(fields))
    return ",".join(fields)


def test_tolerant_csv_load(spark):
    # made-up facility lines: tokens, quoted commas, bad values and wrong field counts
    lines = [
        HEADER,
        _line(lat="confidential"),
        _line(name='"Plant, Unit 2 "'),
        _line(x="n.a."),
        _line(facility_id="ID-12"),
        _line(frs="n/a", x="NULL"),
        _line(extra=20),
        _line(extra=30),
        _line(frs="1.10000001234E+11"),
    ]
    folder = tempfile.mkdtemp(prefix="facility-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    text = fac.read_facility_files(spark, folder)
    tagged = fac.tag_rows(text).collect()
    status = [r["load_status"] for r in tagged]
    assert status == ["accepted", "accepted", "rejected", "rejected", "accepted", "rejected", "rejected", "accepted"]
    assert tagged[0]["latitude"] is None and tagged[1]["facility_name"] == "Plant, Unit 2 "
    assert tagged[0]["zip_code"] == "01234"
    assert "total_reported_direct_emissions" in tagged[2]["reject_reason"] and tagged[5]["reject_reason"] == "malformed line"
    silver = fac.silver_clean(fac.bronze_rows(text)).collect()
    assert [r["frs_id"] for r in silver] == [110000000001, 110000000001, None, 110000001234]
    preview = fac.preview_facility_files(spark, folder).collect()
    assert len(preview) == 8 and preview[3]["facility_id"] == "ID-12"


def test_scalars(spark):
    df = spark.createDataFrame([("1.10000001234E+11",), ("12.5",), ("n/a",), ("42",)], "s string")
    got = [r[0] for r in df.select(scalars.to_whole_number("s")).collect()]
    assert got == [110000001234, None, None, 42]
    r = spark.range(1).select(
        scalars.round_half_up(F.lit(48766.662) - F.lit(18445.227), 2).alias("a"),
        scalars.round_half_up(F.lit(-2.5), 0).alias("b"),
        scalars.safe_ratio(F.lit(1.0), F.lit(0.0)).alias("c"),
        scalars.hash_key(F.lit(7), F.lit("USA"), F.lit(None).cast("string")).alias("d"),
    ).first()
    assert r["a"] == 30321.44 and r["b"] == -3.0 and r["c"] is None
    assert len(r["d"]) == 32


def test_ordered_stats_matches_plain_windows(spark):
    random.seed(7)
    rows = []
    for i in range(2500):
        g = random.choice(["hot"] * 8 + ["b", "c", None])
        x = random.choice([None, 0.0, 0.0, 0.0, 2.5] + [float(random.randint(1, 40))] * 5)
        rows.append((i, g, x))
    df = spark.createDataFrame(rows, "id long, g string, x double")
    for desc in (True, False):
        for nulls_largest in (True, False):
            got = ordered_stats(df, ["g"], "x", descending=desc, nulls_largest=nulls_largest, partitions=6)
            nf = nulls_largest == desc
            o = F.col("x")
            o = (o.desc_nulls_first() if nf else o.desc_nulls_last()) if desc else (o.asc_nulls_first() if nf else o.asc_nulls_last())
            w = Window.partitionBy("g").orderBy(o)
            exp = df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
            j = got.join(exp, "id")
            assert j.where("rank != r or dense_rank != d").count() == 0
            w2 = Window.partitionBy("g").orderBy("row_number")
            chk = got.select(
                "g", "x", "row_number", "running_sum", "previous", "rank",
                F.lag("running_sum").over(w2).alias("prs"), F.lag("x").over(w2).alias("px"), F.lag("rank").over(w2).alias("prk"),
            )
            assert chk.where("row_number > 1 and (rank < prk or abs(coalesce(running_sum,0) - coalesce(prs,0) - coalesce(x,0)) > 1e-9 or not (previous <=> px))").count() == 0
            assert chk.where("row_number = 1 and previous is not null").count() == 0
            per = got.groupBy("g").agg(F.count("*").alias("n"), F.max("row_number").alias("m"), F.count_distinct("row_number").alias("k"))
            assert per.where("n != m or n != k").count() == 0


def test_group_median_exact(spark):
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 9, 8]] + [("b", 2.0), ("b", None), (None, 4.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["m"] for r in rep.group_median(df, "g", "x", "m").collect()}
    assert got == {"a": 4.0, "b": 2.0, None: 4.0, "c": None}


def test_fact_grain_pairs_rows_of_a_facility(spark):
    # made-up silver rows: facility 1 reported twice, facility 2 without subparts
    cols = fac.SILVER_COLUMNS
    base = {c: None for c in cols}

    def row(**kw):
        r = dict(base, **kw)
        return tuple(r[c] for c in cols)

    rows = [
        row(facility_id=1, facility_name="A", state="TX", primary_naics_code=221112, industry_type_subparts="C",
            industry_type_sectors="Power Plants", total_reported_direct_emissions=10.0, frs_id=5),
        row(facility_id=1, facility_name="A2", state="TX", primary_naics_code=221112, industry_type_subparts="C",
            industry_type_sectors="Power Plants", total_reported_direct_emissions=20.0, frs_id=5),
        row(facility_id=2, facility_name="B", state="CA", primary_naics_code=221112, industry_type_subparts=None,
            industry_type_sectors="Power Plants", total_reported_direct_emissions=30.0, frs_id=6),
    ]
    schema = ", ".join(f"{c} {dict(fac.FACILITY_SCHEMA).get(c, 'bigint')}" for c in cols).replace("frs_id string", "frs_id bigint")
    silver = spark.createDataFrame(rows, schema)
    fact = fac.fact_emissions(silver, fac.dim_facilities(silver), fac.dim_industries(silver))
    assert fact.count() == 4
    assert sorted(r["total_reported_direct_emissions"] for r in fact.collect()) == [10.0, 10.0, 20.0, 20.0]
    star = fac.star(silver)
    assert sorted((r["facility_name"], r["total_reported_direct_emissions"]) for r in star.collect()) == [
        ("A", 10.0), ("A", 20.0), ("A2", 10.0), ("A2", 20.0)
    ]

"""Invariants of the pipelines and properties of their physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from emitwise.operators import ordered
from emitwise.plans import facilities as fac
from emitwise.plans import facility_jobs as fj
from emitwise.plans import reports as rep
from emitwise.plans import steel
from emitwise.sources.tables import write_and_read


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_keys_are_one_to_n(spark, odd):
    silver = fac.silver_from_tables(spark, odd)
    dims = fac.dim_facilities(silver)
    n = dims.count()
    agg = dims.agg(F.min("facility_id_int"), F.max("facility_id_int"), F.count_distinct("facility_id_int")).first()
    assert tuple(agg) == (1, n, n)
    ordered = [r["facility_id"] for r in dims.orderBy("facility_id_int").collect()]
    non_null = [x for x in ordered if x is not None]
    assert non_null == sorted(non_null) and ordered[len(non_null):] == [None] * (n - len(non_null))
    ind = fac.dim_industries(silver)
    m = ind.count()
    assert tuple(ind.agg(F.min("industry_type_id"), F.max("industry_type_id"), F.count_distinct("industry_type_id")).first()) == (1, m, m)


def test_full_shares_conserve_emissions(spark, sf001):
    s, o = steel._stages(spark, sf001)
    full = o.groupBy("source_id").agg(F.sum("ownership_percent").alias("p"), F.count_if(F.col("ownership_percent").isNull()).alias("nn"))
    full = full.where("p = 100 and nn = 0").select("source_id")
    fact = steel.attribution(s.join(full, "source_id", "left_semi"), o)
    emitted = s.join(full, "source_id", "left_semi").agg(F.sum("emissions_quantity")).first()[0]
    attributed = fact.agg(F.sum("weighted_emissions_co2e")).first()[0]
    assert abs(emitted - attributed) <= 1e-6 * max(1.0, abs(emitted))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            star = fac.star_from_raw(spark, sf001)
            out = rep.rank_comparison(star).select("state", "total_reported_direct_emissions", "rank", "dense_rank")
            return sorted(out.collect(), key=lambda r: [(v is None, str(v)) for v in r])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert rows(3) == rows(13)


def test_plans_stay_in_the_jvm(spark, sf001):
    df = fj.state_running_total(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_large_groups_and_ties_spread_over_partitions(spark, monkeypatch):
    written = {}

    def keep(df, name):
        written[name] = write_and_read(df, name)
        return written[name]

    monkeypatch.setattr(ordered, "write_and_read", keep)
    zeros = spark.range(20_000).select(F.lit("one").alias("g"), F.lit(0.0).alias("x"))
    ranks = ordered.ordered_stats(zeros, ["g"], "x", descending=True, partitions=10)
    assert ranks.where("rank <> 1 OR dense_rank <> 1").isEmpty()
    largest = written["ordered-rows"].groupBy(ordered.PART).count().agg(F.max("count")).first()[0]
    assert largest < 5_000


def test_no_row_is_lost_when_the_input_changes_between_evaluations(spark):
    # stands for sums of doubles, whose last digit depends on the order in which shuffled rows arrive
    rows = spark.range(500).select("id", (F.col("id") % 5).alias("g"), (F.col("id") + F.rand() * 1e-9).alias("x"))
    got = ordered.ordered_stats(rows, ["g"], "x", descending=True, partitions=7)
    assert got.select("g", "row_number").distinct().count() == 500
    assert got.where("row_number <> dense_rank OR row_number <> 100 - floor(id / 5)").isEmpty()

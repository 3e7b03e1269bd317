"""Steel emissions attributed to owners.

* ``sources_stage``: plant emission periods renamed, times as dates, kept
  when the start year is at least 2023 and the end year below 2026.
* ``ownership_stage``: ownership links renamed, share text read as a number
  (text that is not a number fails the job).
* ``attribution``: each staged period once per owner of its plant (or once
  without owner), emissions weighted by the share, a missing share counting
  as 100 percent. Shares are not normalised.
* marts: companies ranked by attributed emissions (``giants``), and country
  totals per year against the year's mean country total (``country_benchmark``).
* audits and the 18 declared checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.functions.scalars import parse_number_strict, round_half_up, safe_ratio
from emitwise.operators.aggregates import approx_distinct
from emitwise.operators.ordered import DENSE_RANK, group_stats, ordered_stats
from emitwise.operators.quality import ERROR, WARN, Check, check_range, quality_report
from emitwise.sources.tables import Warehouse, publish_view, read_table, write_and_read

PROJECT = "steel"
ATTRIBUTION_COLUMNS = [
    "source_id",
    "parent_id",
    "source_name",
    "parent_name",
    "parent_type",
    "country_code",
    "start_date",
    "end_date",
    "emissions_quantity",
    "uom",
    "effective_ownership_percentage",
    "weighted_emissions_co2e",
]


#: A task pairs so many owners of a plant with all of its owners.
OWNERS_TOGETHER = 1000


def sources_stage(raw: DataFrame, first_year: int = 2023, end_year: int = 2026) -> DataFrame:
    """Periods starting in ``first_year`` or later and ending before ``end_year``.

    Compared with timestamp literals so the filter reaches the Parquet scan;
    NULL times drop out.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    lo = F.lit(f"{first_year}-01-01 00:00:00").cast(raw.schema["start_time"].dataType)
    hi = F.lit(f"{end_year}-01-01 00:00:00").cast(raw.schema["end_time"].dataType)
    return raw.where((start >= lo) & (end < hi)).select(
        "source_id",
        "source_name",
        F.col("iso3_country").alias("country_code"),
        "sector",
        "subsector",
        start.cast("date").alias("start_date"),
        end.cast("date").alias("end_date"),
        "emissions_quantity",
        F.col("emissions_factor_units").alias("uom"),
    )


def ownership_stage(raw: DataFrame) -> DataFrame:
    """Ownership links renamed; the share text read as a percent number (see :func:`parse_number_strict`)."""
    return raw.select(
        "source_id",
        F.col("parent_entity_id").alias("parent_id"),
        F.col("immediate_source_owner").alias("source_owner"),
        "parent_name",
        F.col("parent_entity_type").alias("parent_type"),
        parse_number_strict("overall_share_percent").alias("ownership_percent"),
    )


def attribution(sources: DataFrame, ownership: DataFrame) -> DataFrame:
    """Each staged period once per owner (or once without), weighted by share."""
    o = ownership.select("source_id", "parent_id", "parent_name", "parent_type", "ownership_percent")
    j = sources.join(o, "source_id", "left")
    eff = F.coalesce(F.col("ownership_percent"), F.lit(100.0))
    return j.select(
        "source_id",
        "parent_id",
        "source_name",
        "parent_name",
        "parent_type",
        "country_code",
        "start_date",
        "end_date",
        "emissions_quantity",
        "uom",
        eff.alias("effective_ownership_percentage"),
        (F.col("emissions_quantity") * eff / 100).alias("weighted_emissions_co2e"),
    )


def company_totals(fact: DataFrame) -> DataFrame:
    """Attributed emissions of each company (name and type, exact text)."""
    named = fact.where(F.col("parent_name").isNotNull()).groupBy("parent_name", "parent_type")
    return named.agg(F.sum("weighted_emissions_co2e").alias("total_co2e_impact_tonnes"))


def giants(fact: DataFrame) -> DataFrame:
    """Companies by total attributed emissions.

    Dense ranks within the type and overall, largest first, a NULL total
    counting as largest.
    """
    r = ordered_stats(company_totals(fact), ["parent_type"], "total_co2e_impact_tonnes", descending=True, outputs=[DENSE_RANK])
    r = r.withColumnRenamed(DENSE_RANK, "category_rank")
    r = ordered_stats(r, [], "total_co2e_impact_tonnes", descending=True, outputs=[DENSE_RANK])
    return r.select(
        "parent_name", "parent_type", "total_co2e_impact_tonnes", "category_rank", F.col(DENSE_RANK).alias("global_rank")
    )


def giants_by_entity(fact: DataFrame) -> DataFrame:
    """Parent entities (by id) by total attributed emissions, with name spellings seen."""
    totals = (
        fact.where(F.col("parent_id").isNotNull())
        .groupBy("parent_id")
        .agg(
            F.sum("weighted_emissions_co2e").alias("total_co2e_impact_tonnes"),
            F.count_distinct("parent_name").alias("names"),
        )
    )
    r = ordered_stats(totals, [], "total_co2e_impact_tonnes", descending=True, outputs=[DENSE_RANK])
    return r.select("parent_id", "total_co2e_impact_tonnes", "names", F.col(DENSE_RANK).alias("global_rank"))


def joint_owners(fact: DataFrame) -> DataFrame:
    """Pairs of parent ids that own plants together, with the emissions that each bears at the shared plants.

    Attribution rows are summed per plant and parent first, so neither repeated rows nor several links of
    one parent multiply. The pairs of a plant with many owners are spread over several tasks.
    """
    owners = fact.where(F.col("parent_id").isNotNull()).groupBy("source_id", "parent_id").agg(F.sum("weighted_emissions_co2e").alias("emissions"))
    shared = owners.groupBy("source_id").agg(F.ceil(F.count("*") / OWNERS_TOGETHER).alias("parts"), F.count("*").alias("n")).where("n > 1")
    owners = owners.join(shared, "source_id")
    one = owners.select("source_id", F.pmod(F.xxhash64("parent_id"), "parts").alias("part"), F.col("parent_id").alias("parent_a"), F.col("emissions").alias("a"))
    other = owners.select(
        "source_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("parent_id").alias("parent_b"),
        F.col("emissions").alias("b"),
    )
    pairs = one.join(other, ["source_id", "part"]).where("parent_a < parent_b").groupBy("parent_a", "parent_b")
    return pairs.agg(F.count("*").alias("shared_plants"), F.sum("a").alias("emissions_a"), F.sum("b").alias("emissions_b"))


def _country_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("emission_year", F.year("start_date"))


def country_benchmark(fact: DataFrame) -> DataFrame:
    """Per country and year: plants, totals and the signed gap to the year's mean country total."""
    per = (
        _country_year(fact)
        .groupBy("country_code", "emission_year")
        .agg(
            F.count_distinct("source_id").alias("asset_count"),
            F.sum("weighted_emissions_co2e").alias("total_weighted_emissions"),
            F.avg("weighted_emissions_co2e").alias("avg_emissions_per_asset"),
        )
    )
    r = group_stats(per, ["emission_year"], {"global_avg_country_emissions": F.avg("total_weighted_emissions")})
    return r.select(
        "country_code",
        "emission_year",
        "asset_count",
        "total_weighted_emissions",
        "avg_emissions_per_asset",
        "global_avg_country_emissions",
        (F.col("total_weighted_emissions") - F.col("global_avg_country_emissions")).alias("variance_from_global_avg"),
    )


def country_share(fact: DataFrame) -> DataFrame:
    """Each country's percentage of the year's total attributed emissions."""
    per = (
        _country_year(fact)
        .groupBy("country_code", "emission_year")
        .agg(F.sum("weighted_emissions_co2e").alias("total_weighted_emissions"))
    )
    r = group_stats(per, ["emission_year"], {"year_total": F.sum("total_weighted_emissions")})
    return r.select(
        "country_code",
        "emission_year",
        "total_weighted_emissions",
        "year_total",
        round_half_up(safe_ratio(F.col("total_weighted_emissions"), F.col("year_total")) * 100, 2).alias("share_pct"),
    )


def country_asset_count_approx(fact: DataFrame) -> DataFrame:
    """Estimated distinct plants per country and year, with the exact row count."""
    return approx_distinct(
        _country_year(fact),
        ["country_code", "emission_year"],
        "source_id",
        "approx_assets",
        extra={"attribution_rows": F.count(F.lit(1))},
    ).select("country_code", "emission_year", "attribution_rows", "approx_assets")


def unowned_emissions(fact: DataFrame) -> DataFrame:
    """Per country and year: emissions of staged periods whose plant has no owner link.

    These count in the country benchmark but in no company ranking.
    """
    return (
        _country_year(fact.where(F.col("parent_id").isNull()))
        .groupBy("country_code", "emission_year")
        .agg(
            F.count_distinct("source_id").alias("unowned_assets"),
            F.count(F.lit(1)).alias("periods"),
            F.sum("emissions_quantity").alias("unowned_emissions"),
        )
    )


def missing_shares(ownership: DataFrame) -> DataFrame:
    """Ownership links without a share."""
    return ownership.where(F.col("ownership_percent").isNull()).select("source_id", "parent_id", "parent_name")


def zero_emitters(sources: DataFrame) -> DataFrame:
    """Staged periods reporting zero or negative emissions (NULL not listed)."""
    return sources.where(F.col("emissions_quantity") <= 0).select("source_name", "country_code", "emissions_quantity")


def share_out_of_range(ownership: DataFrame) -> DataFrame:
    """Ownership links whose share lies outside 0..100 percent."""
    return check_range(ownership, "ownership_percent", 0.0, 100.0)


# The 18 declared checks of the steel project.
STEEL_CHECKS = [
    Check("sources", "source_id", "not_null", ERROR),
    Check("sources", "country_code", "not_null", ERROR),
    Check("sources", "source_id", "unique", WARN),
    Check("sources", "emissions_quantity", "not_null", WARN),
    Check("sources", "emissions_quantity", "positive", WARN),
    Check("ownership", "source_id", "not_null", ERROR),
    Check("ownership", "parent_id", "not_null", ERROR),
    Check("ownership", "source_id", "relationship", ERROR, parent=("sources", "source_id")),
    Check("ownership", "source_id", "unique", WARN),
    Check("ownership", "ownership_percent", "not_null", WARN),
    Check("ownership", "ownership_percent", "share_not_null", WARN),
    Check("attribution", "source_id", "not_null", ERROR),
    Check("attribution", "effective_ownership_percentage", "not_null", ERROR),
    Check("attribution", "weighted_emissions_co2e", "not_null", WARN),
    Check("giants", "parent_name", "not_null", ERROR),
    Check("giants", "total_co2e_impact_tonnes", "not_null", ERROR),
    Check("giants", "parent_name", "unique", ERROR),
    Check("benchmark", "country_code", "not_null", ERROR),
]


def steel_quality(sources: DataFrame, ownership: DataFrame, fact: DataFrame, top: DataFrame, bench: DataFrame) -> DataFrame:
    tables = {"sources": sources, "ownership": ownership, "attribution": fact, "giants": top, "benchmark": bench}
    return quality_report(tables, STEEL_CHECKS)


# ---------------------------------------------------------------- jobs


def _stages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    s = sources_stage(read_table(spark, tables_dir, "emissions_sources"))
    o = ownership_stage(read_table(spark, tables_dir, "sources_ownership"))
    return s, o


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution(*_stages(spark, tables_dir))


def sources_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the staged plant periods (2023 to 2025) as a view."""
    return publish_view(_stages(spark, tables_dir)[0], "stg_emissions_sources")


def ownership_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the staged ownership links as a view."""
    return publish_view(_stages(spark, tables_dir)[1], "stg_emissions_ownership")


def attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the attribution fact: each staged period once per owner, weighted by share."""
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    return wh.replace(_fact(spark, tables_dir), "core", "fct_steel_emissions_attribution")


def joint_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of parent companies with plants in common."""
    return joint_owners(_fact(spark, tables_dir))


def giants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the company ranking by attributed emissions, within type and overall."""
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    return wh.replace(giants(_fact(spark, tables_dir)), "marts", "dim_steel_giants")


def giants_by_entity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent entities ranked by attributed emissions, grouped by entity id."""
    return giants_by_entity(_fact(spark, tables_dir))


def country_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the per-country, per-year benchmark against the year's mean country total."""
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    return wh.replace(country_benchmark(_fact(spark, tables_dir)), "marts", "country_emissions_benchmarking")


def country_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of the year's total attributed emissions."""
    return country_share(_fact(spark, tables_dir))


def country_asset_count_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct plants per country and year."""
    return country_asset_count_approx(_fact(spark, tables_dir))


def unowned_emissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year, emissions of plant periods without an owner link."""
    return unowned_emissions(_fact(spark, tables_dir))


def missing_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the audit of ownership links without a share."""
    return publish_view(missing_shares(_stages(spark, tables_dir)[1]), "test_null_ownership_percent_companies")


def zero_emitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the audit of staged periods with zero or negative emissions."""
    return publish_view(zero_emitters(_stages(spark, tables_dir)[0]), "test_sources_with_no_emissions")


def share_range_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ownership links whose share lies outside 0..100 percent."""
    return share_out_of_range(_stages(spark, tables_dir)[1])


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 declared steel checks with failures and status."""
    s, o = _stages(spark, tables_dir)
    fact = write_and_read(attribution(s, o), "steel-attribution")  # several checks read it
    return steel_quality(s, o, fact, company_totals(fact), country_benchmark(fact))


def build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages, attribution, both marts, audits and checks; returns the attribution table.

    Every table replaces its previous version and later steps read the
    written tables. The check report is written to ``audit/steel_checks``.
    """
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    s, o = _stages(spark, tables_dir)
    publish_view(s, "stg_emissions_sources")
    publish_view(o, "stg_emissions_ownership")
    fact = wh.replace(attribution(s, o), "core", "fct_steel_emissions_attribution")
    top = wh.replace(giants(fact), "marts", "dim_steel_giants")
    bench = wh.replace(country_benchmark(fact), "marts", "country_emissions_benchmarking")
    publish_view(missing_shares(o), "test_null_ownership_percent_companies")
    publish_view(zero_emitters(s), "test_sources_with_no_emissions")
    wh.replace(steel_quality(s, o, fact, top, bench), "audit", "steel_checks")
    return fact

"""Waste emissions benchmarking over three feeds.

* Three staging steps recode labels and units, parse dates and add an MD5
  surrogate key. Solid waste keeps unknown subsectors; the two wastewater
  feeds turn them into NULL. Solid and industrial start dates are read
  leniently as ``MM-dd-yyyy`` (other forms become NULL); domestic dates and
  all end dates are cast strictly. The domestic key has no dates, so it
  repeats across periods.
* ``unioned`` stacks the feeds with reporting year and month abbreviation;
  ``intensity`` adds emissions per unit of activity.
* ``dim_sites`` keeps one row per site, from its latest year.
* The fact is loaded in full on the first run; later runs merge by key only
  rows of years newer than any loaded.
* Marts total and benchmark the fact through the site dimension.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.functions.scalars import hash_key, parse_date_lenient, parse_date_strict, parse_number_strict, recode, safe_ratio
from emitwise.operators.incremental import apply_merge, high_water_filter
from emitwise.operators.ordered import DENSE_RANK, group_stats, ordered_stats
from emitwise.operators.quality import ERROR, WARN, Check, quality_report
from emitwise.operators.relational import sort_rows
from emitwise.sources.tables import Warehouse, publish_view, read_table, write_and_read

PROJECT = "waste"
FEEDS = ("solid_waste_emissions", "domestic_wastewater_emissions", "industrial_wastewater_emissions")
STAGE_COLUMNS = [
    "source_id",
    "source_name",
    "country",
    "waste_type",
    "start_date",
    "end_date",
    "emissions_quantity",
    "emissions_uom",
    "waste_generated",
    "waste_uom",
    "primary_key",
]
FACT_COLUMNS = [
    "waste_asset_key",
    "reporting_year",
    "reporting_month",
    "emissions_mt_co2e",
    "waste_quantity_mt",
    "intensity_ration_co2e",
    "dbt_updated_at",
]

# Recodes of the three feeds: subsector → waste type, factor unit → 'MT CO2e',
# activity unit → waste unit.
SOLID = {
    "waste_type": {"solid-waste-disposal": "solid-waste"},
    "emissions_uom": {"t of CO2e_20yr per t of waste": "MT CO2e"},
    "waste_uom": {"t of waste": "tonnes"},
}
DOMESTIC = {
    "waste_type": {"domestic-wastewater-treatment-and-discharge": "domestic-wastewater"},
    "emissions_uom": {"t of CO2e_20yr per population served or population equivalent": "MT CO2e"},
    "waste_uom": {"population served or population equivalent": "population"},
}
INDUSTRIAL = {
    "waste_type": {"industrial-wastewater-treatment-and-discharge": "industrial-wastewater"},
    "emissions_uom": {"t of CO2e_20yr per tonnes of Product": "MT CO2e"},
    "waste_uom": {"tonnes of Product": "tonnes"},
}


def _stage(
    raw: DataFrame, codes: dict, keep_other_type: bool, start: Column, key_cols: list[str], extra: tuple[str, ...] = ()
) -> DataFrame:
    staged = raw.select(
        "source_id",
        "source_name",
        F.col("iso3_country").alias("country"),
        recode("subsector", codes["waste_type"], keep_other=keep_other_type).alias("waste_type"),
        start.alias("start_date"),
        parse_date_strict("end_time").alias("end_date"),
        parse_number_strict("emissions_quantity").alias("emissions_quantity"),
        recode("emissions_factor_units", codes["emissions_uom"]).alias("emissions_uom"),
        F.col("activity").alias("waste_generated"),
        recode("activity_units", codes["waste_uom"]).alias("waste_uom"),
        *extra,
    )
    return staged.withColumn("primary_key", hash_key(*key_cols)).select(*STAGE_COLUMNS, *extra)


_SIX = ["source_id", "source_name", "country", "waste_type", "start_date", "end_date"]


def solid_stage(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Solid waste: unknown subsectors kept, lenient start date, six-column key."""
    return _stage(raw, SOLID, True, parse_date_lenient("start_time", "MM-dd-yyyy"), _SIX, extra)


def domestic_stage(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Domestic wastewater: unknown subsectors NULL, strict dates, key of id, country and type."""
    return _stage(raw, DOMESTIC, False, parse_date_strict("start_time"), ["source_id", "country", "waste_type"], extra)


def industrial_stage(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Industrial wastewater: unknown subsectors NULL, lenient start date, six-column key."""
    return _stage(raw, INDUSTRIAL, False, parse_date_lenient("start_time", "MM-dd-yyyy"), _SIX, extra)


def unioned(solid: DataFrame, domestic: DataFrame, industrial: DataFrame) -> DataFrame:
    """The three staged feeds stacked (duplicates kept), with reporting year and month."""
    return unioned_rows(reduce(DataFrame.unionByName, [solid, domestic, industrial]))


def unioned_rows(stacked: DataFrame) -> DataFrame:
    """Staged rows of any feeds with reporting year and month abbreviation."""
    return stacked.select(
        "primary_key",
        "source_id",
        "source_name",
        "country",
        "waste_type",
        F.year("start_date").alias("reporting_year"),
        F.date_format("start_date", "MMM").alias("reporting_month"),
        "emissions_quantity",
        "emissions_uom",
        "waste_generated",
        "waste_uom",
    )


def intensity(union: DataFrame) -> DataFrame:
    """Emissions per unit of activity; ``CO2e`` as unit when the ratio exists."""
    ratio = safe_ratio(F.col("emissions_quantity"), F.col("waste_generated"))
    return union.select(
        F.col("primary_key").alias("waste_asset_key"),
        "source_id",
        "source_name",
        "country",
        "waste_type",
        "reporting_year",
        "reporting_month",
        "emissions_quantity",
        "waste_generated",
        ratio.alias("asset_intensity_ratio"),
        F.when(ratio.isNotNull(), F.lit("CO2e")).alias("intensity_uom"),
    )


def dim_sites(rows: DataFrame) -> DataFrame:
    """One row per site id, from one of its latest-year rows.

    Ties are broken by the smallest key, then name, country and type (NULL
    last), so the choice does not depend on row order. An aggregation with
    ``min_by``, so a site with many periods is combined map-side instead of
    sorted in one task.
    """
    tie = [c for name in ("waste_asset_key", "source_name", "country", "waste_type") for c in (F.col(name).isNull(), F.col(name))]
    order = F.struct(F.col("reporting_year").isNull(), -F.col("reporting_year"), *tie)
    row = F.struct("waste_asset_key", "source_name", "country", "waste_type")
    return (
        rows.groupBy("source_id")
        .agg(F.min_by(row, order).alias("_r"))
        .select("_r.waste_asset_key", "source_id", "_r.source_name", "_r.country", "_r.waste_type")
    )


def fact_rows(rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Intensity rows in the fact's shape, stamped with the load time."""
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return rows.select(
        "waste_asset_key",
        "reporting_year",
        "reporting_month",
        F.col("emissions_quantity").alias("emissions_mt_co2e"),
        F.col("waste_generated").alias("waste_quantity_mt"),
        F.col("asset_intensity_ratio").alias("intensity_ration_co2e"),
        stamp.alias("dbt_updated_at"),
    )


def load_fact(warehouse: Warehouse, rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """First run: full load. Later runs: merge rows of years newer than any loaded.

    The fact is partitioned by ``reporting_year``. Later months or
    corrections of a loaded year, and rows without a year, are not picked up
    by later runs.
    """
    batch = fact_rows(rows, loaded_at)
    if not warehouse.exists("core", "fct_waste_assets"):
        return warehouse.replace(batch, "core", "fct_waste_assets", partition_by="reporting_year").select(
            *FACT_COLUMNS
        )
    target = warehouse.read("core", "fct_waste_assets")
    newer = high_water_filter(batch, target, "reporting_year")
    if newer.isEmpty():
        return target.select(*FACT_COLUMNS)
    return apply_merge(warehouse, "core", "fct_waste_assets", newer, ["waste_asset_key"], "reporting_year").select(
        *FACT_COLUMNS
    )


def _fact_with_site(fact: DataFrame, sites: DataFrame) -> DataFrame:
    return fact.join(sites, "waste_asset_key")


def site_totals(fact: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site name, country and type: summed emissions and waste, largest first."""
    totals = _fact_with_site(fact, sites).groupBy("source_name", "country", "waste_type")
    totals = totals.agg(F.sum("emissions_mt_co2e").alias("total_emissions_mtco2e"), F.sum("waste_quantity_mt").alias("tota_waste_mt"))
    return largest_first(totals)


def largest_first(totals: DataFrame) -> DataFrame:
    return sort_rows(totals, [("total_emissions_mtco2e", True), ("tota_waste_mt", True)], nulls_largest=False)


def benchmark_rows(rows: DataFrame, ratio: str, emissions: str) -> DataFrame:
    """Adds the country/type mean ratio, the relative gap to it and the emissions rank."""
    keys = ["country", "waste_type"]
    r = group_stats(rows, keys, {"country_sector_avg_intensity": F.avg(ratio)})
    r = r.withColumn(
        "intensity_variance",
        safe_ratio(F.col(ratio) - F.col("country_sector_avg_intensity"), F.col("country_sector_avg_intensity")),
    )
    r = ordered_stats(r, keys, emissions, descending=True, nulls_largest=False, outputs=[DENSE_RANK])
    return r.withColumnRenamed(DENSE_RANK, "sector_rank_in_country")


def benchmark(fact: DataFrame, sites: DataFrame) -> DataFrame:
    """Each fact row (through the site dimension) against its country and type."""
    j = _fact_with_site(fact, sites).select(
        "waste_asset_key",
        "reporting_year",
        "reporting_month",
        "emissions_mt_co2e",
        "waste_quantity_mt",
        "intensity_ration_co2e",
        "source_id",
        "source_name",
        "country",
        "waste_type",
    )
    return benchmark_rows(j, "intensity_ration_co2e", "emissions_mt_co2e")


def benchmark_by_source(rows: DataFrame) -> DataFrame:
    """The benchmark over every period of every site (no one-key-per-site dimension)."""
    periods = rows.select(
        "waste_asset_key",
        "source_id",
        "source_name",
        "country",
        "waste_type",
        "reporting_year",
        "reporting_month",
        "emissions_quantity",
        "asset_intensity_ratio",
    )
    return benchmark_rows(periods, "asset_intensity_ratio", "emissions_quantity")


def country_totals(rows: DataFrame, year: int = 2025) -> DataFrame:
    """Emissions and activity of one reporting year per country and waste type."""
    return (
        rows.where(F.col("reporting_year") == year)
        .groupBy("country", "waste_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("emissions_quantity").alias("total_emissions_mtco2e"),
            F.sum("waste_generated").alias("total_activity"),
        )
    )


def intensity_outliers(rows: DataFrame, k: float = 2.0) -> DataFrame:
    """Rows whose intensity exceeds their country/type mean by more than ``k`` sample deviations."""
    keys = ["country", "waste_type"]
    r = group_stats(
        rows, keys, {"group_avg": F.avg("asset_intensity_ratio"), "group_std": F.stddev_samp("asset_intensity_ratio")}
    )
    return r.where(F.col("asset_intensity_ratio") > F.col("group_avg") + k * F.col("group_std")).select(
        "waste_asset_key",
        "source_id",
        "country",
        "waste_type",
        "reporting_year",
        "reporting_month",
        "asset_intensity_ratio",
        "group_avg",
        "group_std",
    )


def _stage_checks(model: str) -> list[Check]:
    return [
        Check(model, "source_id", "not_null", ERROR),
        Check(model, "source_id", "unique", WARN),
        Check(model, "emissions_quantity", "not_null", WARN),
        Check(model, "primary_key", "not_null", ERROR),
        Check(model, "primary_key", "unique", WARN),
    ]


# The 19 declared checks of the waste project.
WASTE_CHECKS = [
    *_stage_checks("solid"),
    *_stage_checks("domestic"),
    *_stage_checks("industrial"),
    Check("sites", "source_id", "not_null", ERROR),
    Check("sites", "source_id", "unique", ERROR),
    Check("sites", "waste_asset_key", "not_null", ERROR),
    Check("sites", "waste_asset_key", "unique", ERROR),
]


def waste_quality(solid: DataFrame, domestic: DataFrame, industrial: DataFrame, sites: DataFrame) -> DataFrame:
    tables = {
        "solid": solid,
        "domestic": domestic,
        "industrial": industrial,
        "sites": sites,
    }
    return quality_report(tables, WASTE_CHECKS)


def late_landings(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Raw rows that landed more than ``days`` days after their period ended.

    Such rows reach the fact only if their year is newer than any loaded,
    so this lists what a running incremental load is likely to skip.
    """
    parts = []
    for feed in FEEDS:
        raw = read_table(spark, tables_dir, feed)
        end = parse_date_strict("end_time")
        late = F.datediff(F.col("loaded_at").cast("date"), end)
        parts.append(
            raw.where(late > days).select(
                F.lit(feed).alias("feed"),
                "source_id",
                F.col("iso3_country").alias("country"),
                "start_time",
                end.alias("end_date"),
                "loaded_at",
                late.alias("days_late"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs


def stages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    solid = solid_stage(read_table(spark, tables_dir, FEEDS[0]))
    domestic = domestic_stage(read_table(spark, tables_dir, FEEDS[1]))
    industrial = industrial_stage(read_table(spark, tables_dir, FEEDS[2]))
    return solid, domestic, industrial


def intensity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intensity(unioned(*stages(spark, tables_dir)))


def _warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.for_input(spark, PROJECT, tables_dir)


def solid_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged solid waste feed."""
    return publish_view(stages(spark, tables_dir)[0], "stg_solid_waste")


def domestic_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged domestic wastewater feed."""
    return publish_view(stages(spark, tables_dir)[1], "stg_domestic_wastewater")


def industrial_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged industrial wastewater feed."""
    return publish_view(stages(spark, tables_dir)[2], "stg_industrial_wastewater")


def unioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the unioned table (read by every later step)."""
    return _warehouse(spark, tables_dir).replace(unioned(*stages(spark, tables_dir)), "core", "waste_emissions_unioned")


def intensity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions per unit of activity for every unioned waste row."""
    return intensity_rows(spark, tables_dir)


def dim_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the site dimension: one row per site from its latest year."""
    return _warehouse(spark, tables_dir).replace(dim_sites(intensity_rows(spark, tables_dir)), "core", "dim_waste_sites")


def fact_full_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the fact in full, replacing any earlier load."""
    wh = _warehouse(spark, tables_dir)
    return wh.replace(fact_rows(intensity_rows(spark, tables_dir)), "core", "fct_waste_assets", "reporting_year").select(
        *FACT_COLUMNS
    )


def fact_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load on the first run, then merges only newer years."""
    return load_fact(_warehouse(spark, tables_dir), intensity_rows(spark, tables_dir))


def load_fact_by_month(
    warehouse: Warehouse,
    solid: DataFrame,
    industrial: DataFrame,
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Runs :func:`load_fact` at the end of each calendar month in which raw rows of the two feeds landed.

    A run sees everything landed so far. After the first one, only a month that brings a
    year newer than any before can change the fact, so the other months are skipped; one
    small aggregation finds them. Runs stop for good if the first leaves no year to compare with.
    ``after`` and ``until`` limit the runs to months that end later than the one and no later than the other.
    """

    def rows(end: datetime) -> DataFrame:
        landed = [feed.where(F.col("loaded_at") < F.lit(end)) for feed in (solid, industrial)]
        return intensity(unioned_rows(solid_stage(landed[0]).unionByName(industrial_stage(landed[1]))))

    end = month_end("loaded_at").alias("end")
    years = [feed.select(end, F.year(parse_date_lenient("start_time", "MM-dd-yyyy")).alias("year")) for feed in (solid, industrial)]
    ends = years[0].union(years[1]).where("end IS NOT NULL")  # rows that never landed belong to no run
    ends = ends.where(F.col("end") > after) if after else ends
    ends = ends.where(F.col("end") <= until) if until else ends
    months = ends.groupBy("end").agg(F.max("year").alias("year")).orderBy("end").collect()
    if warehouse.exists("core", "fct_waste_assets"):
        fact = warehouse.read("core", "fct_waste_assets").select(*FACT_COLUMNS)
        newest = fact.agg(F.max("reporting_year")).first()[0]
    elif months:
        first = months.pop(0)
        fact, newest = load_fact(warehouse, rows(first.end)), first.year
    else:  # nothing landed, nothing to store
        return fact_rows(rows(datetime(2000, 1, 1))).select(*FACT_COLUMNS)
    for month in months:
        if newest is not None and month.year is not None and month.year > newest:
            fact, newest = load_fact(warehouse, rows(month.end)), month.year
    return fact


def month_end(column: str) -> Column:
    """The first moment after the calendar month of a timestamp."""
    return F.add_months(F.trunc(column, "month"), 1).cast("timestamp")


def _marts_input(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = intensity_rows(spark, tables_dir)
    return fact_rows(rows), dim_sites(rows)


def site_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact emissions and waste per site name, country and type, through the site dimension."""
    totals = site_totals(*_marts_input(spark, tables_dir))
    return largest_first(_warehouse(spark, tables_dir).replace(totals, "marts", "country_wise_emissions_2025"))


def benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row's intensity against its country and type mean, with an emissions rank."""
    mart = benchmark(*_marts_input(spark, tables_dir))
    return _warehouse(spark, tables_dir).replace(mart, "marts", "mart_waste_asset_benchmarking")


def benchmark_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark over every period of every site."""
    return benchmark_by_source(intensity_rows(spark, tables_dir))


def country_totals_2025_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2025 emissions and activity per country and waste type."""
    return country_totals(intensity_rows(spark, tables_dir), 2025)


def intensity_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose intensity exceeds their country/type mean by more than two deviations."""
    return intensity_outliers(intensity_rows(spark, tables_dir))


def late_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw waste rows that landed more than 180 days after their period."""
    return late_landings(spark, tables_dir)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19 declared waste checks with failures and status."""
    solid, domestic, industrial = stages(spark, tables_dir)
    sites = write_and_read(dim_sites(intensity(unioned(solid, domestic, industrial))), "waste-sites")  # several checks read them
    return waste_quality(solid, domestic, industrial, sites)


def build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages, union, site dimension, fact (full or incremental), both marts and checks.

    Publishes the staging views and returns the fact. Each table is written once and read by the
    later steps; the check report goes to ``audit/waste_checks``.
    """
    wh = _warehouse(spark, tables_dir)
    solid, domestic, industrial = (job(spark, tables_dir) for job in (solid_stage_job, domestic_stage_job, industrial_stage_job))
    union = wh.replace(unioned(solid, domestic, industrial), "core", "waste_emissions_unioned")
    rows = intensity(union)
    sites = wh.replace(dim_sites(rows), "core", "dim_waste_sites")
    fact = load_fact(wh, rows)
    wh.replace(site_totals(fact, sites), "marts", "country_wise_emissions_2025")
    wh.replace(benchmark(fact, sites), "marts", "mart_waste_asset_benchmarking")
    wh.replace(waste_quality(solid, domestic, industrial, sites), "audit", "waste_checks")
    return fact

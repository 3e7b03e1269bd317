"""Emissions of steel plants and waste sites side by side: monthly series and a yearly inventory.

Reports arrive with gaps, late, and more than once. The monthly series holds one value for
each site and month between its first and last report and estimates the months that are
missing; the inventory sums it by country and year and compares each year with the one before.

Steel and waste feeds count greenhouse gases over different horizons, so they are never added together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emitwise.functions.scalars import month_start, safe_ratio
from emitwise.operators.ordered import null_safe_join
from emitwise.plans import waste
from emitwise.plans.steel import ownership_stage
from emitwise.sources.tables import Warehouse, read_table, write_and_read

PROJECT = "inventory"
SITE = ["feed", "source_id"]
#: Running totals that values enter and leave again are kept exact, so that nothing is left of values that left.
EXACT = "decimal(38,9)"


def reports(steel: DataFrame, solid: DataFrame, domestic: DataFrame, industrial: DataFrame) -> DataFrame:
    """The four raw feeds as ``feed``, ``source_id``, ``country``, ``month``, ``emissions`` and ``loaded_at`` (NULL for steel)."""
    columns = ["source_id", "country", "start", "end", "emissions", "loaded_at"]
    plants = steel.select(
        "source_id",
        F.col("iso3_country").alias("country"),
        F.to_date("start_time").alias("start"),
        F.to_date("end_time").alias("end"),
        F.col("emissions_quantity").alias("emissions"),
        F.lit(None).cast(solid.schema["loaded_at"].dataType).alias("loaded_at"),
    )
    staged = {
        "solid": waste.solid_stage(solid, ("loaded_at",)),
        "domestic": waste.domestic_stage(domestic, ("loaded_at",)),
        "industrial": waste.industrial_stage(industrial, ("loaded_at",)),
    }
    renamed = {"start_date": "start", "end_date": "end", "emissions_quantity": "emissions"}
    feeds = {"steel": plants} | {name: rows.withColumnsRenamed(renamed).select(*columns) for name, rows in staged.items()}
    rows = reduce(DataFrame.unionByName, (rows.withColumn("feed", F.lit(name)) for name, rows in feeds.items()))
    return rows.select(*SITE, "country", month_start(F.coalesce("start", "end")).alias("month"), "emissions", "loaded_at")


def monthly_series(rows: DataFrame) -> DataFrame:
    """One row for every site and month from its first to its last value.

    Of several reports for a month, the one that landed last counts, then the largest. Months
    without a value lie on the straight line between their neighbours. The country is
    that of the site's latest month with one.
    """
    known = rows.where("month IS NOT NULL AND emissions IS NOT NULL")
    located = F.when(F.col("country").isNotNull(), F.struct((-F.unix_date("month")).alias("age"), "country"))
    months = known.groupBy(*SITE, "month").agg(F.max(F.struct("loaded_at", "emissions")).alias("last"), F.min(located).alias("located"))
    site = Window.partitionBy(*SITE)
    in_time = site.orderBy("month")
    months = months.select(
        *SITE,
        "month",
        F.col("last.emissions").alias("emissions"),
        F.min("located").over(site)["country"].alias("country"),
        F.lead("month").over(in_time).alias("next_month"),
        F.lead("last.emissions").over(in_time).alias("next_emissions"),
    )
    gap = F.coalesce(F.months_between("next_month", "month").cast("int"), F.lit(1))
    filled = months.select("*", gap.alias("gap"), F.explode(F.sequence(F.lit(0), gap - 1)).alias("step"))
    between = F.col("emissions") + (F.col("next_emissions") - F.col("emissions")) * F.col("step") / F.col("gap")
    return filled.select(
        *SITE,
        "country",
        F.add_months("month", F.col("step")).alias("month"),
        F.when(F.col("step") == 0, F.col("emissions")).otherwise(between).alias("emissions"),
        F.when(F.col("step") == 0, F.lit("reported")).otherwise(F.lit("estimated")).alias("status"),
    )


def yearly_inventory(series: DataFrame) -> DataFrame:
    """Totals of each feed, country and year, with the change from exactly the year before (NULL after a gap)."""
    totals = series.groupBy("feed", "country", F.year("month").alias("year")).agg(
        F.count_distinct("source_id").alias("sites"),
        F.count("*").alias("site_months"),
        F.count_if(F.col("status") == "estimated").alias("estimated_months"),
        F.sum("emissions").alias("total_emissions"),
    )
    in_time = Window.partitionBy("feed", "country").orderBy("year")
    before = F.when(F.lag("year").over(in_time) == F.col("year") - 1, F.lag("total_emissions").over(in_time))
    totals = totals.withColumn("previous_emissions", before)
    change = safe_ratio(F.col("total_emissions") - F.col("previous_emissions"), F.col("previous_emissions")) * 100
    return totals.withColumn("change_pct", change)


def inventory_vintages(rows: DataFrame) -> DataFrame:
    """How the yearly totals of each feed and country looked at the end of every month, as reports came in.

    A site's month changes its value when a later report lands, possibly for another country. Each such
    step adds the new value and takes the old one away in the month of landing; sums over these steps give
    the totals as of any month, without looking at the reports again.
    """
    known = rows.where("month IS NOT NULL AND emissions IS NOT NULL").withColumn("as_of", month_start("loaded_at"))
    values = known.groupBy(*SITE, "month", "as_of").agg(F.max(F.struct("loaded_at", "emissions", "country")).alias("held"))
    former = F.lag("held").over(Window.partitionBy(*SITE, "month").orderBy("as_of"))

    def step(held: Column, sign: int) -> Column:
        return F.struct(held["country"].alias("country"), F.lit(sign).alias("values"), (held["emissions"] * sign).alias("emissions"))

    steps = F.array_compact(F.array(step(F.col("held"), 1), F.when(F.col("former").isNotNull(), step(F.col("former"), -1))))
    changes = values.withColumn("former", former).select("feed", F.year("month").alias("reporting_year"), "as_of", F.explode(steps).alias("step"))
    group = ["feed", "country", "reporting_year"]
    changes = changes.groupBy("feed", "step.country", "reporting_year", "as_of").agg(
        F.sum("step.values").alias("values"), F.sum(F.col("step.emissions").cast(EXACT)).alias("emissions")
    )
    ends = known.groupBy("feed").agg(F.max("as_of").alias("last"))  # one row for each feed
    spans = changes.groupBy(*group).agg(F.min("as_of").alias("first")).join(ends, "feed")
    months = spans.select(*group, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    so_far = Window.partitionBy(*group).orderBy("as_of")
    totals = null_safe_join(months, changes, [*group, "as_of"], "left").select(
        *group,
        "as_of",
        F.coalesce(F.sum("values").over(so_far), F.lit(0)).alias("site_months"),
        F.coalesce(F.sum("emissions").over(so_far), F.lit(0)).cast("double").alias("total_emissions"),
    )
    latest = F.last("total_emissions").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return totals.withColumn("pct_of_latest", safe_ratio(F.col("total_emissions"), latest) * 100)


def emissions_peak(series: DataFrame, months: int = 12) -> DataFrame:
    """For every site and month with ``months`` - 1 months before it: the sum over these months, and its peak so far."""
    in_time = Window.partitionBy(*SITE).orderBy("month")
    rolling = F.sum("emissions").over(in_time.rowsBetween(1 - months, Window.currentRow))
    sums = series.select(*SITE, "month", rolling.alias("rolling_emissions"), F.row_number().over(in_time).alias("place")).where(F.col("place") >= months)
    peak = F.col("peak_emissions")
    return sums.select(
        *SITE,
        "month",
        "rolling_emissions",
        F.max("rolling_emissions").over(in_time).alias("peak_emissions"),
        F.max_by("month", "rolling_emissions").over(in_time).alias("peak_month"),
    ).withColumn("pct_of_peak", F.when(peak > 0, F.col("rolling_emissions") / peak * 100))


def forecast(series: DataFrame) -> DataFrame:
    """Expected emissions of every site for the twelve months after its last one, and a test on its last twelve.

    A month is expected to lie halfway between the mean of the last year and the same month of that year.
    Only reported values up to the start of the forecast are used: estimates between reports could
    know what came later. Sites with fewer than 24 months have no backtest.
    """
    last = series.groupBy(*SITE).agg(F.max("month").alias("last"), F.count("*").alias("n"))
    kinds = F.array(
        F.struct(F.lit("forecast").alias("kind"), F.col("last").alias("start")),
        F.when(F.col("n") >= 24, F.struct(F.lit("backtest").alias("kind"), F.add_months("last", -12).alias("start"))),
    )
    starts = last.select(*SITE, F.explode(F.array_compact(kinds)).alias("of")).select(*SITE, "of.*")
    reported = series.where("status = 'reported'").select(*SITE, "month", "emissions")
    known = starts.join(reported, SITE).where("month <= start")
    recent = F.when(F.col("month") > F.add_months("start", -12), F.col("emissions"))
    levels = known.groupBy(*SITE, "kind", "start").agg(F.coalesce(F.avg(recent), F.max_by("emissions", "month")).alias("level"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(12)))
    wanted = levels.select("*", ahead.alias("ahead")).withColumn("month", F.add_months("start", F.col("ahead")))
    # the same month of the last known year
    year_ago = known.where(F.col("month") > F.add_months("start", -12)).select(*SITE, "kind", F.add_months("month", 12).alias("month"), F.col("emissions").alias("year_ago"))
    actual = series.select(*SITE, "month", F.lit("backtest").alias("kind"), F.col("emissions").alias("actual"))
    found = wanted.join(year_ago, [*SITE, "kind", "month"], "left").join(actual, [*SITE, "kind", "month"], "left")
    return found.select(*SITE, "month", "kind", "actual", ((F.col("level") + F.coalesce("year_ago", "level")) / 2).alias("forecast"))


def owner_yearly_change(plants: DataFrame, ownership: DataFrame) -> DataFrame:
    """Emissions that each owner bears per year, compared with the year before.

    ``plants`` is the monthly series of the plants. A plant's month counts as matched if the plant has the
    same month in the other year; what is unmatched entered or left the data and is no real change.
    """
    site = Window.partitionBy("source_id")
    months = plants.select(
        "source_id",
        F.year("month").alias("year"),
        "emissions",
        (F.add_months("month", -12) >= F.min("month").over(site)).alias("had_before"),  # series have no gaps
        (F.add_months("month", 12) <= F.max("month").over(site)).alias("has_after"),
    )
    shares = ownership.groupBy("source_id", "parent_id").agg(F.sum(F.coalesce("ownership_percent", F.lit(100.0)) / 100).alias("share"))
    borne = months.join(shares, "source_id").withColumn("borne", F.col("emissions") * F.col("share"))
    years = borne.groupBy("parent_id", "year").agg(
        F.sum("borne").alias("emissions"),
        *(F.sum(F.when(F.col(flag) == matched, F.col("borne"))).alias(name) for flag, matched, name in (
            ("had_before", False, "entered"), ("had_before", True, "matched"), ("has_after", False, "left"), ("has_after", True, "matched_later"),
        )),
    )
    # a year without rows still compares with the one before it, so each year also speaks for the next
    own = years.select("parent_id", "year", "emissions", "entered", "matched", *(F.lit(None).cast("double").alias(c) for c in ("previous", "left", "matched_before")))
    earlier = years.select(
        "parent_id", F.col("year") + 1, *(F.lit(None).cast("double") for _ in range(3)), F.col("emissions"), F.col("left"), F.col("matched_later")
    )
    both = own.union(earlier).groupBy("parent_id", "year").agg(*(F.sum(c).alias(c) for c in own.columns[2:]))
    span = years.groupBy("parent_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    wanted = span.where("last > first").select("parent_id", F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("year"))

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0.0))

    return wanted.join(both, ["parent_id", "year"], "left").select(
        "parent_id",
        "year",
        total("emissions").alias("emissions"),
        total("previous").alias("previous_emissions"),
        total("entered").alias("entered_emissions"),
        total("left").alias("left_emissions"),
        (safe_ratio(F.col("matched"), F.col("matched_before")) * 100).alias("like_for_like_pct"),
    )


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = (read_table(spark, tables_dir, name) for name in ("emissions_sources", *waste.FEEDS))
    return monthly_series(reports(*feeds))


def monthly_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly series of every steel plant and waste site."""
    return _series(spark, tables_dir)


def yearly_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes ``core/emissions_monthly`` and from it ``marts/emissions_inventory``."""
    wh = Warehouse.for_input(spark, PROJECT, tables_dir)
    series = wh.replace(_series(spark, tables_dir), "core", "emissions_monthly")
    return wh.replace(yearly_inventory(series), "marts", "emissions_inventory")


def inventory_vintages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly waste totals of each country as they were known at the end of every month."""
    feeds = (read_table(spark, tables_dir, name) for name in ("emissions_sources", *waste.FEEDS))
    return inventory_vintages(reports(*feeds).where("feed <> 'steel'"))


def forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions of every plant and site forecast for twelve months, with a test on the last twelve known ones."""
    return forecast(write_and_read(_series(spark, tables_dir), "monthly-series"))


def emissions_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month emissions of every site and month, with their peak so far."""
    return emissions_peak(_series(spark, tables_dir))


def owner_yearly_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly change of each steel owner's emissions, told apart from plants that entered or left the data."""
    ownership = ownership_stage(read_table(spark, tables_dir, "sources_ownership"))
    return owner_yearly_change(_series(spark, tables_dir).where("feed = 'steel'"), ownership)

"""Runnable facility jobs: each takes a session and the folder of raw tables.

The raw ``ghg_reports`` table holds the facility file's lines as text, one
row per line, so the jobs here start from it; :mod:`emitwise.plans.facilities`
also reads the CSV files themselves (``read_facility_files``).

Jobs that are asked to keep a layer write it to the project's warehouse
(under ``spark.checkpoint.dir``) and return the written table. The reports
compute the star once per job (a checkpoint) and read it in every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.operators.ordered import materialize
from emitwise.plans import facilities as fac
from emitwise.plans import reports as rep
from emitwise.sources.tables import Warehouse


def _warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.for_input(spark, fac.PROJECT, tables_dir)


def _silver_written(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = _warehouse(spark, tables_dir)
    bronze = fac.load_bronze(fac.ghg_text_rows(spark, tables_dir), wh)
    return wh, wh.replace(fac.silver_clean(bronze), "silver", "facility_emissions")


def bronze_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types the raw lines into the bronze table; rejected lines are kept apart."""
    return fac.load_bronze(fac.ghg_text_rows(spark, tables_dir), _warehouse(spark, tables_dir))


def silver_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes bronze, then silver as a cleaned copy of it (bronze unchanged)."""
    return _silver_written(spark, tables_dir)[1]


def dim_facilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the facility dimension built from silver."""
    wh, silver = _silver_written(spark, tables_dir)
    return wh.replace(fac.dim_facilities(silver), "gold", "dim_facilities")


def dim_industries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the industry dimension built from silver."""
    wh, silver = _silver_written(spark, tables_dir)
    return wh.replace(fac.dim_industries(silver), "gold", "dim_industries")


def fact_emissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every layer and returns the written emissions fact."""
    return fac.build_warehouse(fac.ghg_text_rows(spark, tables_dir), _warehouse(spark, tables_dir)).fact()


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every layer and shows where rows or emissions were lost or multiplied on the way."""
    return fac.build_warehouse(fac.ghg_text_rows(spark, tables_dir), _warehouse(spark, tables_dir)).audit()


def gas_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the warehouse, then writes the fact at one row per gas."""
    wh = _warehouse(spark, tables_dir)
    layers = fac.build_warehouse(fac.ghg_text_rows(spark, tables_dir), wh)
    return wh.replace(fac.gas_long(layers.fact()), "gold", "fact_emissions_by_gas")


def site_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility ids that stand for one physical site, so that sites are not counted twice."""
    return fac.site_master(fac.bronze_rows(fac.ghg_text_rows(spark, tables_dir)))


def hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every facility with its neighbours within 10 km and the emissions of that area."""
    return fac.hotspots(fac.bronze_rows(fac.ghg_text_rows(spark, tables_dir)))


def registration_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver row per registry id, lowest facility id first."""
    return fac.registration_dedup(fac.silver_from_tables(spark, tables_dir))


def industry_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with a composite facility/industry key."""
    return fac.facility_industry_key(fac.silver_from_tables(spark, tables_dir))


def _star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report star, computed once per job and read by every branch of the report."""
    return materialize(fac.star_from_raw(spark, tables_dir))


def state_rank_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row number, rank and dense rank of every star row within its state, largest emitter first."""
    return rep.rank_comparison(_star(spark, tables_dir))


def state_gap_to_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each star row's emissions against the row ranked just above it in its state (0 for the first)."""
    return rep.gap_to_previous(_star(spark, tables_dir))


def state_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State total and running total of emissions from the largest emitter down."""
    return rep.running_total(_star(spark, tables_dir))


def state_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each star row's percentage of its state's total emissions."""
    return rep.share_of_group(_star(spark, tables_dir))


def sector_distance_from_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute distance of each star row's emissions from its sector mean."""
    return rep.distance_from_mean(_star(spark, tables_dir))


def national_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National emissions quartile of every star row, 1 holding the largest emitters."""
    return rep.global_quartiles(_star(spark, tables_dir))


def state_gap_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each star row below the largest emitter of its state."""
    return rep.gap_to_leader(_star(spark, tables_dir))


def state_and_national_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each star row beside its state's mean and the national mean."""
    return rep.group_and_global_mean(_star(spark, tables_dir))


def sector_trail_behind_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank within the sector and distance below the sector's largest emitter."""
    return rep.trail_behind_leader(_star(spark, tables_dir))


def state_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each star row with the largest and smallest emissions of its state."""
    return rep.group_range(_star(spark, tables_dir))


def above_state_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rows whose emissions are strictly above their state's mean."""
    return rep.above_group_mean(_star(spark, tables_dir))


def three_highest_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rows holding the three highest distinct emission values of each state."""
    return rep.top_per_group(_star(spark, tables_dir))


def five_highest_per_sector_tx_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texas and California rows ranked together per sector, top five distinct values."""
    return rep.top_per_sector_in_states(_star(spark, tables_dir))


def state_cumulative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose running share of the state total, smallest emitter first, stays within 80 percent."""
    return rep.cumulative_share(_star(spark, tables_dir))


def state_cumulative_share_largest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose running share of the state total, largest emitter first, stays within 80 percent."""
    return rep.cumulative_share(_star(spark, tables_dir), largest_first=True)


def sector_sigma_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows above their sector mean by more than two sample standard deviations."""
    return rep.sigma_outliers(_star(spark, tables_dir))


def sector_nested_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's percentage of its sector and the sector's percentage of the nation."""
    return rep.nested_shares(_star(spark, tables_dir))


def state_threshold_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the rows at which emissions from the largest emitter down first reach one million tonnes."""
    return rep.threshold_crossing(_star(spark, tables_dir))


def state_concentration_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, rows within the first 50 percent of emissions (smallest first) against the state's facility count."""
    return rep.concentration_index(_star(spark, tables_dir))


def state_concentration_largest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, rows within the first 50 percent of emissions (largest first) against the state's facility count."""
    return rep.concentration_index(_star(spark, tables_dir), largest_first=True)


def state_top_not_sector_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the top five percent of their state but not of their sector, by percent rank."""
    return rep.local_not_global_top(_star(spark, tables_dir))


def sector_distance_from_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute distance of each row's emissions from its sector's exact median."""
    return rep.distance_from_median(_star(spark, tables_dir))


def sector_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median emissions of each sector."""
    return rep.approx_group_median(_star(spark, tables_dir))


def national_quartile_bounds_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated national emission values separating the four quartiles."""
    return rep.approx_quartile_bounds(_star(spark, tables_dir))


def rejected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines that fail typing, with their original fields and the reason."""
    tagged = fac.tag_rows(fac.ghg_text_rows(spark, tables_dir))
    return tagged.where(F.col(fac.LOAD_STATUS) == "rejected").select("raw_fields", "reject_reason")

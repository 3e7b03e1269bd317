"""Window reports over a star of (group, label, value) rows.

Each report takes the star and the names of its columns, so it works on any
table; the defaults are the facility star's ``state``,
``industry_type_sectors``, ``facility_name`` and
``total_reported_direct_emissions``.

Conventions shared by all reports:

* A NULL group value is a group of its own.
* In orderings, a NULL value counts as larger than every number and NULL
  values tie with each other.
* Whole-group figures (sums, means, extremes, deviations) are aggregated
  first and joined back, never computed in a single-task window.
* Ordered figures (ranks, running sums, previous values) come from
  :func:`emitwise.operators.ordered.ordered_stats`, which splits hot groups.
* Divisions by zero give NULL; rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emitwise.functions.scalars import round_half_up, safe_ratio
from emitwise.operators.ordered import (
    DENSE_RANK,
    GROUP_ROWS,
    PREVIOUS,
    RANK,
    ROW_NUMBER,
    RUNNING_MAX,
    RUNNING_SUM,
    group_stats,
    null_safe_join,
    ordered_stats,
)

STATE = "state"
SECTOR = "industry_type_sectors"
NAME = "facility_name"
X = "total_reported_direct_emissions"


def rank_comparison(star: DataFrame, by: str = STATE, value: str = X) -> DataFrame:
    """Row number, rank and dense rank within the group, largest first."""
    r = ordered_stats(star, [by], value, descending=True, outputs=[ROW_NUMBER, RANK, DENSE_RANK])
    return r.select(by, value, ROW_NUMBER, RANK, DENSE_RANK)


def gap_to_previous(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X) -> DataFrame:
    """Each row against the row ranked just above it; the group's first row compares with 0."""
    r = ordered_stats(star, [by], value, descending=True, outputs=[ROW_NUMBER, DENSE_RANK, PREVIOUS])
    prev = F.when(F.col(ROW_NUMBER) == 1, F.lit(0.0)).otherwise(F.col(PREVIOUS))
    return r.select(
        by,
        label,
        DENSE_RANK,
        F.col(value).alias("total_reported_emissions"),
        prev.alias("previous_rank_emission"),
        (prev - F.col(value)).alias("difference_in_emissions"),
    )


def running_total(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X) -> DataFrame:
    """Group total and running total from the largest value down."""
    r = ordered_stats(star, [by], value, descending=True, outputs=[DENSE_RANK, RUNNING_SUM])
    r = group_stats(r, [by], {"total_emissions_by_state": F.sum(value)})
    return r.select(
        DENSE_RANK,
        by,
        label,
        F.col(value).alias("total_reported_emissions"),
        "total_emissions_by_state",
        F.col(RUNNING_SUM).alias("running_total_emissions"),
    )


def share_of_group(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X) -> DataFrame:
    """Each row's percentage of its group total, 2 places."""
    r = group_stats(star, [by], {"total_emissions_by_state": F.sum(value)})
    pct = round_half_up(safe_ratio(F.col(value), F.col("total_emissions_by_state")) * 100, 2)
    return r.select(
        by,
        label,
        F.col(value).alias("total_reported_emissions"),
        "total_emissions_by_state",
        pct.alias("percentage_emissions_of_facility"),
    )


def distance_from_mean(star: DataFrame, by: str = SECTOR, label: str = NAME, value: str = X) -> DataFrame:
    """Absolute distance from the group mean, 2 places."""
    r = group_stats(star, [by], {"industry_average": F.avg(value)})
    return r.select(
        by,
        label,
        value,
        "industry_average",
        round_half_up(F.abs(F.col("industry_average") - F.col(value)), 2).alias("difference"),
    )


def global_ntile(star: DataFrame, value: str, k: int, name: str, descending: bool = True) -> DataFrame:
    """Cuts all rows, ordered by ``value``, into ``k`` consecutive near-equal groups.

    With n rows, n = k*q + r, the first r groups hold q+1 rows. Computed from
    the parallel global row number and the row count, not a one-task window.
    """
    r = ordered_stats(star, [], value, descending=descending, outputs=[ROW_NUMBER, GROUP_ROWS])
    i = F.col(ROW_NUMBER)
    n = F.col(GROUP_ROWS)
    q = F.floor(n / k)
    rem = n - q * k
    big = rem * (q + 1)
    tile = F.when(i <= big, F.ceil(i / (q + 1))).otherwise(rem + F.ceil((i - big) / q))
    return r.withColumn(name, tile.cast("int")).drop(ROW_NUMBER, GROUP_ROWS)


def global_quartiles(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X, k: int = 4) -> DataFrame:
    """National quartile of every row, 1 holding the largest values."""
    return global_ntile(star.select(by, label, value), value, k, "emissions_quartile")


def gap_to_leader(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X) -> DataFrame:
    """Distance below the group's largest value, 2 places."""
    r = group_stats(star, [by], {"state_max": F.max(value)})
    return r.select(
        by, label, value, "state_max", round_half_up(F.col("state_max") - F.col(value), 2).alias("difference")
    )


def group_and_global_mean(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X) -> DataFrame:
    """The group mean and the overall mean beside each row."""
    r = group_stats(star, [by], {"state_average": F.avg(value)})
    r = group_stats(r, [], {"national_average": F.avg(value)})
    return r.select(by, label, value, "state_average", "national_average")


def trail_behind_leader(star: DataFrame, by: str = SECTOR, label: str = NAME, value: str = X) -> DataFrame:
    """Dense rank in the group and distance below its largest value.

    Rows with a NULL value rank first and see no maximum (their peers are
    only NULL rows).
    """
    r = ordered_stats(star, [by], value, descending=True, outputs=[DENSE_RANK, RUNNING_MAX])
    mx = F.col(RUNNING_MAX)
    return r.select(
        by,
        label,
        value,
        F.col(DENSE_RANK).alias("sector_wise_ranking"),
        mx.alias("max_per_sector"),
        round_half_up(mx - F.col(value), 2).alias("difference"),
    )


def group_range(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X) -> DataFrame:
    """The group's largest and smallest value beside each row."""
    r = group_stats(star, [by], {"state_max": F.max(value), "state_min": F.min(value)})
    return r.select(by, label, value, "state_max", "state_min")


def above_group_mean(star: DataFrame, by: str = STATE, label: str = NAME, value: str = X) -> DataFrame:
    """Rows whose value is strictly above their group's mean."""
    r = group_stats(star, [by], {"_avg": F.avg(value)})
    return r.where(F.col(value) > F.col("_avg")).select(by, label)


def top_per_group(
    star: DataFrame, by: str = STATE, label: str = NAME, value: str = X, k: int = 3, rank_name: str = "state_wise_rank"
) -> DataFrame:
    """Rows holding the ``k`` largest distinct values of each group (ties add rows; NULL counts as largest).

    Only distinct values are ranked, and no task passes on more than ``k`` of a group, so a hot group
    or a value on many rows does not matter.
    """
    values = star.select(by, value).distinct()
    values = values.withColumn(rank_name, F.dense_rank().over(Window.partitionBy(by).orderBy(F.desc_nulls_first(value))).cast("long"))
    return null_safe_join(star, values.where(F.col(rank_name) <= k), [by, value]).select(by, label, value, rank_name)


def top_per_sector_in_states(
    star: DataFrame,
    states: tuple[str, ...] = ("TX", "CA"),
    by: str = SECTOR,
    label: str = NAME,
    value: str = X,
    k: int = 5,
) -> DataFrame:
    """Filters to ``states`` first, then ranks them together per sector, top ``k`` values."""
    return top_per_group(star.where(F.col(STATE).isin(*states)), by, label, value, k, "emittors_rank")


def cumulative_share(
    star: DataFrame,
    by: str = STATE,
    label: str = NAME,
    value: str = X,
    pct: float = 80.0,
    largest_first: bool = False,
) -> DataFrame:
    """Running share of the group total; keeps rows whose share stays within ``pct``.

    ``largest_first=False`` accumulates from the smallest value up (NULL
    last); ``True`` from the largest down (NULL first). The row that crosses
    the limit is out.
    """
    r = ordered_stats(star, [by], value, descending=largest_first, outputs=[RUNNING_SUM])
    r = group_stats(r, [by], {"state_wise_emissions": F.sum(value)})
    share = round_half_up(safe_ratio(F.col(RUNNING_SUM), F.col("state_wise_emissions")) * 100, 2)
    return (
        r.withColumn("running_total_percentage", share)
        .where(F.col("running_total_percentage") <= pct)
        .select(
            by,
            label,
            value,
            F.col(RUNNING_SUM).alias("running_total_emissions"),
            "state_wise_emissions",
            "running_total_percentage",
        )
    )


def sigma_outliers(star: DataFrame, by: str = SECTOR, label: str = NAME, value: str = X, k: float = 2.0) -> DataFrame:
    """Rows above the group mean by more than ``k`` sample standard deviations."""
    r = group_stats(star, [by], {"sector_avg": F.avg(value), "sector_std": F.stddev_samp(value)})
    return r.where(F.col(value) > F.col("sector_avg") + k * F.col("sector_std")).select(
        by, label, value, "sector_avg", "sector_std", F.lit("OUTLIER").alias("outlier_flag")
    )


def nested_shares(star: DataFrame, by: str = SECTOR, label: str = NAME, value: str = X) -> DataFrame:
    """Row % of its group and group % of the whole table, 2 places each."""
    r = group_stats(star, [by], {"industry_wise_emissions": F.sum(value)})
    r = group_stats(r, [], {"country_emissions": F.sum(value)})
    return r.select(
        by,
        label,
        value,
        "industry_wise_emissions",
        "country_emissions",
        round_half_up(safe_ratio(F.col(value), F.col("industry_wise_emissions")) * 100, 2).alias(
            "facility_pct_of_sector"
        ),
        round_half_up(safe_ratio(F.col("industry_wise_emissions"), F.col("country_emissions")) * 100, 2).alias(
            "sector_pct_of_national"
        ),
    )


def threshold_crossing(
    star: DataFrame, by: str = STATE, label: str = NAME, value: str = X, threshold: float = 1_000_000.0
) -> DataFrame:
    """The rows at which the running total from the largest value down first reaches ``threshold``.

    Zero values right after the crossing share its total, so a group may give
    several rows; a group that never reaches it gives none.
    """
    r = ordered_stats(star, [by], value, descending=True, outputs=[RUNNING_SUM])
    reached = r.where(F.col(RUNNING_SUM) >= threshold)
    first = reached.groupBy(by).agg(F.min(RUNNING_SUM).alias("_first"))
    return (
        null_safe_join(reached, first, [by])
        .where(F.col(RUNNING_SUM) == F.col("_first"))
        .select(
            by,
            label,
            value,
            F.col(RUNNING_SUM).alias("cumulative_emissions"),
            F.lit(1).cast("long").alias("rank_of_emissions"),
        )
    )


def concentration_index(
    star: DataFrame,
    by: str = STATE,
    label: str = NAME,
    value: str = X,
    pct: float = 50.0,
    largest_first: bool = False,
) -> DataFrame:
    """Per group: rows whose running share stays within ``pct``, against the group's row count.

    The count columns skip rows with a NULL label; the index's numerator does
    not. Groups without a qualifying row are absent.
    """
    r = ordered_stats(star, [by], value, descending=largest_first, outputs=[RUNNING_SUM])
    r = group_stats(r, [by], {"_total": F.sum(value)})
    share = round_half_up(safe_ratio(F.col(RUNNING_SUM), F.col("_total")) * 100, 2)
    q = share <= pct
    per_group = r.groupBy(by).agg(
        F.count_if(q & F.col(label).isNotNull()).alias("facility_count_for_top_50"),
        F.count(label).alias("total_facilities_in_state"),
        F.count_if(q).alias("_qualifying"),
    )
    return per_group.where(F.col("_qualifying") > 0).select(
        by,
        "facility_count_for_top_50",
        "total_facilities_in_state",
        round_half_up(safe_ratio(F.col("_qualifying").cast("double"), F.col("total_facilities_in_state")), 4).alias(
            "concentration_index"
        ),
    )


def _percent_rank(df: DataFrame, by: str, value: str, name: str) -> DataFrame:
    r = ordered_stats(df, [by], value, descending=False, outputs=[RANK, GROUP_ROWS])
    pr = F.when(F.col(GROUP_ROWS) <= 1, F.lit(0.0)).otherwise((F.col(RANK) - 1) / (F.col(GROUP_ROWS) - 1))
    return r.withColumn(name, pr).drop(RANK, GROUP_ROWS)


def local_not_global_top(
    star: DataFrame,
    local: str = STATE,
    wider: str = SECTOR,
    label: str = NAME,
    value: str = X,
    p: float = 0.95,
) -> DataFrame:
    """Rows in the top ``1 - p`` of their state by percent rank but not of their sector."""
    r = _percent_rank(star, local, value, "state_percentile")
    r = _percent_rank(r, wider, value, "sector_percentile")
    return r.where((F.col("state_percentile") >= p) & (F.col("sector_percentile") < p)).select(
        label, local, wider, value, "state_percentile", "sector_percentile"
    )


def group_median(df: DataFrame, by: str, value: str, name: str) -> DataFrame:
    """Exact median of the non-NULL values per group: one row per group.

    Numbers the values of each group in parallel ranges, keeps the one or two
    middle rows and averages them, so no group's values are held in memory
    at once.
    """
    r = ordered_stats(df.select(by, value), [by], value, descending=False, outputs=[ROW_NUMBER])
    counts = df.groupBy(by).agg(F.count(value).alias("_nn"))
    r = null_safe_join(r, counts, [by])
    lo = F.floor((F.col("_nn") + 1) / 2)
    hi = F.ceil((F.col("_nn") + 1) / 2)
    middle = r.where((F.col(ROW_NUMBER) == lo) | (F.col(ROW_NUMBER) == hi))
    med = middle.groupBy(by).agg(F.avg(value).alias(name))
    return null_safe_join(counts.select(by), med, [by], "left")


def distance_from_median(star: DataFrame, by: str = SECTOR, label: str = NAME, value: str = X) -> DataFrame:
    """Absolute distance from the group's exact median, unrounded."""
    med = group_median(star, by, value, "sector_median")
    r = null_safe_join(star, med, [by], "left")
    return r.select(
        label, by, value, "sector_median", F.abs(F.col(value) - F.col("sector_median")).alias("distance_from_median")
    )


def approx_group_median(star: DataFrame, by: str = SECTOR, value: str = X, accuracy: int = 10000) -> DataFrame:
    """Estimated median per group: a value of the group within 1/accuracy of the middle rank."""
    return star.groupBy(by).agg(
        F.count(value).alias("n"), F.percentile_approx(value, 0.5, accuracy).alias("approx_median")
    )


def approx_quartile_bounds(star: DataFrame, value: str = X, accuracy: int = 10000) -> DataFrame:
    """Estimated 25th, 50th and 75th percentiles over all non-NULL values, in one row."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        star.where(F.col(value).isNotNull())
        .agg(F.count(value).alias("n"), q.alias("_q"))
        .select("n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )

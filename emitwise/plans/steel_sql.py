"""Reference SQL (DuckDB dialect) for the steel jobs."""

from __future__ import annotations

_STAGES = """
WITH sources AS (
    SELECT source_id, source_name, iso3_country AS country_code, sector, subsector,
        CAST(start_time AS DATE) AS start_date, CAST(end_time AS DATE) AS end_date,
        emissions_quantity, emissions_factor_units AS uom
    FROM emissions_sources
    WHERE year(start_time) >= 2023 AND year(end_time) < 2026
),
ownership AS (
    SELECT source_id, parent_entity_id AS parent_id, immediate_source_owner AS source_owner, parent_name,
        parent_entity_type AS parent_type, CAST(trim(overall_share_percent) AS DOUBLE) AS ownership_percent
    FROM sources_ownership
),
attribution AS (
    SELECT s.source_id, o.parent_id, s.source_name, o.parent_name, o.parent_type, s.country_code,
        s.start_date, s.end_date, s.emissions_quantity, s.uom,
        coalesce(o.ownership_percent, 100.0) AS effective_ownership_percentage,
        s.emissions_quantity * coalesce(o.ownership_percent, 100.0) / 100 AS weighted_emissions_co2e
    FROM sources s LEFT JOIN ownership o ON s.source_id = o.source_id
)
"""

STEEL_SOURCES_STAGE_SQL = _STAGES + "SELECT * FROM sources"
STEEL_OWNERSHIP_STAGE_SQL = _STAGES + "SELECT * FROM ownership"
STEEL_ATTRIBUTION_SQL = _STAGES + "SELECT * FROM attribution"

STEEL_GIANTS_SQL = _STAGES + """
, totals AS (
    SELECT parent_name, parent_type, sum(weighted_emissions_co2e) AS total_co2e_impact_tonnes
    FROM attribution WHERE parent_name IS NOT NULL GROUP BY parent_name, parent_type
)
SELECT parent_name, parent_type, total_co2e_impact_tonnes,
    dense_rank() OVER (PARTITION BY parent_type ORDER BY total_co2e_impact_tonnes DESC NULLS FIRST) AS category_rank,
    dense_rank() OVER (ORDER BY total_co2e_impact_tonnes DESC NULLS FIRST) AS global_rank
FROM totals
"""

STEEL_GIANTS_BY_ENTITY_SQL = _STAGES + """
, totals AS (
    SELECT parent_id, sum(weighted_emissions_co2e) AS total_co2e_impact_tonnes, count(DISTINCT parent_name) AS names
    FROM attribution WHERE parent_id IS NOT NULL GROUP BY parent_id
)
SELECT parent_id, total_co2e_impact_tonnes, names,
    dense_rank() OVER (ORDER BY total_co2e_impact_tonnes DESC NULLS FIRST) AS global_rank
FROM totals
"""

STEEL_COUNTRY_BENCHMARK_SQL = _STAGES + """
, per AS (
    SELECT country_code, CAST(year(start_date) AS INTEGER) AS emission_year, count(DISTINCT source_id) AS asset_count,
        sum(weighted_emissions_co2e) AS total_weighted_emissions, avg(weighted_emissions_co2e) AS avg_emissions_per_asset
    FROM attribution GROUP BY 1, 2
)
SELECT *, total_weighted_emissions - global_avg_country_emissions AS variance_from_global_avg FROM (
    SELECT *, avg(total_weighted_emissions) OVER (PARTITION BY emission_year) AS global_avg_country_emissions FROM per
)
"""

STEEL_COUNTRY_SHARE_SQL = _STAGES + """
, per AS (
    SELECT country_code, CAST(year(start_date) AS INTEGER) AS emission_year,
        sum(weighted_emissions_co2e) AS total_weighted_emissions
    FROM attribution GROUP BY 1, 2
)
SELECT country_code, emission_year, total_weighted_emissions, year_total,
    CAST(ROUND(CAST(total_weighted_emissions / NULLIF(year_total, 0) * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS share_pct
FROM (SELECT *, sum(total_weighted_emissions) OVER (PARTITION BY emission_year) AS year_total FROM per)
"""

STEEL_MISSING_SHARES_SQL = _STAGES + "SELECT source_id, parent_id, parent_name FROM ownership WHERE ownership_percent IS NULL"

STEEL_ZERO_EMITTERS_SQL = _STAGES + "SELECT source_name, country_code, emissions_quantity FROM sources WHERE emissions_quantity <= 0"

OWNERSHIP_SHARE_RANGE_CHECK_SQL = _STAGES + "SELECT * FROM ownership WHERE ownership_percent < 0 OR ownership_percent > 100"

STEEL_UNOWNED_EMISSIONS_SQL = _STAGES + """
SELECT country_code, CAST(year(start_date) AS INTEGER) AS emission_year, count(DISTINCT source_id) AS unowned_assets,
    count(*) AS periods, sum(emissions_quantity) AS unowned_emissions
FROM attribution WHERE parent_id IS NULL GROUP BY 1, 2
"""

STEEL_JOINT_OWNERS_SQL = _STAGES + """,
owners AS (
    SELECT source_id, parent_id, sum(weighted_emissions_co2e) AS emissions
    FROM attribution WHERE parent_id IS NOT NULL GROUP BY source_id, parent_id
)
SELECT a.parent_id AS parent_a, b.parent_id AS parent_b, count(*) AS shared_plants,
    sum(a.emissions) AS emissions_a, sum(b.emissions) AS emissions_b
FROM owners a JOIN owners b ON a.source_id = b.source_id AND a.parent_id < b.parent_id GROUP BY 1, 2
"""

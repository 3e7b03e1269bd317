"""Reference SQL (DuckDB dialect) for the facility reports.

Each constant states, over the raw ``ghg_reports`` table, what a report
returns, written the straightforward way: plain window functions over the
fact table joined to its two dimensions. Tests run them in DuckDB and compare
with the Spark jobs. Reports whose rows depend on the open order of tied
values have no constant here; their tests check properties instead.
"""

from __future__ import annotations

from emitwise.plans.facilities import FACILITY_SCHEMA, SILVER_COLUMNS


def _typed(name: str, dtype: str) -> tuple[str, str]:
    """(typed value, conversion failure) for one text field."""
    missing = f"({name} IS NULL OR {name} IN ('', 'NULL', 'confidential'))"
    if dtype == "bigint":
        ok = f"(regexp_full_match({name}, '[+-]?[0-9]+') AND TRY_CAST({name} AS BIGINT) IS NOT NULL)"
        value = f"TRY_CAST({name} AS BIGINT)"
    elif dtype == "double":
        ok = (
            f"(regexp_full_match({name}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND TRY_CAST({name} AS DOUBLE) IS NOT NULL)"
        )
        value = f"TRY_CAST({name} AS DOUBLE)"
    else:
        ok = "TRUE"
        value = name
    return f"CASE WHEN {missing} THEN NULL ELSE {value} END AS {name}", f"(NOT {missing} AND NOT {ok})"


_typed_parts = [_typed(n, t) for n, t in FACILITY_SCHEMA]
_silver_select = ", ".join(c for c in SILVER_COLUMNS if c != "frs_id")

# Bronze, silver, both dimensions, the fact and the star, as CTEs.
FACILITY_STAR_CTES = f"""
bronze AS (
    SELECT {", ".join(p[0] for p in _typed_parts)}
    FROM ghg_reports
    WHERE NOT ({" OR ".join(p[1] for p in _typed_parts)})
),
silver AS (
    SELECT {_silver_select},
        CASE WHEN TRY_CAST(frs_id AS DECIMAL(38,18)) = floor(TRY_CAST(frs_id AS DECIMAL(38,18)))
             THEN TRY_CAST(TRY_CAST(frs_id AS DECIMAL(38,18)) AS BIGINT) END AS frs_id
    FROM bronze WHERE frs_id IS NOT NULL
),
dim_facilities AS (
    SELECT facility_id, frs_id, facility_name, address, city, state, zip_code, county, latitude, longitude,
        row_number() OVER (ORDER BY facility_id ASC NULLS LAST) AS facility_id_int
    FROM silver
),
dim_industries AS (
    SELECT primary_naics_code, industry_type_subparts, industry_type_sectors,
        row_number() OVER (ORDER BY primary_naics_code ASC NULLS LAST) AS industry_type_id
    FROM (SELECT DISTINCT primary_naics_code, industry_type_subparts, industry_type_sectors FROM silver)
),
fact AS (
    SELECT f.facility_id_int AS facility_id_pk, i.industry_type_id AS industry_type_pk,
        s.total_reported_direct_emissions, s.co2_emissions_non_biogenic, s.methane_ch4_emissions,
        s.nitrous_oxide_n2o_emissions, s.hfc_emissions, s.pfc_emissions, s.sf6_emissions, s.nf3_emissions
    FROM silver s
    JOIN dim_facilities f ON s.facility_id = f.facility_id
    JOIN dim_industries i ON s.primary_naics_code = i.primary_naics_code
        AND s.industry_type_subparts = i.industry_type_subparts
        AND s.industry_type_sectors = i.industry_type_sectors
),
star AS (
    SELECT f.state, f.facility_name, i.industry_type_sectors, x.total_reported_direct_emissions
    FROM fact x
    JOIN dim_facilities f ON x.facility_id_pk = f.facility_id_int
    JOIN dim_industries i ON x.industry_type_pk = i.industry_type_id
)
"""


def _with(body: str) -> str:
    return f"WITH {FACILITY_STAR_CTES}\n{body}"


def _r2(expr: str) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38,9)), 2) AS DOUBLE)"


X = "total_reported_direct_emissions"

FACILITY_FACT_ROWS_SQL = _with("SELECT * FROM fact")

DIM_INDUSTRY_TRIPLES_SQL = _with(
    "SELECT primary_naics_code, industry_type_subparts, industry_type_sectors FROM dim_industries"
)

SILVER_ROWS_SQL = _with("SELECT * FROM silver")

BRONZE_ROWS_SQL = _with("SELECT * FROM bronze")

STATE_RANK_COMPARISON_SQL = _with(f"""
SELECT state, {X},
    row_number() OVER w AS row_number, rank() OVER w AS rank, dense_rank() OVER w AS dense_rank
FROM star
WINDOW w AS (PARTITION BY state ORDER BY {X} DESC NULLS FIRST)
""")

STATE_SHARE_OF_TOTAL_SQL = _with(f"""
SELECT state, facility_name, {X} AS total_reported_emissions,
    sum({X}) OVER (PARTITION BY state) AS total_emissions_by_state,
    {_r2(f"{X} / NULLIF(sum({X}) OVER (PARTITION BY state), 0) * 100")} AS percentage_emissions_of_facility
FROM star
""")

SECTOR_DISTANCE_FROM_MEAN_SQL = _with(f"""
SELECT industry_type_sectors, facility_name, {X},
    avg({X}) OVER (PARTITION BY industry_type_sectors) AS industry_average,
    {_r2(f"abs(avg({X}) OVER (PARTITION BY industry_type_sectors) - {X})")} AS difference
FROM star
""")

STATE_GAP_TO_LEADER_SQL = _with(f"""
SELECT state, facility_name, {X}, max({X}) OVER (PARTITION BY state) AS state_max,
    {_r2(f"max({X}) OVER (PARTITION BY state) - {X}")} AS difference
FROM star
""")

STATE_AND_NATIONAL_MEAN_SQL = _with(f"""
SELECT state, facility_name, {X}, avg({X}) OVER (PARTITION BY state) AS state_average,
    avg({X}) OVER () AS national_average
FROM star
""")

SECTOR_TRAIL_BEHIND_LEADER_SQL = _with(f"""
SELECT industry_type_sectors, facility_name, {X},
    dense_rank() OVER (PARTITION BY industry_type_sectors ORDER BY {X} DESC NULLS FIRST) AS sector_wise_ranking,
    max({X}) OVER (PARTITION BY industry_type_sectors ORDER BY {X} DESC NULLS FIRST) AS max_per_sector,
    {_r2(f"max({X}) OVER (PARTITION BY industry_type_sectors ORDER BY {X} DESC NULLS FIRST) - {X}")} AS difference
FROM star
""")

STATE_RANGE_SQL = _with(f"""
SELECT state, facility_name, {X}, max({X}) OVER (PARTITION BY state) AS state_max,
    min({X}) OVER (PARTITION BY state) AS state_min
FROM star
""")

ABOVE_STATE_MEAN_SQL = _with(f"""
SELECT state, facility_name FROM (
    SELECT state, facility_name, {X}, avg({X}) OVER (PARTITION BY state) AS a FROM star
) WHERE {X} > a
""")

THREE_HIGHEST_PER_STATE_SQL = _with(f"""
SELECT state, facility_name, {X}, state_wise_rank FROM (
    SELECT state, facility_name, {X},
        dense_rank() OVER (PARTITION BY state ORDER BY {X} DESC NULLS FIRST) AS state_wise_rank
    FROM star
) WHERE state_wise_rank <= 3
""")

FIVE_HIGHEST_PER_SECTOR_TX_CA_SQL = _with(f"""
SELECT industry_type_sectors, facility_name, {X}, emittors_rank FROM (
    SELECT industry_type_sectors, facility_name, {X},
        dense_rank() OVER (PARTITION BY industry_type_sectors ORDER BY {X} DESC NULLS FIRST) AS emittors_rank
    FROM star WHERE state IN ('TX', 'CA')
) WHERE emittors_rank <= 5
""")

SECTOR_SIGMA_OUTLIERS_SQL = _with(f"""
SELECT industry_type_sectors, facility_name, {X}, sector_avg, sector_std, 'OUTLIER' AS outlier_flag FROM (
    SELECT industry_type_sectors, facility_name, {X},
        avg({X}) OVER (PARTITION BY industry_type_sectors) AS sector_avg,
        stddev_samp({X}) OVER (PARTITION BY industry_type_sectors) AS sector_std
    FROM star
) WHERE {X} > sector_avg + 2 * sector_std
""")

SECTOR_NESTED_SHARES_SQL = _with(f"""
SELECT industry_type_sectors, facility_name, {X}, industry_wise_emissions, country_emissions,
    {_r2(f"{X} / NULLIF(industry_wise_emissions, 0) * 100")} AS facility_pct_of_sector,
    {_r2("industry_wise_emissions / NULLIF(country_emissions, 0) * 100")} AS sector_pct_of_national
FROM (
    SELECT *, sum({X}) OVER (PARTITION BY industry_type_sectors) AS industry_wise_emissions,
        sum({X}) OVER () AS country_emissions
    FROM star
)
""")


def _concentration(direction: str) -> str:
    return _with(f"""
, shares AS (
    SELECT state, facility_name,
        {_r2(f"sum({X}) OVER (PARTITION BY state ORDER BY {X} {direction} ROWS UNBOUNDED PRECEDING)"
             f" / NULLIF(sum({X}) OVER (PARTITION BY state), 0) * 100")} AS share
    FROM star
)
SELECT state,
    count(*) FILTER (WHERE share <= 50 AND facility_name IS NOT NULL) AS facility_count_for_top_50,
    count(facility_name) AS total_facilities_in_state,
    CAST(ROUND(CAST(count(*) FILTER (WHERE share <= 50) AS DECIMAL(38,9))
        / NULLIF(count(facility_name), 0), 4) AS DOUBLE) AS concentration_index
FROM shares GROUP BY state HAVING count(*) FILTER (WHERE share <= 50) > 0
""")


STATE_CONCENTRATION_INDEX_SQL = _concentration("ASC NULLS LAST")
STATE_CONCENTRATION_LARGEST_FIRST_SQL = _concentration("DESC NULLS FIRST")

STATE_TOP_NOT_SECTOR_TOP_SQL = _with(f"""
SELECT facility_name, state, industry_type_sectors, {X}, state_percentile, sector_percentile FROM (
    SELECT *, percent_rank() OVER (PARTITION BY state ORDER BY {X} ASC NULLS LAST) AS state_percentile,
        percent_rank() OVER (PARTITION BY industry_type_sectors ORDER BY {X} ASC NULLS LAST) AS sector_percentile
    FROM star
) WHERE state_percentile >= 0.95 AND sector_percentile < 0.95
""")

SECTOR_DISTANCE_FROM_MEDIAN_SQL = _with(f"""
SELECT facility_name, industry_type_sectors, {X}, sector_median, abs({X} - sector_median) AS distance_from_median
FROM (SELECT *, median({X}) OVER (PARTITION BY industry_type_sectors) AS sector_median FROM star)
""")


def _token(name: str) -> str:
    return f"CASE WHEN {name} IN ('', 'NULL', 'confidential') THEN NULL ELSE {name} END AS {name}"


FACILITY_FILE_PREVIEW_SQL = f"""
SELECT {_token("facility_id")}, {_token("frs_id")}, {_token("facility_name")} FROM ghg_reports
"""

"""Reference SQL (DuckDB dialect) for the monthly series and the yearly inventory."""

from __future__ import annotations

_LENIENT = "CASE WHEN regexp_full_match(start_time, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(start_time, '%m-%d-%Y') AS DATE) END"
_FEEDS = (
    ("steel", "emissions_sources", "CAST(start_time AS DATE)", "CAST(NULL AS TIMESTAMP)"),
    ("solid", "solid_waste_emissions", _LENIENT, "loaded_at"),
    ("domestic", "domestic_wastewater_emissions", "CAST(start_time AS DATE)", "loaded_at"),
    ("industrial", "industrial_wastewater_emissions", _LENIENT, "loaded_at"),
)
_ROWS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, source_id, iso3_country AS country,
    CAST(date_trunc('month', coalesce({start}, CAST(end_time AS DATE))) AS DATE) AS month,
    CAST(emissions_quantity AS DOUBLE) AS emissions, {loaded} AS loaded_at FROM {table}"""
    for feed, table, start, loaded in _FEEDS
)

# each missing month looks for its nearest reported neighbours on both sides
_SERIES = f"""
WITH known AS (SELECT * FROM ({_ROWS}) WHERE month IS NOT NULL AND emissions IS NOT NULL),
months AS (
    SELECT feed, source_id, month, emissions FROM known QUALIFY
        row_number() OVER (PARTITION BY feed, source_id, month ORDER BY loaded_at DESC NULLS LAST, emissions DESC) = 1
),
located AS (
    SELECT feed, source_id, country FROM known WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, source_id ORDER BY month DESC, country) = 1
),
calendar AS (
    SELECT feed, source_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM months GROUP BY feed, source_id
),
around AS (
    SELECT c.feed, c.source_id, c.month, m.emissions, l.month AS month_before, l.emissions AS before, r.month AS month_after, r.emissions AS after
    FROM calendar c
    LEFT JOIN months m ON m.feed = c.feed AND m.source_id = c.source_id AND m.month = c.month
    ASOF JOIN months l ON l.feed = c.feed AND l.source_id = c.source_id AND l.month <= c.month
    ASOF JOIN months r ON r.feed = c.feed AND r.source_id = c.source_id AND r.month >= c.month
),
series AS (
    SELECT a.feed, a.source_id, country, month, coalesce(emissions, before + (after - before)
            * date_diff('month', month_before, month) / date_diff('month', month_before, month_after)) AS emissions,
        CASE WHEN emissions IS NULL THEN 'estimated' ELSE 'reported' END AS status
    FROM around a LEFT JOIN located l ON l.feed = a.feed AND l.source_id = a.source_id
)
"""

EMISSIONS_MONTHLY_SERIES_SQL = _SERIES + "SELECT * FROM series"

EMISSIONS_INVENTORY_SQL = _SERIES + """,
totals AS (
    SELECT feed, country, CAST(year(month) AS INTEGER) AS year, count(DISTINCT source_id) AS sites, count(*) AS site_months,
        count(*) FILTER (WHERE status = 'estimated') AS estimated_months, sum(emissions) AS total_emissions
    FROM series GROUP BY 1, 2, 3
)
SELECT t.*, p.total_emissions AS previous_emissions,
    (t.total_emissions - p.total_emissions) / nullif(p.total_emissions, 0) * 100 AS change_pct
FROM totals t LEFT JOIN totals p ON p.feed = t.feed AND p.country IS NOT DISTINCT FROM t.country AND p.year = t.year - 1
"""

EMISSIONS_PEAK_SQL = _SERIES + """,
sums AS (
    SELECT feed, source_id, month, sum(emissions) OVER (w ROWS 11 PRECEDING) AS rolling_emissions, row_number() OVER w AS place
    FROM series WINDOW w AS (PARTITION BY feed, source_id ORDER BY month)
),
peaks AS (
    SELECT *, max(rolling_emissions) OVER w AS peak_emissions, arg_max(month, rolling_emissions) OVER w AS peak_month
    FROM sums WHERE place > 11 WINDOW w AS (PARTITION BY feed, source_id ORDER BY month)
)
SELECT feed, source_id, month, rolling_emissions, peak_emissions, peak_month,
    CASE WHEN peak_emissions > 0 THEN rolling_emissions / peak_emissions * 100 END AS pct_of_peak
FROM peaks
"""

# each month of a plant looks for the same month in the year before and after
OWNER_YEARLY_CHANGE_SQL = _SERIES + """,
borne AS (
    SELECT parent_entity_id AS parent_id, s.source_id, month, CAST(year(month) AS INTEGER) AS year,
        sum(emissions * coalesce(CAST(trim(overall_share_percent) AS DOUBLE), 100) / 100) AS emissions
    FROM series s JOIN sources_ownership o ON o.source_id = s.source_id WHERE feed = 'steel' GROUP BY 1, 2, 3
),
matched AS (
    SELECT b.*, EXISTS (SELECT 1 FROM borne p WHERE p.parent_id = b.parent_id AND p.source_id = b.source_id AND p.month = b.month - INTERVAL 1 YEAR) AS had_before,
        EXISTS (SELECT 1 FROM borne n WHERE n.parent_id = b.parent_id AND n.source_id = b.source_id AND n.month = b.month + INTERVAL 1 YEAR) AS has_after
    FROM borne b
),
years AS (SELECT parent_id, CAST(unnest(generate_series(min(year) + 1, max(year))) AS INTEGER) AS year FROM borne GROUP BY parent_id)
SELECT y.parent_id, y.year, coalesce(sum(emissions) FILTER (WHERE m.year = y.year), 0) AS emissions,
    coalesce(sum(emissions) FILTER (WHERE m.year < y.year), 0) AS previous_emissions,
    coalesce(sum(emissions) FILTER (WHERE m.year = y.year AND NOT had_before), 0) AS entered_emissions,
    coalesce(sum(emissions) FILTER (WHERE m.year < y.year AND NOT has_after), 0) AS left_emissions,
    sum(emissions) FILTER (WHERE m.year = y.year AND had_before)
        / nullif(sum(emissions) FILTER (WHERE m.year < y.year AND has_after), 0) * 100 AS like_for_like_pct
FROM years y LEFT JOIN matched m ON m.parent_id = y.parent_id AND m.year BETWEEN y.year - 1 AND y.year GROUP BY 1, 2
"""

# the value of each site and month is looked up anew for every month of landing
INVENTORY_VINTAGES_SQL = f"""
WITH known AS (
    SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS landed FROM ({_ROWS})
    WHERE feed <> 'steel' AND month IS NOT NULL AND emissions IS NOT NULL
),
calendar AS (
    SELECT feed, CAST(unnest(generate_series(min(landed), max(landed), INTERVAL 1 MONTH)) AS DATE) AS as_of FROM known GROUP BY feed
),
held AS (
    SELECT k.feed, source_id, month, as_of, country, emissions FROM calendar c JOIN known k ON k.feed = c.feed AND landed <= as_of
    QUALIFY row_number() OVER (PARTITION BY k.feed, source_id, month, as_of
        ORDER BY loaded_at DESC, emissions DESC, country DESC NULLS LAST) = 1
),
sums AS (
    SELECT feed, country, CAST(year(month) AS INTEGER) AS reporting_year, as_of, count(*) AS site_months, sum(emissions) AS total
    FROM held GROUP BY 1, 2, 3, 4
),
firsts AS (SELECT feed, country, reporting_year, min(as_of) AS first FROM sums GROUP BY 1, 2, 3),
filled AS (
    SELECT f.feed, f.country, f.reporting_year, c.as_of, coalesce(site_months, 0) AS site_months, coalesce(total, 0) AS total_emissions
    FROM firsts f JOIN calendar c ON c.feed = f.feed AND c.as_of >= first LEFT JOIN sums s ON s.feed = f.feed
        AND s.country IS NOT DISTINCT FROM f.country AND s.reporting_year = f.reporting_year AND s.as_of = c.as_of
)
SELECT *, total_emissions / nullif(last(total_emissions) OVER (PARTITION BY feed, country, reporting_year ORDER BY as_of
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS pct_of_latest
FROM filled
"""

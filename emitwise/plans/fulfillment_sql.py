"""Reference SQL (DuckDB dialect) for the fulfillment jobs with exact results.

Jobs that keep "any one" of several records sharing the latest order time
have no constant here; their tests check properties instead.
"""

from __future__ import annotations

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS raw_rows,
    min(order_at) AS first_order_at, max(order_at) AS last_order_at
FROM raw_orders GROUP BY customer_id
"""

ORDERS_STAGING_VIEW_SQL = """
SELECT order_id, customer_id, order_at AS order_date, region, total_usd AS order_cost FROM raw_orders
"""

SHIPMENTS_CLEAN_SQL = """
SELECT shipment_id, order_id, carrier, CAST(shipped_at AS DATE) AS shipping_date,
    CAST(delivered_at AS DATE) AS delivery_date, shipping_cost,
    CASE WHEN delivered_at IS NULL THEN 'Not Delivered' ELSE 'Delivered' END AS delivery_status
FROM raw_shipments
"""

ORDER_REGION_VALUES_SQL = "SELECT DISTINCT region FROM raw_orders"

ORDERS_REGION_REPAIR_SQL = """
SELECT order_id, customer_id, order_at, CASE WHEN region = 'europe' THEN 'EMEA' ELSE region END AS region, total_usd
FROM raw_orders
"""

ORDERS_DUPLICATE_CHECK_SQL = """
SELECT order_id, count(*) AS n_rows FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

SHIPMENTS_ORPHAN_CHECK_SQL = """
SELECT s.* FROM raw_shipments s WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = s.order_id)
"""

CARRIER_PERFORMANCE_SQL = """
WITH latest AS (
    SELECT order_id, max(order_at) AS order_date FROM raw_orders GROUP BY order_id
),
rows AS (
    SELECT s.carrier, CAST(s.delivered_at AS DATE) AS delivery_date,
        date_diff('day', CAST(o.order_date AS DATE), CAST(s.shipped_at AS DATE)) AS lead_time_shipping,
        date_diff('day', CAST(s.shipped_at AS DATE), CAST(s.delivered_at AS DATE)) AS lead_time_delivery
    FROM latest o JOIN raw_shipments s ON s.order_id = o.order_id
),
status AS (
    SELECT *, CASE WHEN delivery_date IS NULL AND lead_time_shipping >= 2 THEN 'LOST_OR_DELAYED'
        WHEN lead_time_delivery <= 1 THEN 'FAST_TRACK' ELSE 'STANDARD' END AS order_status
    FROM rows
)
SELECT carrier, count(*) AS shipments, count(delivery_date) AS delivered,
    count(*) FILTER (WHERE order_status = 'LOST_OR_DELAYED') AS lost_or_delayed,
    count(*) FILTER (WHERE order_status = 'FAST_TRACK') AS fast_track,
    avg(lead_time_delivery) AS avg_lead_time_delivery
FROM status GROUP BY carrier
"""

_HISTORY = """
WITH records AS (
    SELECT order_id, order_at, customer_id, CASE WHEN region = 'europe' THEN 'EMEA' ELSE region END AS region, total_usd,
        row_number() OVER (PARTITION BY order_id, order_at ORDER BY total_usd DESC NULLS LAST,
            CASE WHEN region = 'europe' THEN 'EMEA' ELSE region END DESC NULLS LAST, customer_id DESC NULLS LAST) AS place
    FROM raw_orders
),
history AS (
    SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_id, region, total_usd AS order_cost,
        order_at AS valid_from, lead(order_at) OVER w AS valid_to, lead(order_at) OVER w IS NULL AS is_current
    FROM records WHERE place = 1 WINDOW w AS (PARTITION BY order_id ORDER BY order_at)
)
"""

ORDER_HISTORY_SQL = _HISTORY + "SELECT * FROM history"

ORDER_BACKLOG_DAILY_SQL = _HISTORY + """,
orders AS (
    SELECT region, CAST(valid_from AS DATE) AS placed,
        (SELECT min(CAST(shipped_at AS DATE)) FROM raw_shipments s WHERE s.order_id = h.order_id) AS shipped
    FROM history h WHERE is_current
),
days AS (
    SELECT region, CAST(day AS DATE) AS day FROM (SELECT DISTINCT region FROM orders),
        (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS day FROM orders)
)
SELECT day, d.region, count(placed) AS open_orders, count(placed) FILTER (WHERE placed <= day - 2) AS overdue_orders
FROM days d LEFT JOIN orders o ON d.region IS NOT DISTINCT FROM o.region AND placed <= day AND (shipped IS NULL OR shipped > day)
GROUP BY day, d.region
"""

REVENUE_LEDGER_SQL = _HISTORY + """,
versions AS (
    SELECT *, CAST(date_trunc('month', valid_from) AS DATE) AS booking_month,
        CAST(date_trunc('month', min(valid_from) OVER (PARTITION BY order_id)) AS DATE) AS order_month FROM history
),
entries AS (
    SELECT booking_month, order_month, region, version = 1 AS is_new, coalesce(order_cost, 0) AS booked, 0 AS reversed FROM versions
    UNION ALL
    SELECT n.booking_month, n.order_month, v.region, false, 0, coalesce(v.order_cost, 0)
    FROM versions v JOIN versions n ON n.order_id = v.order_id AND n.version = v.version + 1
)
SELECT booking_month, order_month, region, count(*) FILTER (WHERE is_new) AS new_orders, sum(booked) AS booked_usd,
    sum(reversed) AS reversed_usd, sum(booked) - sum(reversed) AS net_usd
FROM entries GROUP BY 1, 2, 3
"""

DELIVERY_CURVE_SQL = """
WITH dates AS (SELECT DISTINCT shipment_id, carrier, CAST(shipped_at AS DATE) AS sent, CAST(delivered_at AS DATE) AS arrived FROM raw_shipments),
lasted AS (
    SELECT carrier, arrived, date_diff('day', sent, coalesce(arrived, (SELECT max(greatest(sent, arrived)) FROM dates))) AS day
    FROM dates WHERE sent IS NOT NULL AND (arrived IS NULL OR arrived >= sent)
),
days AS (
    SELECT d.carrier, d.day, count(*) FILTER (WHERE l.day = d.day AND arrived IS NOT NULL) AS delivered, count(*) AS at_risk
    FROM (SELECT DISTINCT carrier, day FROM lasted WHERE arrived IS NOT NULL) d
    JOIN lasted l ON l.carrier IS NOT DISTINCT FROM d.carrier AND l.day >= d.day GROUP BY 1, 2
)
SELECT carrier, CAST(day AS INTEGER) AS day, at_risk, delivered,
    1 - product(1 - delivered / at_risk) OVER (PARTITION BY carrier ORDER BY day) AS delivered_share
FROM days
"""

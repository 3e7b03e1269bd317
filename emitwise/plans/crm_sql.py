"""Reference SQL (DuckDB dialect) for the CRM load."""

from __future__ import annotations

CRM_ACCOUNTS_SQL = """
SELECT account, sector, year_established, revenue, employees, office_location,
    NULLIF(subsidiary_of, '') AS subsidiary_of
FROM crm_accounts
"""

ACCOUNT_ULTIMATE_PARENT_SQL = """
WITH RECURSIVE nodes AS (
    SELECT account, NULLIF(subsidiary_of, '') AS parent FROM crm_accounts
),
walk(start, cur, depth, path) AS (
    SELECT account, account, 0, [account] FROM nodes
    UNION ALL
    SELECT w.start, n.account, w.depth + 1, list_append(w.path, n.account)
    FROM walk w
    JOIN nodes c ON c.account = w.cur
    JOIN nodes n ON n.account = c.parent
    WHERE NOT list_contains(w.path, n.account)
),
ends AS (
    SELECT start, arg_max(cur, depth) AS last, max(depth) AS depth, arg_max(path, depth) AS path FROM walk GROUP BY start
),
classified AS (
    SELECT e.start AS account, e.last, e.depth, own.parent AS own_parent, lp.parent AS last_parent,
        EXISTS (SELECT 1 FROM nodes x WHERE x.account = lp.parent) AS parent_exists
    FROM ends e
    JOIN nodes own ON own.account = e.start
    JOIN nodes lp ON lp.account = e.last
)
SELECT account,
    CASE WHEN own_parent IS NULL THEN account WHEN last_parent IS NULL OR NOT parent_exists THEN last END
        AS ultimate_parent,
    CASE WHEN own_parent IS NULL THEN 0 WHEN last_parent IS NULL OR NOT parent_exists THEN CAST(depth AS INTEGER) END
        AS depth,
    CASE WHEN own_parent IS NULL THEN 'top' WHEN last_parent IS NULL THEN 'ok'
        WHEN NOT parent_exists THEN 'dangling' ELSE 'cycle' END AS status
FROM classified
"""

"""DuckDB SQL stating what the registry lookups return, over the landed tables."""

from __future__ import annotations

RESOLVE_REPORT_VERSIONS_SQL = """
WITH reg AS (SELECT DISTINCT type, from_date, sql_procedure_name FROM report_schemas),
best AS (
  SELECT r.request_id, max(s.from_date) AS from_date
  FROM report_requests r LEFT JOIN reg s ON s.type = r.report_type AND s.from_date <= r.wanted_date
  GROUP BY r.request_id)
SELECT r.request_id AS request_id, r.report_type AS report_type, r.wanted_date AS wanted_date,
       b.from_date AS from_date, s.sql_procedure_name AS version
FROM report_requests r JOIN best b ON b.request_id = r.request_id
LEFT JOIN reg s ON s.type = r.report_type AND s.from_date = b.from_date
"""

# The six standard department names in seed order, added after the largest id when absent.
SEED_DEPARTMENTS_SQL = """
WITH seed(name, pos) AS (VALUES ('HR', 1), ('Development', 2), ('Finance', 3), ('Marketing', 4), ('Sales', 5), ('Management', 6)),
missing AS (SELECT name, pos FROM seed WHERE name NOT IN (SELECT name FROM departments))
SELECT id AS id, name AS name FROM departments
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM departments) + row_number() OVER (ORDER BY pos) AS id, name AS name FROM missing
"""

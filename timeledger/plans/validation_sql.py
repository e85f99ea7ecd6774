"""DuckDB SQL stating what the line-level rules and parsers return.

Each constant reads the landed tables registered as views under their own
names (``client_feed``, ``feed_batches``, ...). Tests run them in DuckDB and
compare with the Spark jobs; the parsing rules are restated here in SQL
rather than shared with the Spark code, so the two check each other.
"""

from __future__ import annotations


def number_sql(x: str) -> str:
    """SQL expression parsing number text ``x`` into DECIMAL(12,4), NULL if rejected."""
    s = f"replace({x}, ' ', '')"
    commas = f"(length({s}) - length(replace({s}, ',', '')))"
    dots = f"(length({s}) - length(replace({s}, '.', '')))"
    last_comma = f"(length({s}) - strpos(reverse({s}), ','))"
    last_dot = f"(length({s}) - strpos(reverse({s}), '.'))"
    canon = (
        f"(CASE WHEN {commas} > 0 AND {dots} > 0 THEN "
        f"(CASE WHEN {last_comma} > {last_dot} THEN replace(replace({s}, '.', ''), ',', '.') ELSE replace({s}, ',', '') END) "
        f"WHEN {commas} = 1 THEN replace({s}, ',', '.') "
        f"WHEN {commas} > 1 THEN replace({s}, ',', '') "
        f"WHEN {dots} > 1 THEN replace({s}, '.', '') "
        f"ELSE {s} END)"
    )
    ok = f"regexp_full_match({canon}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"
    val = f"round(TRY_CAST({canon} AS DECIMAL(38,10)), 4)"
    return f"(CASE WHEN {ok} AND abs({val}) <= 99999999.9999 THEN CAST({val} AS DECIMAL(12,4)) END)"


def date_sql(x: str) -> str:
    """SQL expression parsing feed date text ``x`` into DATE, NULL if rejected."""
    dotted = f"replace(replace({x}, '-', '.'), '/', '.')"
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_matches({dotted}, '^[0-9]{{4}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({dotted}, 1, 10), '%Y.%m.%d') AS DATE) "
        f"WHEN regexp_full_match({dotted}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
        f"THEN CAST(try_strptime({dotted}, '%d.%m.%Y') AS DATE) END)"
    )


def email_sql(x: str) -> str:
    return f"regexp_full_match({x}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')"


def _empty(feed_table: str) -> str:
    return f"SELECT batch_id AS batch_id FROM feed_batches WHERE batch_id NOT IN (SELECT DISTINCT batch_id FROM {feed_table})"


CLIENTS_EMPTY_SQL = _empty("client_feed")
PROJECTS_EMPTY_SQL = _empty("project_feed")
EMPLOYEES_EMPTY_SQL = _empty("employee_feed")
WORK_EMPTY_SQL = _empty("work_feed")

CLIENTS_DUPLICATE_NIP_SQL = """
WITH l AS (SELECT DISTINCT * FROM client_feed),
d AS (SELECT batch_id, nip FROM l WHERE nip IS NOT NULL GROUP BY batch_id, nip HAVING count(*) > 1)
SELECT l.batch_id AS batch_id, l.line_id AS line_id, l.nip AS nip, l.client_name AS client_name
FROM l JOIN d ON l.batch_id = d.batch_id AND l.nip = d.nip
"""

CLIENTS_INVALID_EMAIL_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM client_feed)
SELECT batch_id AS batch_id, line_id AS line_id, client_name AS client_name, email AS email
FROM l WHERE email IS NOT NULL AND NOT {email_sql('email')}
"""

CLIENTS_VAT_OUT_OF_RANGE_SQL = f"""
WITH l AS (SELECT DISTINCT *, {number_sql('vat_rate_percent')} AS vat FROM client_feed)
SELECT batch_id AS batch_id, line_id AS line_id, client_name AS client_name, vat AS vat_rate_percent
FROM l WHERE vat < 0 OR vat > 100
"""

PROJECTS_DUPLICATE_NAME_SQL = """
WITH l AS (SELECT DISTINCT * FROM project_feed)
SELECT batch_id AS batch_id, project_name AS project_name, count(*) AS lines
FROM l WHERE project_name IS NOT NULL GROUP BY batch_id, project_name HAVING count(*) > 1
"""

EMPLOYEES_RAGGED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM employee_feed)
SELECT batch_id AS batch_id, line_id AS line_id, pesel AS pesel, extra_field AS extra_field
FROM l WHERE extra_field IS NOT NULL
"""

EMPLOYEES_DUPLICATE_PESEL_SQL = """
WITH l AS (SELECT DISTINCT * FROM employee_feed)
SELECT batch_id AS batch_id, pesel AS pesel, count(*) AS lines
FROM l WHERE pesel IS NOT NULL GROUP BY batch_id, pesel HAVING count(*) > 1
"""

EMPLOYEES_UNKNOWN_DEPARTMENT_SQL = """
WITH l AS (SELECT DISTINCT * FROM employee_feed)
SELECT batch_id AS batch_id, line_id AS line_id, first_name AS first_name, last_name AS last_name, department AS department
FROM l WHERE department IS NOT NULL AND department NOT IN (SELECT name FROM departments)
"""

WORK_DUPLICATE_DAYS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM work_feed), d AS (SELECT batch_id, pesel, {date_sql('date')} AS dt FROM l)
SELECT batch_id AS batch_id, pesel AS pesel, dt AS date, count(*) AS lines
FROM d WHERE pesel IS NOT NULL AND dt IS NOT NULL GROUP BY batch_id, pesel, dt HAVING count(*) > 1
"""

WORK_EXCESS_HOURS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM work_feed), h AS (SELECT *, {number_sql('hours_worked')} AS hrs FROM l)
SELECT batch_id AS batch_id, line_id AS line_id, pesel AS pesel, hours_worked AS hours_text, hrs AS hours
FROM h WHERE hrs > 24
"""

WORK_FUTURE_DAYS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM work_feed), d AS (SELECT l.*, {date_sql('l.date')} AS dt, b.run_at FROM l JOIN feed_batches b USING (batch_id))
SELECT batch_id AS batch_id, line_id AS line_id, pesel AS pesel, date AS date_text, dt AS date
FROM d WHERE dt > CAST(run_at AS DATE)
"""

WORK_OUTSIDE_PERIOD_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM work_feed), d AS (SELECT l.*, {date_sql('l.date')} AS dt, b.period FROM l JOIN feed_batches b USING (batch_id))
SELECT batch_id AS batch_id, line_id AS line_id, date AS date_text, dt AS date
FROM d WHERE dt IS NOT NULL AND strftime(dt, '%Y%m') <> period
"""

SCREEN_EMAILS_SQL = f"""
SELECT 'client' AS feed, line_id AS line_id, email AS email, {email_sql('email')} AS valid FROM (SELECT DISTINCT * FROM client_feed)
UNION ALL
SELECT 'employee' AS feed, line_id AS line_id, email AS email, {email_sql('email')} AS valid FROM (SELECT DISTINCT * FROM employee_feed)
"""

PARSE_NUMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, line_id AS line_id, '{col}' AS column_name, {col} AS text, "
    f"{number_sql(col)} AS value, ({col} IS NOT NULL AND {number_sql(col)} IS NULL) AS rejected "
    f"FROM (SELECT DISTINCT * FROM {feed}_feed)"
    for feed, col in (("client", "vat_rate_percent"), ("employee", "salary_per_hour"), ("work", "hours_worked"))
)

PARSE_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, line_id AS line_id, '{col}' AS column_name, {col} AS text, "
    f"{date_sql(col)} AS value, ({col} IS NOT NULL AND {date_sql(col)} IS NULL) AS rejected "
    f"FROM (SELECT DISTINCT * FROM {feed}_feed)"
    for feed, col in (("project", "start_date"), ("project", "end_date"), ("employee", "start_date"), ("work", "date"))
)

LANDING_LINE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, batch_id AS batch_id, count(*) AS rows, count(DISTINCT line_id) AS lines, "
    f"count(*) - count(DISTINCT line_id) AS repeated FROM {feed}_feed GROUP BY batch_id"
    for feed in ("client", "project", "employee", "work")
)

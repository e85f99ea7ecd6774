"""Line-level rules, parsers and registry lookups agree with their DuckDB SQL."""

import pytest

from tests.conftest import data_dir
from tests.sql_compare import duckdb_views, spark_rows, sql_rows
from timeledger import jobs
from timeledger.plans import reports_sql as RS
from timeledger.plans import validation_sql as VS

CASES = {
    "clients_empty": (jobs.clients_empty, VS.CLIENTS_EMPTY_SQL),
    "projects_empty": (jobs.projects_empty, VS.PROJECTS_EMPTY_SQL),
    "employees_empty": (jobs.employees_empty, VS.EMPLOYEES_EMPTY_SQL),
    "work_empty": (jobs.work_empty, VS.WORK_EMPTY_SQL),
    "clients_duplicate_nip": (jobs.clients_duplicate_nip, VS.CLIENTS_DUPLICATE_NIP_SQL),
    "clients_invalid_email": (jobs.clients_invalid_email, VS.CLIENTS_INVALID_EMAIL_SQL),
    "clients_vat_out_of_range": (jobs.clients_vat_out_of_range, VS.CLIENTS_VAT_OUT_OF_RANGE_SQL),
    "projects_duplicate_name": (jobs.projects_duplicate_name, VS.PROJECTS_DUPLICATE_NAME_SQL),
    "employees_ragged_lines": (jobs.employees_ragged_lines, VS.EMPLOYEES_RAGGED_LINES_SQL),
    "employees_duplicate_pesel": (jobs.employees_duplicate_pesel, VS.EMPLOYEES_DUPLICATE_PESEL_SQL),
    "employees_unknown_department": (jobs.employees_unknown_department, VS.EMPLOYEES_UNKNOWN_DEPARTMENT_SQL),
    "work_duplicate_days": (jobs.work_duplicate_days, VS.WORK_DUPLICATE_DAYS_SQL),
    "work_excess_hours": (jobs.work_excess_hours, VS.WORK_EXCESS_HOURS_SQL),
    "work_future_days": (jobs.work_future_days, VS.WORK_FUTURE_DAYS_SQL),
    "work_outside_period": (jobs.work_outside_period, VS.WORK_OUTSIDE_PERIOD_SQL),
    "screen_emails": (jobs.screen_emails, VS.SCREEN_EMAILS_SQL),
    "parse_numbers": (jobs.parse_numbers, VS.PARSE_NUMBERS_SQL),
    "parse_dates": (jobs.parse_dates, VS.PARSE_DATES_SQL),
    "landing_line_summary": (jobs.landing_line_summary, VS.LANDING_LINE_SUMMARY_SQL),
    "resolve_report_versions": (jobs.resolve_report_versions, RS.RESOLVE_REPORT_VERSIONS_SQL),
    "seed_departments": (jobs.seed_departments, RS.SEED_DEPARTMENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_sql(spark, folder, name):
    fn, sql = CASES[name]
    df = fn(spark, folder)
    con = duckdb_views(folder)
    assert spark_rows(df) == sql_rows(con, sql, df.columns)

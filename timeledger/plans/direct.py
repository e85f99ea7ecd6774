"""Reports straight from clean feed lines, without the ingest's validation.

For feeds already known to be clean (one batch, no refusals), the typed
tables follow from parsing alone: employees and projects keyed by pesel and
project name, timesheet rows resolved against them by inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.plans.lines import value_col, with_parsed


def typed_tables(employee_lines: DataFrame, project_lines: DataFrame, work_lines: DataFrame) -> dict[str, DataFrame]:
    """employees, projects and month_work from text lines of one clean delivery.

    Each line is delivered once, so its ``line_id`` serves as the record id.
    """
    employees = with_parsed(employee_lines, "employee").select(
        F.col("line_id").alias("id"), "pesel", "first_name", "last_name", "position", "email",
        F.col(value_col("salary_per_hour")).alias("salary_per_hour"),
    )
    projects = with_parsed(project_lines, "project").select(
        F.col("line_id").alias("id"), "project_name", "client_name",
        F.col(value_col("start_date")).alias("start_date"), F.col(value_col("end_date")).alias("end_date"),
    )
    work = with_parsed(work_lines, "work").select(
        "pesel", "project_name", F.col(value_col("date")).alias("date"),
        F.col(value_col("hours_worked")).alias("hours_worked"),
    )
    month_work = (
        work.join(employees.select("pesel", F.col("id").alias("employee_id")), "pesel")
        .join(projects.select("project_name", F.col("id").alias("project_id")), "project_name")
    )
    return {"employees": employees, "projects": projects, "month_work": month_work}

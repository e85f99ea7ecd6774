"""Analytics over the loaded tables: costs, staffing, headcount, acceptance,
ignored changes and constraint checks.

Aggregations are staged so that the widest input (the timesheet) is reduced
to one row per employee and group before it joins the rate table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.plans.reports import net_pay

_MONTH = "yyyyMM"


def _with_month(month_work: DataFrame) -> DataFrame:
    return month_work if "month" in month_work.columns else month_work.withColumn("month", F.date_format("date", _MONTH))


def department_month_cost(month_work: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    per_emp = _with_month(month_work).groupBy("employee_id", "month").agg(F.sum("hours_worked").alias("_h"))
    people = employees.select(F.col("id").alias("employee_id"), "department_id", F.col("salary_per_hour").alias("_rate"))
    names = F.broadcast(departments.groupBy(F.col("id").alias("department_id")).agg(F.min("name").alias("department")))
    return (
        per_emp.join(people, "employee_id").join(names, "department_id")
        .groupBy("department", "month")
        .agg(
            F.sum("_h").cast("double").alias("hours_worked"),
            F.sum(F.col("_h") * F.col("_rate")).cast("double").alias("gross"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )


def employee_month_hours(month_work: DataFrame) -> DataFrame:
    return _with_month(month_work).groupBy("pesel", "month").agg(
        F.sum("hours_worked").cast("decimal(22,4)").alias("hours_worked"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("project_name").alias("projects"),
    )


def project_cost_to_date(month_work: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    per_emp = month_work.groupBy("project_id", "employee_id").agg(
        F.sum("hours_worked").alias("_h"), F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    rates = employees.select(F.col("id").alias("employee_id"), F.col("salary_per_hour").alias("_rate"))
    per_project = (
        per_emp.join(rates, "employee_id")
        .groupBy("project_id")
        .agg(
            F.sum("_h").alias("_hours"), F.sum(F.col("_h") * F.col("_rate")).alias("_gross"),
            F.count("*").alias("employees"), F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
        )
    )
    names = projects.select(F.col("id").alias("project_id"), "project_name", "client_name")
    return per_project.join(names, "project_id").select(
        "project_name", "client_name", F.col("_hours").cast("double").alias("hours_worked"),
        F.col("_gross").cast("double").alias("gross"),
        net_pay(F.col("_gross")).cast("double").alias("net"),
        F.col("employees").cast("long").alias("employees"), "first_date", "last_date",
    )


def project_staffing(month_work: DataFrame) -> DataFrame:
    per_person = _with_month(month_work).groupBy("project_name", "month", "pesel").agg(F.count("*").alias("_n"))
    return per_person.groupBy("project_name", "month").agg(
        F.count("*").alias("employees"), F.sum("_n").cast("long").alias("rows")
    )


def approx_project_staffing(month_work: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct employees per project and month by HyperLogLog++ (relative SD ``rsd``)."""
    return _with_month(month_work).groupBy("project_name", "month").agg(
        F.approx_count_distinct("pesel", rsd).cast("long").alias("approx_employees")
    )


def approx_daily_hours_quantiles(month_work: DataFrame) -> DataFrame:
    """Median and 90th percentile of hours per timesheet row, per project.

    Hours repeat a lot, so rows are first counted per project and hours. The counts give
    the exact ranks, for which a sketch would have to take in every row.
    """
    counts = month_work.groupBy("project_name", "hours_worked").agg(F.count("*").alias("_rows"), F.count("hours_worked").alias("_known"))
    project = Window.partitionBy("project_name")
    ranked = counts.select("*", F.sum("_known").over(project.orderBy("hours_worked")).alias("_rank"), F.sum("_known").over(project).alias("_of"))

    def at(percent: int) -> Column:
        return F.min(F.when(F.col("_rank") * 100 >= F.col("_of") * percent, F.col("hours_worked"))).cast("double")

    return ranked.groupBy("project_name").agg(F.sum("_rows").alias("rows"), at(50).alias("p50"), at(90).alias("p90"))


def headcount_by_department(employees: DataFrame, departments: DataFrame, periods: DataFrame) -> DataFrame:
    """Employees hired on or before each period's last day, per department.

    Hires are counted per department and month (a small table), then each
    period sums the months up to it from a per-department sorted array.
    """
    hires = (
        employees.groupBy("department_id", F.date_format("employment_date", _MONTH).alias("_m"))
        .agg(F.count("*").alias("_n"))
        .groupBy("department_id")
        .agg(F.collect_list(F.struct("_m", "_n")).alias("_hires"))
    )
    all_periods = periods.select(F.array_sort(F.collect_set("report_month"))).scalar()
    grid = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"), F.explode(all_periods).alias("period"))
    counted = F.aggregate(
        F.filter(F.coalesce(F.col("_hires"), F.array()), lambda h: h["_m"] <= F.col("period")),
        F.lit(0).cast("long"), lambda acc, h: acc + h["_n"],
    )
    return grid.join(hires, "department_id", "left").select("period", "department", counted.alias("headcount"))


def period_acceptance(manifest_order: DataFrame, status: DataFrame) -> DataFrame:
    """Per period: batches sent, refused feeds, and the first batch loaded in full."""
    per_batch = status.groupBy("batch_id").agg(
        F.sum(F.when(F.col("outcome") == "refused", 1).otherwise(0)).alias("_refused"),
        F.sum(F.when(F.col("outcome") == "loaded", 1).otherwise(0)).alias("_loaded"),
    )
    b = manifest_order.join(per_batch, "batch_id", "left")
    full = F.when(F.col("_loaded") == 4, F.struct("run_at", "batch_id"))
    return b.groupBy(F.col("period")).agg(
        F.count("*").alias("attempts"),
        F.coalesce(F.sum("_refused"), F.lit(0)).cast("long").alias("refusals"),
        F.min(full)["batch_id"].alias("accepted_batch_id"),
    )


def refusals_by_rule(manifest_order: DataFrame, status: DataFrame) -> DataFrame:
    """Per feed and rule: files refused, offenders in them, first and last refused batch."""
    refused = status.filter(F.col("outcome") == "refused").join(
        F.broadcast(manifest_order.select("batch_id", "run_at")), "batch_id"
    )
    return refused.groupBy("feed", "rule").agg(
        F.count("*").alias("files"),
        F.sum("offenders").cast("long").alias("offenders"),
        F.min(F.struct("run_at", "batch_id"))["batch_id"].alias("first_batch_id"),
        F.max(F.struct("run_at", "batch_id"))["batch_id"].alias("last_batch_id"),
    )


def ignored_attribute_changes(accepted_lines: dict[str, DataFrame], clients: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Attributes that later loaded files changed for an already loaded key.

    Lines are those of loaded client and employee files; a line counts when its
    key was first loaded by an earlier batch. Numbers and dates compare parsed,
    text exactly.
    """
    c_lines = accepted_lines["client"]
    c_state = clients.select(
        "nip", "client_name", F.col("first_seq").alias("_fseq"),
        *[F.col(c).alias(f"_old_{c}") for c in ("street", "address", "city", "postal_code", "vat_rate_percent", "phone", "email")],
    )
    c_cmp = [
        ("street", "street"), ("address", "address"), ("city", "city"), ("postal_code", "postal_code"),
        ("vat_rate_percent", "vat_rate_percent_value"), ("phone", "phone"), ("email", "email"),
    ]
    clients_part = _changes(
        "client", c_lines.join(c_state, ["nip", "client_name"]), c_cmp,
        F.concat_ws(" ", F.col("nip"), F.col("client_name")),
    )
    depts = F.broadcast(departments.groupBy(F.col("id").alias("_did")).agg(F.min("name").alias("_old_department")))
    e_state = employees.select(
        "pesel", "first_name", "last_name", F.col("first_seq").alias("_fseq"), F.col("department_id").alias("_did"),
        *[F.col(c).alias(f"_old_{c}") for c in ("email", "phone_number", "position", "salary_per_hour")],
        F.col("employment_date").alias("_old_start_date"),
    ).join(depts, "_did", "left")
    e_cmp = [
        ("email", "email"), ("phone_number", "phone_number"), ("department", "department"),
        ("position", "position"), ("salary_per_hour", "salary_per_hour_value"), ("start_date", "start_date_value"),
    ]
    employees_part = _changes(
        "employee", accepted_lines["employee"].join(e_state, ["pesel", "first_name", "last_name"]), e_cmp,
        F.concat_ws(" ", F.col("pesel"), F.col("first_name"), F.col("last_name")),
    )
    return clients_part.unionByName(employees_part)


def _changes(feed: str, joined: DataFrame, compare: list[tuple[str, str]], key_text) -> DataFrame:
    """``compare`` pairs a line column with the value compared to ``_old_<column>``.

    The raw text of the column is what ``latest_value`` reports. Lines are grouped
    as they are; only each key's result is split into a row per column.
    """
    later = joined.filter(F.col("seq") >= F.col("_fseq"))

    def first_change(column: str, new: str) -> Column:
        differs = (F.col("seq") > F.col("_fseq")) & ~F.col(new).eqNullSafe(F.col(f"_old_{column}"))
        return F.min(F.when(differs, F.struct("seq", "batch_id"))).alias(f"_first_{column}")

    texts = F.struct(*[column for column, _ in compare])
    per_key = later.groupBy(key_text.alias("key_text")).agg(*[first_change(*pair) for pair in compare], F.max_by(texts, "seq").alias("_latest"))
    items = F.array(*[
        F.struct(
            F.lit(column).alias("column_name"), F.col(f"_first_{column}.batch_id").alias("first_batch_id"),
            F.col(f"_latest.{column}").alias("latest_value"),
        )
        for column, _ in compare
    ])
    changed = F.filter(items, lambda item: item["first_batch_id"].isNotNull())
    return per_key.select(F.lit(feed).alias("feed"), "key_text", F.inline(changed))


def refusal_alerts(error_log: DataFrame, error_details: DataFrame) -> DataFrame:
    """One alert per refused file: its rule, offender count and smallest detail."""
    first = error_details.groupBy("log_id").agg(F.min("detail").alias("sample"))
    return error_log.join(first, error_log["id"] == first["log_id"], "left").select(
        "batch_id", "feed", "rule", "offenders", "logged_at", "sample"
    )


def project_month_partials(month_work: DataFrame) -> DataFrame:
    """Hours and rows per loading batch, project and month."""
    return month_work.groupBy("batch_id", "project_name", F.date_format("date", "yyyyMM").alias("month")).agg(
        F.sum("hours_worked").cast("decimal(22,4)").alias("hours_worked"), F.count("*").alias("rows")
    )

"""Monthly reports: active projects, payroll, XML report, invoices and the
report-version registry.

Every report is written for many months at once: a month is a column, not a
loop. Timesheet rows are summed per project and employee before they meet the
rate table (the rate is fixed per employee, so ``sum(h) * rate`` equals
``sum(h * rate)`` exactly), which shrinks the join input to one row per
project, employee and month. Money stays exact ``decimal`` until it is
rendered; payroll columns that a consumer reads as numbers are cast to double
only at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeledger.functions.dates import parse_report_month
from timeledger.functions.text import money, plain_decimal, xml_escape_attr, xml_escape_text

NET_FACTOR = "0.77"  # net pay is 77% of gross pay
PAYROLL_FIELDS = ("first_name", "last_name", "position", "email")

#: Makes ``report_month`` and ``document`` from (month_work, employees, projects, periods).
Routine = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]


def _month_start(period: Column) -> Column:
    return F.to_date(F.concat(period, F.lit("01")), "yyyyMMdd")


def net_pay(gross: Column) -> Column:
    """Exact net pay: hours times rate has eight places, and the factor adds two."""
    return gross.cast("decimal(35,8)") * F.lit(NET_FACTOR).cast("decimal(2,2)")


def report_periods(manifest: DataFrame) -> DataFrame:
    """Distinct reporting periods (``yyyyMM``) of the delivery manifest."""
    return manifest.select(F.col("period").alias("report_month")).filter(F.col("report_month").isNotNull()).distinct()


def work_in_month(month_work: DataFrame, month: str) -> DataFrame:
    """Timesheet rows dated in ``[first day of month, first day of next month)``."""
    lo, hi = parse_report_month(month)
    rows = month_work
    if "month" in month_work.columns:
        rows = rows.filter(F.col("month") == F.lit(month))  # partition pruning
    return rows.filter((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))


def active_projects(projects: DataFrame, month: str) -> DataFrame:
    """Distinct names of projects not ended before ``month`` starts (start is not tested)."""
    lo, _ = parse_report_month(month)
    return projects.filter(F.col("end_date") >= F.lit(lo)).select("project_name").distinct()


def active_projects_by_month(projects: DataFrame, periods: DataFrame) -> DataFrame:
    """(report_month, project_name) for every period and project active in it.

    Each project expands to the months from the first period up to its end
    month or the last period, whichever comes first (an equi-join on the month,
    never a product of the two tables).
    """
    first = periods.agg(F.min(_month_start(F.col("report_month")))).scalar()
    last = F.least(F.trunc("end_date", "month"), periods.agg(F.max(_month_start(F.col("report_month")))).scalar())
    spans = (
        projects.filter(F.col("end_date").isNotNull() & (last >= first))
        .select("project_name", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_m"))
        .select("project_name", F.date_format("_m", "yyyyMM").alias("report_month"))
        .distinct()
    )
    return spans.join(F.broadcast(periods), "report_month")


def _employee_totals(work: DataFrame, employees: DataFrame, group: list[str]) -> DataFrame:
    """Hours and exact gross per ``group`` + pesel, summed before the rate join.

    Names come from the first loaded record of each pesel, looked up after the
    numeric aggregation so the wide aggregation keeps fixed-width buffers.
    """
    per_emp = work.groupBy(*group, "employee_id").agg(F.sum("hours_worked").alias("_h"))
    rates = employees.select(F.col("id").alias("employee_id"), "pesel", F.col("salary_per_hour").alias("_rate"))
    totals = per_emp.join(rates, "employee_id").groupBy(*group, "pesel").agg(
        F.sum("_h").alias("hours"), F.sum(F.col("_h") * F.col("_rate")).alias("gross")
    )
    who = employees.groupBy("pesel").agg(F.min_by(F.struct(*[F.col(c) for c in PAYROLL_FIELDS]), F.col("id")).alias("_who"))
    return totals.join(who, "pesel")


def _payroll_columns(df: DataFrame, lead: list[str]) -> DataFrame:
    return df.select(
        *lead, "pesel", *[F.col(f"_who.{c}").alias(c) for c in PAYROLL_FIELDS],
        F.col("hours").cast("double").alias("hours_worked_in_month"),
        F.col("gross").cast("double").alias("salary_in_month_brutto"),
        net_pay(F.col("gross")).cast("double").alias("salary_in_month_netto"),
    )


def monthly_payroll_exact(month_work: DataFrame, employees: DataFrame, projects: DataFrame, month: str) -> DataFrame:
    """Payroll rows with exact decimals: project_name, pesel, _who, hours, gross."""
    totals = _employee_totals(work_in_month(month_work, month), employees, ["project_name"])
    return active_projects(projects, month).join(totals, "project_name", "left")


def monthly_payroll(month_work: DataFrame, employees: DataFrame, projects: DataFrame, month: str) -> DataFrame:
    """Per active project and employee: hours, gross and net pay for ``month``.

    An active project without work in the month gives one row of NULLs.
    """
    return _payroll_columns(monthly_payroll_exact(month_work, employees, projects, month), ["project_name"])


def payroll_exact_all_months(month_work: DataFrame, employees: DataFrame, projects: DataFrame, periods: DataFrame) -> DataFrame:
    work = month_work.withColumn("report_month", F.date_format("date", "yyyyMM")).join(F.broadcast(periods), "report_month", "left_semi")
    totals = _employee_totals(work, employees, ["report_month", "project_name"])
    return active_projects_by_month(projects, periods).join(totals, ["report_month", "project_name"], "left")


def payroll_all_months(month_work: DataFrame, employees: DataFrame, projects: DataFrame, periods: DataFrame) -> DataFrame:
    """``monthly_payroll`` for every reporting period, in one job."""
    return _payroll_columns(payroll_exact_all_months(month_work, employees, projects, periods), ["report_month", "project_name"])


# ---------------------------------------------------------------------- XML

def _element(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"<{name}>"), value, F.lit(f"</{name}>"))


def work_entry_xml() -> Column:
    """One ``work_entry`` element from exact payroll columns."""
    parts = [_element(c, xml_escape_text(F.coalesce(F.col(f"_who.{c}"), F.lit("")))) for c in PAYROLL_FIELDS]
    parts += [
        _element("hours_worked_in_month", plain_decimal(F.col("hours"))),
        _element("salary_in_month_brutto", money(F.col("gross"))),
        _element("salary_in_month_netto", money(net_pay(F.col("gross")))),
    ]
    return F.concat(F.lit("<work_entry>"), *parts, F.lit("</work_entry>"))


def project_elements(payroll_exact: DataFrame, group: list[str]) -> DataFrame:
    """One ``project`` element per ``group`` + project_name, entries ascending by pesel."""
    entries = payroll_exact.select(
        *group, "project_name",
        F.when(F.col("pesel").isNotNull(), F.struct(F.col("pesel"), work_entry_xml().alias("xml"))).alias("_e"),
    )
    grouped = entries.groupBy(*group, "project_name").agg(
        F.array_sort(F.collect_list("_e")).alias("_es"), F.count("_e").alias("entries")
    )
    body = F.array_join(F.transform(F.col("_es"), lambda e: e["xml"]), "")
    xml = F.concat(F.lit('<project name="'), xml_escape_attr(F.col("project_name")), F.lit('">'), body, F.lit("</project>"))
    return grouped.select(*group, "project_name", xml.alias("xml"), "entries")


def monthly_report_xml(month_work: DataFrame, employees: DataFrame, projects: DataFrame, month: str) -> DataFrame:
    return project_elements(monthly_payroll_exact(month_work, employees, projects, month), []).select("project_name", "xml")


def month_documents(month_work: DataFrame, employees: DataFrame, projects: DataFrame, periods: DataFrame) -> DataFrame:
    """One XML monthly work report per period, projects in code-point order of name."""
    return payroll_documents(payroll_exact_all_months(month_work, employees, projects, periods), periods)


def payroll_documents(payroll_exact: DataFrame, periods: DataFrame) -> DataFrame:
    """The documents of ``periods`` from the payroll of all months."""
    elems = project_elements(payroll_exact.join(F.broadcast(periods), "report_month", "left_semi"), ["report_month"])
    docs = elems.groupBy("report_month").agg(
        F.array_sort(F.collect_list(F.struct("project_name", "xml"))).alias("_ps"),
        F.count("*").alias("projects"),
        F.sum("entries").alias("entries"),
    )
    body = F.array_join(F.transform(F.col("_ps"), lambda p: p["xml"]), "")
    doc = F.concat(
        F.lit('<monthly_work_report month="month_report_for_'), xml_escape_attr(F.col("report_month")), F.lit('">'),
        body, F.lit("</monthly_work_report>"),
    )
    with_docs = periods.join(docs, "report_month", "left")
    empty = F.concat(F.lit('<monthly_work_report month="month_report_for_'), F.col("report_month"), F.lit('"></monthly_work_report>'))
    return with_docs.select(
        "report_month",
        F.when(F.col("_ps").isNull(), empty).otherwise(doc).alias("document"),
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
    )


def month_report_sizes(month_work: DataFrame, employees: DataFrame, projects: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period: project and work_entry elements its month document holds."""
    return payroll_sizes(payroll_exact_all_months(month_work, employees, projects, periods), periods)


def payroll_sizes(payroll_exact: DataFrame, periods: DataFrame) -> DataFrame:
    """The same from the payroll of all months."""
    counted = payroll_exact.groupBy("report_month").agg(
        F.count_distinct("project_name").alias("projects"), F.count("pesel").alias("entries")
    )
    return periods.join(counted, "report_month", "left").select(
        "report_month",
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
    )


def write_month_documents(documents: DataFrame, folder: str, by: Sequence[str] = ("report_month",)) -> None:
    """Write one XML file per report month under ``folder/report_month=<yyyyMM>/``.

    Each file holds the document followed by one line break. ``folder`` must be new:
    earlier reports are never replaced.
    """
    documents.select(*by, F.col("document").alias("value")).repartition(*by).write.partitionBy(*by).text(folder)


# ------------------------------------------------------------------ invoices

def _invoice_lines(work: DataFrame, employees: DataFrame, projects: DataFrame, clients: DataFrame, group: list[str]) -> DataFrame:
    per_emp = work.groupBy(*group, "project_id", "employee_id").agg(F.sum("hours_worked").alias("_h"))
    rates = employees.select(F.col("id").alias("employee_id"), F.col("salary_per_hour").alias("_rate"))
    per_project = (
        per_emp.join(rates, "employee_id")
        .groupBy(*group, "project_id")
        .agg(F.sum("_h").alias("_hours"), F.sum(F.col("_h") * F.col("_rate")).alias("_gross"))
    )
    owners = projects.select(F.col("id").alias("project_id"), "project_name", "client_id")
    payers = clients.select(F.col("id").alias("client_id"), "client_name", "nip", "vat_rate_percent")
    amount = F.round(F.col("_gross"), 2).cast("decimal(20,2)")
    vat = F.round(F.col("amount") * F.col("vat_rate_percent") / F.lit(100), 2).cast("decimal(20,2)")
    return (
        per_project.join(owners, "project_id").join(payers, "client_id")
        .select(*group, "client_name", "nip", "project_name", F.col("_hours").cast("double").alias("hours_worked"),
                amount.alias("amount"), "vat_rate_percent")
        .withColumn("vat", vat)
        .withColumn("total", (F.col("amount") + F.col("vat")).cast("decimal(20,2)"))
    )


def monthly_invoice(month_work, employees, projects, clients, month: str) -> DataFrame:
    """Per client and project with work in ``month``: hours, amount, VAT and total.

    amount is the exact gross rounded half up to 2 places; VAT is amount times
    the client's rate over 100, rounded the same way; total is their sum.
    """
    return _invoice_lines(work_in_month(month_work, month), employees, projects, clients, [])


def invoices_all_months(month_work, employees, projects, clients, periods: DataFrame) -> DataFrame:
    work = month_work.withColumn("report_month", F.date_format("date", "yyyyMM")).join(F.broadcast(periods), "report_month", "left_semi")
    return _invoice_lines(work, employees, projects, clients, ["report_month"])


# ------------------------------------------------------ report version registry

def resolve_versions(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """For each request, the registry row of its type with the latest ``from_date``
    not after ``wanted_date`` (an as-of lookup).

    The registry is a small lookup (a handful of versions per type), so it is
    folded into one sorted array per type and broadcast; requests never shuffle.
    """
    versions = (
        registry.dropDuplicates(["type", "from_date"])
        .groupBy("type")
        .agg(F.array_sort(F.collect_list(F.struct("from_date", "sql_procedure_name"))).alias("_vs"))
    )
    joined = requests.join(F.broadcast(versions), requests["report_type"] == versions["type"], "left")
    eligible = F.filter(F.col("_vs"), lambda v: v["from_date"] <= F.col("wanted_date"))
    pick = F.when(F.size(eligible) > 0, F.element_at(eligible, -1))
    return joined.select(
        "request_id", "report_type", "wanted_date",
        pick["from_date"].alias("from_date"), pick["sql_procedure_name"].alias("version"),
    )


def requested_documents(
    answers: DataFrame, payroll_exact: DataFrame, month_work: DataFrame, employees: DataFrame, projects: DataFrame, periods: DataFrame, routines: Mapping[str, Routine]
) -> DataFrame:
    """The document of every answered ``version`` and ``report_month`` within ``periods``.

    A version named in ``routines`` is made by that function, any other one is the
    month report, which follows from the payroll of all months.
    """
    asked = answers.filter(F.col("status") == "ok").select("version", "report_month").distinct()

    def made_by(routine: Routine, chosen: DataFrame) -> DataFrame:
        months = periods.join(F.broadcast(chosen), "report_month", "left_semi")  # at most versions times months
        return chosen.join(routine(month_work, employees, projects, months), "report_month").select("version", "report_month", "document")

    month_report = lambda _work, _employees, _projects, months: payroll_documents(payroll_exact, months)
    documents = made_by(month_report, asked.filter(~F.col("version").isin(*routines)) if routines else asked)
    for name, routine in routines.items():
        documents = documents.union(made_by(routine, asked.filter(F.col("version") == name)))
    return documents


def answer_requests(resolved: DataFrame, documents: DataFrame) -> DataFrame:
    """Status of each request and the size of the month document it gets.

    ``documents`` needs ``report_month``, ``projects`` and ``entries`` per period.
    """
    status = (
        F.when(F.col("from_date").isNull(), F.lit("no_version"))
        .when(F.col("version").isNull(), F.lit("no_routine"))
        .otherwise(F.lit("ok"))
    )
    sizes = documents.select("report_month", F.col("projects").alias("_p"), F.col("entries").alias("_e"))
    df = resolved.withColumn("report_month", F.date_format("wanted_date", "yyyyMM")).withColumn("status", status)
    ok = F.col("status") == "ok"
    return df.join(F.broadcast(sizes), "report_month", "left").select(
        "request_id", "version", "report_month", "status",
        F.when(ok, F.coalesce(F.col("_p"), F.lit(0))).cast("long").alias("projects"),
        F.when(ok, F.coalesce(F.col("_e"), F.lit(0))).cast("long").alias("entries"),
    )

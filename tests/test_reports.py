"""Report rules on small hand-built tables (names and numbers are made up)."""

import datetime as dt
from decimal import Decimal


from timeledger.plans import reports as R

D = dt.date


def _tables(spark):
    employees = spark.createDataFrame(
        [(1, "00000000001", "Ann", "Lee & Co", "Dev <lead>", "ann@example.org", Decimal("50.0000")),
         (2, "00000000002", "Bob", "Ray", "QA", "bob@example.org", Decimal("33.3333"))],
        "id long, pesel string, first_name string, last_name string, position string, email string, salary_per_hour decimal(12,4)",
    )
    projects = spark.createDataFrame(
        [(10, 'Alpha "A"', D(2024, 6, 1), 100), (11, "Beta", D(2024, 5, 31), 100),
         (12, "Gamma", D(2030, 1, 1), 101), (13, "Idle", D(2025, 1, 1), 100)],
        "id long, project_name string, end_date date, client_id long",
    )
    work = spark.createDataFrame(
        [(1, 10, 'Alpha "A"', D(2024, 6, 3), Decimal("120.0000")),
         (2, 10, 'Alpha "A"', D(2024, 6, 4), Decimal("7.5000")),
         (1, 12, "Gamma", D(2024, 6, 30), Decimal("8.0000")),
         (1, 12, "Gamma", D(2024, 7, 1), Decimal("8.0000")),
         (2, 11, "Beta", D(2024, 6, 5), Decimal("4.0000"))],
        "employee_id long, project_id long, project_name string, date date, hours_worked decimal(12,4)",
    )
    clients = spark.createDataFrame(
        [(100, "Acme", "111", Decimal("23.0000")), (101, "Zeta", "222", Decimal("8.0000"))],
        "id long, client_name string, nip string, vat_rate_percent decimal(12,4)",
    )
    return work, employees, projects, clients


def test_active_projects_use_end_date_only(spark):
    _, _, projects, _ = _tables(spark)
    got = {r.project_name for r in R.active_projects(projects, "202406").collect()}
    assert got == {'Alpha "A"', "Gamma", "Idle"}


def test_monthly_payroll(spark):
    work, employees, projects, _ = _tables(spark)
    rows = {(r.project_name, r.pesel): r for r in R.monthly_payroll(work, employees, projects, "202406").collect()}
    ann = rows[('Alpha "A"', "00000000001")]
    assert (ann.hours_worked_in_month, ann.salary_in_month_brutto, ann.salary_in_month_netto) == (120.0, 6000.0, 4620.0)
    assert rows[("Gamma", "00000000001")].hours_worked_in_month == 8.0  # July 1st is left out
    idle = rows[("Idle", None)]
    assert idle.first_name is None and idle.hours_worked_in_month is None
    assert ("Beta", "00000000002") not in rows  # ended before the month
    assert len(rows) == 4


def test_monthly_report_xml(spark):
    work, employees, projects, _ = _tables(spark)
    xml = {r.project_name: r.xml for r in R.monthly_report_xml(work, employees, projects, "202406").collect()}
    assert xml["Idle"] == '<project name="Idle"></project>'
    assert xml['Alpha "A"'] == (
        '<project name="Alpha &quot;A&quot;">'
        "<work_entry><first_name>Ann</first_name><last_name>Lee &amp; Co</last_name><position>Dev &lt;lead&gt;</position>"
        "<email>ann@example.org</email><hours_worked_in_month>120</hours_worked_in_month>"
        "<salary_in_month_brutto>6000.00</salary_in_month_brutto><salary_in_month_netto>4620.00</salary_in_month_netto></work_entry>"
        "<work_entry><first_name>Bob</first_name><last_name>Ray</last_name><position>QA</position>"
        "<email>bob@example.org</email><hours_worked_in_month>7.5</hours_worked_in_month>"
        "<salary_in_month_brutto>250.00</salary_in_month_brutto><salary_in_month_netto>192.50</salary_in_month_netto></work_entry>"
        "</project>"
    )


def test_month_documents_sorted_by_project(spark):
    work, employees, projects, _ = _tables(spark)
    periods = spark.createDataFrame([("202406",), ("209912",)], "report_month string")
    docs = {r.report_month: r for r in R.month_documents(work, employees, projects, periods).collect()}
    june = docs["202406"].document
    assert june.startswith('<monthly_work_report month="month_report_for_202406"><project name="Alpha &quot;A&quot;">')
    assert june.index('name="Gamma"') < june.index('name="Idle"') and june.endswith("</project></monthly_work_report>")
    assert docs["202406"].projects == 3 and docs["202406"].entries == 3
    assert docs["209912"].projects == 0


def test_invoice_rounding(spark):
    work, employees, projects, clients = _tables(spark)
    lines = {r.project_name: r for r in R.monthly_invoice(work, employees, projects, clients, "202406").collect()}
    alpha = lines['Alpha "A"']
    # 120 h * 50 + 7.5 h * 33.3333 = 6249.99975 -> 6250.00; VAT 23 % = 1437.50
    assert (alpha.amount, alpha.vat, alpha.total) == (Decimal("6250.00"), Decimal("1437.50"), Decimal("7687.50"))
    assert alpha.hours_worked == 127.5 and alpha.client_name == "Acme"
    assert set(lines) == {'Alpha "A"', "Gamma", "Beta"}


def test_resolve_versions(spark):
    registry = spark.createDataFrame(
        [("standard", D(2022, 4, 1), "v0"), ("standard", D(2023, 4, 1), "v1"), ("standard", D(2024, 4, 1), "v2"),
         ("standard", D(2024, 4, 1), "v2"), ("invoice", D(2025, 1, 1), None)],
        "type string, from_date date, sql_procedure_name string",
    )
    requests = spark.createDataFrame(
        [(1, "standard", D(2024, 4, 1)), (2, "standard", D(2024, 3, 31)), (3, "standard", D(2022, 3, 31)),
         (4, "Standard ", D(2024, 5, 1)), (5, "invoice", D(2025, 2, 1)), (6, None, D(2024, 5, 1)), (7, "standard", None)],
        "request_id long, report_type string, wanted_date date",
    )
    got = {r.request_id: (r.from_date, r.version) for r in R.resolve_versions(requests, registry).collect()}
    assert got == {1: (D(2024, 4, 1), "v2"), 2: (D(2023, 4, 1), "v1"), 3: (None, None), 4: (None, None),
                   5: (D(2025, 1, 1), None), 6: (None, None), 7: (None, None)}
    answers = R.answer_requests(R.resolve_versions(requests, registry),
                                spark.createDataFrame([("202404", "<x/>", 2, 5)], "report_month string, document string, projects long, entries long"))
    status = {r.request_id: (r.status, r.projects, r.entries) for r in answers.collect()}
    assert status[1] == ("ok", 2, 5) and status[3] == ("no_version", None, None) and status[5] == ("no_routine", None, None)
    assert status[2] == ("ok", 0, 0)


def test_report_sizes_match_documents(spark):
    work, employees, projects, _ = _tables(spark)
    periods = spark.createDataFrame([("202406",), ("209912",)], "report_month string")
    sizes = {r.report_month: (r.projects, r.entries) for r in R.month_report_sizes(work, employees, projects, periods).collect()}
    docs = {r.report_month: (r.projects, r.entries) for r in R.month_documents(work, employees, projects, periods).collect()}
    assert sizes == docs == {"202406": (3, 3), "209912": (0, 0)}

"""Documents read back, and requests answered by their registered routine."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from timeledger import jobs
from timeledger.plans import reports as R
from timeledger.plans.routines import INVOICE_ROUTINE, Routine, run_requests, with_routine
from timeledger.sources.landing import read_lookup


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_published_documents_equal_the_payroll(spark, folder):
    found = jobs.monthly_report_xml_validity(spark, folder).collect()
    payroll = jobs.payroll_all_months(spark, folder).toPandas()
    assert {r.report_month for r in found} == {r.report_month for r in jobs._periods(spark, folder).collect()}
    for r in found:
        rows = payroll[payroll.report_month == r.report_month]
        assert (r.well_formed, r.missing, r.unexpected) == (True, 0, 0)
        assert (r.projects, r.entries) == (rows.project_name.nunique(), rows.pesel.notna().sum())
        assert float(r.hours_worked) == pytest.approx(rows.hours_worked_in_month.sum())


def test_requests_run_their_routine(spark, folder, tmp_path):
    out = str(tmp_path / "reports")
    found = {r.request_id: r for r in jobs.run_registered_reports(spark, folder, out).collect()}
    requests = read_lookup(spark, folder, "report_requests").collect()
    assert set(found) == {r.request_id for r in requests}
    periods = {r.report_month for r in jobs._periods(spark, folder).collect()}
    payroll, invoices = jobs.payroll_all_months(spark, folder).toPandas(), jobs.invoices_all_months(spark, folder).toPandas()
    seen = set()
    for q in requests:
        r = found[q.request_id]
        seen.add(r.routine)
        if r.status != "ok":
            assert (r.status, r.result_rows, r.amount) == ("no_version", None, None)
            continue
        rows = (invoices if q.report_type == "invoice" else payroll).query("report_month == @r.report_month")
        total = rows["total" if q.report_type == "invoice" else "salary_in_month_brutto"].sum()
        assert (r.result_rows, r.amount) == (len(rows), pytest.approx(float(total))), r
        assert (r.report_month in periods) or r.result_rows == 0
    assert {"std_month_v1", "std_month_v2", None} <= seen
    assert spark.read.parquet(f"{out}/std_month_v2").count() > 0


def test_the_invoice_is_a_report_type(spark, folder, tmp_path):
    registry = with_routine(read_lookup(spark, folder, "report_schemas"), "invoice", INVOICE_ROUTINE)
    requests = spark.createDataFrame([(1, "invoice", dt.date(2025, 3, 1)), (2, "invoice", dt.date(2024, 3, 1))], "request_id long, report_type string, wanted_date date")
    found = run_requests(R.resolve_versions(requests, registry), jobs._tables(spark, folder), jobs._periods(spark, folder), str(tmp_path / "out")).orderBy("request_id").collect()
    invoice = jobs.monthly_invoice(spark, folder, "202503").toPandas()
    assert (found[0].status, found[0].result_rows, found[0].amount) == ("ok", len(invoice), pytest.approx(float(invoice.total.sum())))
    assert found[0].result_rows > 0 and found[1].status == "no_version"


def test_unknown_routines_and_repeated_requests(spark, tmp_path):
    calls = []

    def rows(tables, months):
        calls.append(sorted(r.report_month for r in months.collect()))
        return months.selectExpr("report_month", "explode(array(1.5, null, 2)) AS fee")

    registry = spark.createDataFrame([("fees", dt.date(2024, 1, 1), None), ("odd", dt.date(2024, 1, 1), "Fees "), ("none", dt.date(2024, 1, 1), None)], "type string, from_date date, sql_procedure_name string")
    asked = [(1, "fees", 3), (2, "fees", 3), (3, "odd", 3), (4, "none", 3), (5, "what", 3), (6, "fees", 9), (7, None, 3)]
    requests = spark.createDataFrame([(i, t, dt.date(2024, m, 9)) for i, t, m in asked], "request_id long, report_type string, wanted_date date")
    periods = spark.createDataFrame([("202403",), ("202404",)], "report_month string")
    resolved = R.resolve_versions(requests, with_routine(registry, "fees", "fees"))
    found = run_requests(resolved, {}, periods, str(tmp_path / "out"), {"fees": Routine(rows, "fee")})
    assert {r.request_id: (r.status, r.result_rows, r.amount) for r in found.collect()} == {
        1: ("ok", 3, 3.5), 2: ("ok", 3, 3.5), 3: ("unknown_routine", None, None), 4: ("unknown_routine", None, None),
        5: ("no_version", None, None), 6: ("ok", 0, 0.0), 7: ("no_version", None, None),
    }
    assert calls == [["202403"]]

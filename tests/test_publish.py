"""Published month documents parse back to the payroll rows they were made from."""

import xml.etree.ElementTree as ET
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import data_dir
from timeledger import jobs


def test_documents_round_trip_to_payroll(spark):
    folder = data_dir("sf0.001")
    docs = {r.report_month: r for r in jobs.publish_month_reports(spark, folder).collect()}
    payroll = jobs.payroll_all_months(spark, folder).collect()
    want = Counter()
    projects = {}
    for r in payroll:
        projects.setdefault(r.report_month, set()).add(r.project_name)
        if r.pesel is not None:
            gross = Decimal(repr(r.salary_in_month_brutto)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            want[(r.report_month, r.project_name, r.first_name, r.last_name, f"{gross}")] += 1
    got = Counter()
    for month, row in docs.items():
        root = ET.fromstring(row.document)
        assert root.tag == "monthly_work_report" and root.get("month") == f"month_report_for_{month}"
        names = [p.get("name") for p in root.findall("project")]
        assert names == sorted(names)  # code-point order
        assert len(names) == row.projects == len(projects.get(month, ()))
        for p in root.findall("project"):
            for e in p.findall("work_entry"):
                got[(month, p.get("name"), e.findtext("first_name"), e.findtext("last_name"), e.findtext("salary_in_month_brutto"))] += 1
    assert got == want


def test_requested_reports_are_made_by_their_routine(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "reports")

    def headcount(month_work, employees, projects, periods):
        return periods.withColumn("document", F.lit("<headcount/>"))

    answers = jobs.generate_requested_reports(spark, folder, out, {"std_month_v1": headcount}).collect()
    periods = {r.report_month for r in jobs.publish_month_reports(spark, folder).collect()}
    written = {(r.version, str(r.report_month)): r.value for r in spark.read.text(out, wholetext=True).collect()}
    assert set(written) == {(a.version, a.report_month) for a in answers if a.status == "ok" and a.report_month in periods}
    assert {v for v, _ in written} >= {"std_month_v1", "std_month_v2"}
    for (version, month), document in written.items():
        assert document.startswith("<headcount/>") == (version == "std_month_v1") != (f"month_report_for_{month}" in document)
    with pytest.raises(AnalysisException):  # earlier reports are never replaced
        jobs.generate_requested_reports(spark, folder, out)

"""Plan shape: built-in expressions only, no products of tables, pruned scans."""

import re
import uuid

import pytest

from tests.conftest import data_dir
from timeledger import jobs
from timeledger.plans import reports as R
from timeledger.plans.runner import run_ingest, warehouse_tables
from timeledger.session import checkpoint_root
from timeledger.sources.landing import Landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "validation_gate", "monthly_payroll", "payroll_all_months", "monthly_report_xml", "invoices_all_months",
    "department_month_cost", "project_cost_to_date", "work_missing_employees", "ambiguous_lookups",
    "headcount_by_department", "ignored_attribute_changes", "parse_numbers", "parse_dates",
])
def test_no_python_and_no_products(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PRODUCTS), plan


def test_month_filter_reaches_the_scan(spark):
    root = f"{checkpoint_root(spark)}/tests/plan-{uuid.uuid4().hex[:8]}"
    run_ingest(spark, Landing.from_folder(spark, data_dir("sf0.001")), root)
    t = warehouse_tables(spark, root)
    plan = spark.read.parquet(f"{root}/month_work")
    df = R.monthly_payroll(plan, t["employees"], t["projects"], "202406")
    text = _plan(df)
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text
    for month_work in (t["month_work"], jobs.ingested(spark, data_dir("sf0.001")).tables["month_work"]):
        text = _plan(R.monthly_payroll(month_work, t["employees"], t["projects"], "202406"))
        assert re.search(r"PartitionFilters: \[[^\]]*isnotnull\(month#", text), text
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-06-01), LessThan(date,2024-07-01)" in text


@pytest.mark.parametrize("name", ["clients_vat_out_of_range", "work_future_days", "work_excess_hours", "employees_unknown_department"])
def test_rules_on_single_lines_shuffle_offenders_only(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    above, below = plan.split("Exchange hashpartitioning(line_id")  # the only one of the feed
    assert "Filter" in below and "Filter" not in above, plan


@pytest.mark.parametrize("name", ["work_empty", "work_mixed_months"])
def test_rules_on_whole_files_keep_copies(spark, name):
    assert "line_id" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))

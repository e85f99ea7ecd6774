"""Ingest options change exactly the rules they name (rows are made up for the test)."""

import datetime as dt

import pytest

from timeledger.plans.ingest import IngestOptions, plan_ingest
from timeledger.plans.workspace import Workspace
from timeledger.schemas import FEED_SPECS, MANIFEST
from timeledger.sources.landing import Landing

RUN = dt.datetime(2024, 7, 2, 8, 0)


def _landing(spark, extra_field=None, work=None):
    manifest = spark.createDataFrame([(2024060001, "202406", "regular", RUN, "ops", "host-1")], MANIFEST)
    departments = spark.createDataFrame([(1, "HR")], "id long, name string")
    client = [(1, 2024060001, "Acme", "Main", "Main 1", "Town", "00-001", "PL", "23", "555", "a@example.org", "111")]
    project = [(1, 2024060001, "Alpha", None, "2024-07-20", "2025-07-20", "Acme"),
               (2, 2024060001, "Beta", "second", "2024-07-21", "2025-07-21", "Acme")]
    employee = [(1, 2024060001, "Ann", "Lee", "ann@example.org", "555", "00000000001", "HR", "Clerk", "40,00", "2020-01-01", extra_field)]
    work = work or [(1, 2024060001, "2024-06-03", "00000000001", "Alpha", "8")]
    rows = {"client": client, "project": project, "employee": employee, "work": work}
    feeds = {f: spark.createDataFrame(rows[f], FEED_SPECS[f].schema) for f in rows}
    return Landing(manifest, departments, feeds)


def _status(spark, landing, **options):
    run = plan_ingest(landing, Workspace(spark, name="options"), None, IngestOptions(**options))
    return {r.feed: (r.outcome, r.rule) for r in run.status.collect()}


def test_ragged_lines_refuse_unless_truncated(spark):
    landing = _landing(spark, extra_field="1")
    assert _status(spark, landing)["employee"] == ("refused", "employees_ragged_lines")
    assert _status(spark, landing, on_ragged="truncate")["employee"] == ("loaded", None)


def test_split_days(spark):
    split = [(1, 2024060001, "2024-06-03", "00000000001", "Alpha", "8"),
             (2, 2024060001, "2024-06-03", "00000000001", "Beta", "4")]
    landing = _landing(spark, work=split)
    assert _status(spark, landing)["work"] == ("refused", "work_duplicate_days")
    assert _status(spark, landing, split_days=True)["work"] == ("loaded", None)
    long_day = [(1, 2024060001, "2024-06-03", "00000000001", "Alpha", "16"),
                (2, 2024060001, "2024-06-03", "00000000001", "Beta", "9")]
    assert _status(spark, _landing(spark, work=long_day), split_days=True)["work"] == ("refused", "work_excess_daily_hours")


def test_unknown_ragged_policy(spark):
    with pytest.raises(ValueError):
        _status(spark, _landing(spark), on_ragged="ignore")

"""The vectorized ingest must agree with a batch-by-batch loop on small inputs."""

from collections import Counter

import pytest

from tests.batch_loop import FEEDS, Loop
from tests.conftest import data_dir
from timeledger import jobs
from timeledger.sources.landing import Landing


def _loop_for(spark, folder):
    landing = Landing.from_folder(spark, folder)
    rows = lambda df: [r.asDict() for r in df.collect()]
    return Loop(rows(landing.manifest), rows(landing.departments), {f: rows(landing.feeds[f]) for f in FEEDS}).run()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark):
    folder = data_dir(request.param)
    return jobs.ingested(spark, folder), _loop_for(spark, folder), folder


def test_status_matches(both):
    run, loop, _ = both
    got = sorted(tuple(r) for r in run.status.select("batch_id", "feed", "outcome", "rule", "offenders", "rows_added").collect())
    assert got == sorted(loop.status)


def test_error_details_match(both):
    run, loop, _ = both
    got = Counter((r.batch_id, r.feed, r.rule, r.detail) for r in run.error_details.collect())
    want = Counter((b, f, rule, d) for b, f, rule, ds in loop.errors for d in ds)
    assert got == want


def test_load_log_and_details_match(both):
    run, loop, _ = both
    got = sorted((r.batch_id, r.feed, r.rows_added, r.labels) for r in run.load_log.collect())
    assert got == sorted((b, f, n, d) for b, f, n, d, _ in loop.loads)
    details = Counter((r.batch_id, r.feed, r.label) for r in run.load_details.collect())
    assert details == Counter((b, f, lab) for b, f, _, _, labs in loop.loads for lab in labs)


def _table(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_typed_tables_match(both):
    run, loop, _ = both
    t = run.tables
    client_cols = ["client_name", "street", "address", "city", "postal_code", "vat_rate_percent", "phone", "email", "nip", "batch_id"]
    assert _table(t["clients"], client_cols) == sorted(tuple(c[k] for k in client_cols) for c in loop.clients)
    emp_cols = ["first_name", "last_name", "email", "phone_number", "pesel", "department_id", "position", "salary_per_hour", "employment_date", "batch_id"]
    assert _table(t["employees"], emp_cols) == sorted(tuple(e[k] for k in emp_cols) for e in loop.employees)
    prj_cols = ["project_name", "description", "start_date", "end_date", "client_name", "batch_id"]
    assert _table(t["projects"], prj_cols) == sorted(tuple(p[k] for k in prj_cols) for p in loop.projects)
    work_cols = ["pesel", "project_name", "date", "hours_worked", "batch_id"]
    assert _table(t["month_work"], work_cols) == sorted(tuple(w[k] for k in work_cols) for w in loop.work)


def test_ids_are_dense_in_load_order(both):
    run, loop, _ = both
    for name, rows in (("clients", loop.clients), ("projects", loop.projects), ("employees", loop.employees), ("month_work", loop.work)):
        ids = [r.id for r in run.tables[name].select("id").collect()]
        assert sorted(ids) == list(range(1, len(rows) + 1)), name


def test_dropped_timesheet_lines_match(both):
    run, loop, _ = both
    got = {r.batch_id: r.dropped_lines for r in run.extra["dropped_work_lines"].collect()}
    assert got == loop.dropped

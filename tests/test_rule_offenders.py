"""Rules on small made-up deliveries whose offenders are known."""

import datetime as dt

import pytest

from timeledger import jobs
from timeledger.plans import validation as V
from timeledger.plans.lines import feed_lines
from timeledger.schemas import FEED_SPECS
from tests.conftest import data_dir


def made_up_work(spark, rows):
    """Timesheet lines (line, batch, date, personal number, project, hours), all invented."""
    return spark.createDataFrame(rows, FEED_SPECS["work"].schema)


def test_mixed_months_lists_the_dates_of_files_that_span_months(spark):
    rows = [
        (1, 1, "2024-05-31", "01", "P", "8"), (2, 1, "03.06.2024", "01", "P", "8"), (3, 1, "2024-06-03", "02", "P", "8"),
        (4, 2, "2024-06-03", "01", "P", "8"), (5, 2, "2024-06-04", "01", "P", "8"), (6, 2, "2024-13-01", "01", "P", "8"), (7, 2, None, "01", "P", "8"),
        (8, 3, "2023-06-05", "01", "P", "8"), (9, 3, "2024-06-05", "01", "P", "8"),
    ]
    state = V.RunState(order=None, departments=None, lines={"work": feed_lines(made_up_work(spark, rows), "work")})
    day = dt.date
    assert sorted(map(tuple, V.work_mixed_months(state).collect())) == [
        (1, day(2024, 5, 31)), (1, day(2024, 6, 3)), (3, day(2023, 6, 5)), (3, day(2024, 6, 5)),
    ]


@pytest.fixture(scope="module")
def state(spark):
    """Two batches; client A, employee 01 and project P are loaded twice, the second time in batch 2."""
    order = spark.createDataFrame([(1, 1, dt.datetime(2024, 6, 1), "202405"), (2, 2, dt.datetime(2024, 7, 1), "202406")], "batch_id long, seq int, run_at timestamp, period string")
    projects = [(10, 1, "Q", None, "2025-01-01", "2026-01-01", "A"), (11, 2, "R", None, "2025-01-01", "2026-01-01", "A"), (12, 2, "S", None, "2025-01-01", "2026-01-01", "a")]
    work = [(20, 1, "2024-05-02", "01", "P", "8"), (21, 2, "2024-06-03", "01", "O", "8"), (22, 2, "2024-06-03", "02", "P", "8"), (23, 2, "2024-06-03", "99", "O", "8"), (24, 1, "2024-05-02", "03", "O", "8")]
    lines = {
        "project": feed_lines(spark.createDataFrame(projects, FEED_SPECS["project"].schema), "project", order),
        "work": feed_lines(made_up_work(spark, work), "work", order),
    }
    loaded = lambda key, rows: spark.createDataFrame(rows, f"{key} string, first_seq int")
    return V.RunState(
        order=order, departments=None, lines=lines,
        clients=loaded("client_name", [("A", 1), ("A", 2), ("a", 1)]),
        employees=loaded("pesel", [("01", 1), ("01", 2), ("02", 1), ("03", 2)]),
        projects=loaded("project_name", [("P", 1), ("P", 2), ("O", 1)]),
    )


def test_ambiguous_lookups_count_records_loaded_by_then(state):
    got = {(r.feed, r.line_id, r.column_name, r.value, r.matches) for r in V.ambiguous_lookups(state).collect()}
    assert got == {("project", 11, "client_name", "A", 2), ("work", 21, "pesel", "01", 2), ("work", 22, "project_name", "P", 2)}


def test_dropped_lines_have_no_employee_loaded_by_then(spark, state):
    loaded = lambda *batches: spark.createDataFrame([(b,) for b in batches], "batch_id long")
    assert {r.line_id for r in V.work_rows_unknown_employee(state, loaded(1, 2)).collect()} == {23, 24}
    assert {r.line_id for r in V.work_rows_unknown_employee(state, loaded(2)).collect()} == {23}


def test_staging_holds_only_the_last_batch(spark):
    folder = data_dir("sf0.001")
    first = jobs.stage_work_batch(spark, folder, 2024050001)
    before = {r.line_id for r in first.collect()}
    second = jobs.stage_work_batch(spark, folder, 2024060001)
    place = lambda df: {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    assert place(first) == place(second)
    staged = {r.line_id for r in spark.read.parquet(*place(second)).collect()}
    assert staged and before and not staged & before

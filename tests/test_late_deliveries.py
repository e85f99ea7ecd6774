"""CSV files that arrive in any order end in the tables of one run over all of them. The rows are made up."""

import datetime as dt
import uuid

import pytest

from timeledger.plans.csv_ingest import ingest_deliveries
from timeledger.plans.runner import warehouse_tables
from timeledger.schemas import MANIFEST
from timeledger.session import checkpoint_root
from timeledger.streaming.csv_ingest import FILES, stream_deliveries

CLIENTS = "nip,client_name,street,address,city,postal_code,vat_rate_percent,phone,email\n1,Acme,S 1,A,Town,00-001,23,555,a@example.org\n"
PROJECTS = "project_name,start_date,end_date,client_name\n{},2024-12-01,2025-08-01,Acme\n"
EMPLOYEES = 'pesel,first_name,last_name,email,phone_number,department,position,salary_per_hour,employment_date\n01,Ann,Li,a@example.org,555,HR,Clerk,"{}",2020-01-02\n'
WORK = "date,pesel,project_name,hours_worked\n2024-{}-{},01,{},8\n"
#: file, batch, feed, content, and the step in which it arrives: late ones, repeated ones, a bad one and one of no batch.
DELIVERED = [
    (1, 1, "client", CLIENTS, 0), (2, 1, "project", PROJECTS.format("P"), 1), (3, 1, "employee", EMPLOYEES.format("10"), 0),
    (4, 1, "work", WORK.format("06", "03", "P"), 0), (5, 1, "work", WORK.format("06", "04", "P"), 2), (4, 1, "work", WORK.format("06", "03", "P"), 2),
    (6, 2, "client", CLIENTS, 0), (7, 2, "project", PROJECTS.format("Q"), 0), (8, 2, "employee", EMPLOYEES.format("12"), 0),
    (9, 2, "work", WORK.format("07", "03", "P"), 0), (10, 2, "work", WORK.format("07", "04", "Q"), 1), (11, 2, "work", "date\n", 2),
    (12, 3, "client", CLIENTS, 1), (13, 3, "client", 'nip\n"1', 2), (14, 9, "client", CLIENTS, 2),
]


@pytest.fixture(scope="module")
def outcome(spark):
    root = f"{checkpoint_root(spark)}/tests/late-{uuid.uuid4().hex[:8]}"
    at = dt.datetime(2024, 7, 1)
    manifest = [(b, f"20240{5 + b}", "regular", at + dt.timedelta(31 * b - 31), "u", "h") for b in (1, 2, 3)]
    statuses = []
    for step in range(3):
        spark.createDataFrame(manifest if step == 0 else [], MANIFEST).write.mode("append").parquet(f"{root}/drop/csv_batches.parquet")
        came = [(*f[:4], at + dt.timedelta(100 * f[4] - 10)) for f in DELIVERED if f[4] == step]
        spark.createDataFrame(came, FILES).write.mode("append").parquet(f"{root}/drop/csv_files.parquet")
        statuses.append(stream_deliveries(spark, f"{root}/drop", f"{root}/stream").collect())
    files = spark.createDataFrame(list({f[0]: f[:4] for f in DELIVERED}.values()), "file_id long, batch_id long, feed string, content string")
    whole = ingest_deliveries(files, spark.createDataFrame(manifest, MANIFEST), f"{root}/batch").collect()
    return statuses, whole, warehouse_tables(spark, f"{root}/stream"), warehouse_tables(spark, f"{root}/batch")


def test_status_ends_as_that_of_one_run(outcome):
    statuses, whole, _, _ = outcome
    assert sorted(tuple(r)[:-1] for r in statuses[-1]) == sorted(map(tuple, whole))
    late = {(r.batch_id, r.feed): r.late_files for r in statuses[-1] if r.late_files}
    assert late == {(1, "project"): 1, (1, "work"): 1, (2, "work"): 2, (3, "client"): 2}
    found = {(r.batch_id, r.feed): r.outcome for r in statuses[0]}
    assert found[1, "project"] == "refused" and {(r.batch_id, r.feed): r.outcome for r in whole}[1, "project"] == "loaded"


def test_overturned_outcomes_leave_nothing_behind(outcome):
    _, _, stream, batch = outcome
    assert set(stream) == set(batch)
    for table, rows in batch.items():
        columns = sorted(c for c in rows.columns if c not in ("id", "client_id", "project_id", "employee_id"))
        assert sorted(map(tuple, stream[table].select(*columns).collect()), key=str) == sorted(map(tuple, rows.select(*columns).collect()), key=str), table

"""Delivered CSV files end in loaded tables, and every line is accounted for (rows are made up)."""

import uuid

from timeledger.plans.csv_ingest import ingest_deliveries
from timeledger.plans.runner import warehouse_tables
from timeledger.schemas import MANIFEST
from timeledger.session import checkpoint_root

CLIENTS = "nip,client_name,street,address,city,postal_code,vat_rate_percent,phone,email\n1,Acme,S 1,A,Town,00-001,23,555,a@example.org\n"
PROJECTS = "project_name,start_date,end_date,client_name\nP,2024-08-01,2025-08-01,Acme\n"
EMPLOYEES = "pesel,first_name,last_name,email,phone_number,department,position,salary_per_hour,employment_date\n01,Ann,Null,a@example.org,555,HR,Clerk,\"28,85\",2020-01-02\n"
WORK = ["date,pesel,project_name,hours_worked\n2024-06-03,01,P,8\n", "hours_worked,date,pesel,project_name\n\"7,5\",2024-06-04,01,P\n"]


def test_deliveries_become_tables(spark):
    import datetime

    at = datetime.datetime(2024, 7, 1)
    manifest = spark.createDataFrame([(1, "202406", "regular", at, "u", "h"), (2, "202406", "correction", at + datetime.timedelta(1), "u", "h")], MANIFEST)
    contents = [(1, "client", CLIENTS), (1, "project", PROJECTS), (1, "employee", EMPLOYEES), (1, "work", WORK[0]), (1, "work", WORK[1].replace("P\n", "P,9\n"))]
    contents += [(2, "client", CLIENTS), (2, "project", PROJECTS), (2, "employee", EMPLOYEES), (2, "work", WORK[0]), (2, "work", WORK[1]), (3, "work", 'date\n"x')]
    files = spark.createDataFrame([(i, *c) for i, c in enumerate(contents)], "file_id long, batch_id long, feed string, content string")
    root = f"{checkpoint_root(spark)}/tests/csv-ingest-{uuid.uuid4().hex[:8]}"
    found = {(r.batch_id, r.feed): (r.files, r.lines, r.outcome, r.rule, r.offenders, r.rows_added) for r in ingest_deliveries(files, manifest, root).collect()}
    assert found[1, "client"] == (1, 1, "loaded", None, None, 1)
    assert found[1, "work"] == (2, 2, "refused", "ragged_line", 1, 0)
    assert found[2, "work"] == (2, 2, "loaded", None, None, 2)
    assert len(found) == 8
    hours = warehouse_tables(spark, root)["month_work"].collect()
    assert sorted(float(r.hours_worked) for r in hours) == [7.5, 8.0]

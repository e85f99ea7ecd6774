"""Delivered CSV files bind to the feed by header name (rows are made up for the test)."""

import os
import uuid

import pytest

from timeledger.session import checkpoint_root
from timeledger.sources.csv import RejectedFile, conform_feed, land_deliveries, read_csv_feed, records

EMPLOYEES = (
    "pesel,first_name,last_name,email,phone_number,department,position,salary_per_hour,employment_date\n"
    "01234567890,Ann,Nowak,ann@example.org,555-0100,HR,Clerk,\"28,85\",2020-01-02\n"
    "12345678901,Bob,Żak,bob@example.org,555-0101,Sales,Rep,31.50,03.02.2021,1\n"
)


def _write(spark, name, text):
    folder = f"{checkpoint_root(spark)}/tests/csv-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    path = f"{folder}/{name}"
    with open(path.replace("file:", ""), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_employee_csv_binds_by_header_and_keeps_extra_field(spark):
    path = _write(spark, "employees.csv", EMPLOYEES)
    rows = {r.pesel: r for r in read_csv_feed(spark, path, "employee", batch_id=2024060001).collect()}
    ann, bob = rows["01234567890"], rows["12345678901"]
    assert (ann.first_name, ann.salary_per_hour, ann.start_date, ann.extra_field) == ("Ann", "28,85", "2020-01-02", None)
    assert (bob.last_name, bob.start_date, bob.extra_field, bob.batch_id) == ("Żak", "03.02.2021", "1", 2024060001)
    assert ann.line_id != bob.line_id
    assert read_csv_feed(spark, path, "employee", batch_id=1).columns[:2] == ["line_id", "batch_id"]


def test_unknown_column_fails_the_read(spark):
    path = _write(spark, "month_work.csv", "date,pesel,project_name,hours_worked,bonus\n2024-06-03,1,P,8,x\n")
    with pytest.raises(ValueError):
        read_csv_feed(spark, path, "work", batch_id=1)


def test_absent_column_becomes_null(spark):
    df = spark.createDataFrame([("2024-06-03", "1", "8")], "date string, pesel string, hours_worked string")
    row = conform_feed(df, "work").first()
    assert row.project_name is None and row.hours_worked == "8"


def test_no_field_or_line_is_lost(spark):
    """Two files of one delivery with different headers, and a second delivery."""
    first = _write(spark, "a.csv", "\ufeffdate,PESEL, project_name,hours_worked\r\n2024-06-03,1,\"P, \"\"Q\"\"\",7,5\r\n  \r\n2024-06-04,1,P,8,")
    folder = os.path.dirname(first)
    with open(f"{folder.replace('file:', '')}/b.csv", "w", encoding="utf-8") as fh:
        fh.write("hours_worked,pesel\r8,2\r,3\r")
    rows = read_csv_feed(spark, folder, "work", batch_id=2024060001).collect()
    found = {(r.date, r.pesel, r.project_name, r.hours_worked, r.extra_field) for r in rows}
    assert found == {("2024-06-03", "1", 'P, "Q"', "7", "5"), ("2024-06-04", "1", "P", "8", ""), (None, "2", None, "8", None), (None, "3", None, None, None)}
    other = read_csv_feed(spark, folder, "work", batch_id=2024070001).collect()
    assert len({r.line_id for r in rows + other}) == 8


@pytest.mark.parametrize("content, reason", [
    ("", "no header"), ("2024-06-03,1,P,8\n", "no header"), ("date,date\nx,y\n", "repeated column"),
    ("date,bonus\nx,y\n", "unknown column 'bonus'"), ('date,pesel\n"x,1\n', "unclosed quote"),
    ('date,pesel\n"1"x,2\n"3,4\n5,6\n7,8\n', "unclosed quote"), ('date,pesel\n1,"2""\n', "unclosed quote"),
])
def test_rejected_files_are_quarantined(spark, content, reason):
    files = spark.createDataFrame([(1, 5, "work", content), (2, 5, "work", "date\n2024-06-03\n"), (3, 5, "other", "date\n1\n")], "file_id long, batch_id long, feed string, content string")
    root = f"{checkpoint_root(spark)}/tests/csv-{uuid.uuid4().hex[:8]}"
    assert [(r.file_id, r.date) for r in land_deliveries(files, root).collect()] == [(2, "2024-06-03")]
    assert {(r.file_id, r.rejected) for r in spark.read.parquet(f"{root}/quarantine").collect()} == {(1, reason), (3, "unknown feed")}


def test_records_follow_the_quotes():
    text = 'a,"b, ""c""\r\nd"e"f\r\n""\n  \n\n x ,\r"",\n g"h,"i"'
    assert list(records(text)) == [["a", 'b, "c"\r\nde"f'], [""], [" x ", ""], ["", ""], [' g"h', "i"]]
    with pytest.raises(RejectedFile, match="unclosed"):
        list(records('a\n"1"x\n"open\nb'))


def test_a_line_with_an_empty_quoted_value_counts(spark):
    files = spark.createDataFrame([(1, 5, "work", 'date\n""\n2024-06-03\n  \n')], "file_id long, batch_id long, feed string, content string")
    root = f"{checkpoint_root(spark)}/tests/csv-{uuid.uuid4().hex[:8]}"
    assert [r.date for r in land_deliveries(files, root).orderBy("line_id").collect()] == [None, "2024-06-03"]

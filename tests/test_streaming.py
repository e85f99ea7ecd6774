"""Streaming landing and ingest agree with the batch job."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from timeledger import jobs
from timeledger.plans.runner import run_ingest, warehouse_tables
from timeledger.schemas import FEED_SPECS
from timeledger.session import checkpoint_root
from timeledger.sources.landing import Landing, read_feed, read_lookup
from timeledger.plans.workspace import Workspace
from timeledger.streaming.ingest import landed_batches, read_alerts, read_project_month_hours, stream_ingest
from timeledger.streaming.landing import feed_stream, land_deduplicated

TABLES = ("feed_batches", "departments", "client_feed", "project_feed", "employee_feed", "work_feed")


def _fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:10]}"


@pytest.fixture(scope="module")
def small_landing(spark):
    """The first 10 deliveries of sf0.001, written as a landing folder."""
    src = data_dir("sf0.001")
    folder = _fresh(spark, "landing")
    manifest = read_lookup(spark, src, "feed_batches").orderBy("run_at", "batch_id").limit(10)
    keep = manifest.select("batch_id")
    manifest.coalesce(1).write.parquet(f"{folder}/feed_batches.parquet")
    read_lookup(spark, src, "departments").coalesce(1).write.parquet(f"{folder}/departments.parquet")
    for feed, spec in FEED_SPECS.items():
        read_feed(spark, src, feed).join(keep, "batch_id", "left_semi").select(*spec.schema.fieldNames()) \
            .coalesce(1).write.parquet(f"{folder}/{spec.table}.parquet")
    return folder


def test_stream_ingest_equals_batch(spark, small_landing):
    batch_root = _fresh(spark, "batch")
    want = run_ingest(spark, Landing.from_folder(spark, small_landing), batch_root)
    stream_root = _fresh(spark, "stream")
    got = stream_ingest(spark, small_landing, stream_root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    b, s = warehouse_tables(spark, batch_root), warehouse_tables(spark, stream_root)
    for table in ("clients", "projects", "employees", "month_work", "error_log", "load_log"):
        cols = sorted(b[table].columns)
        assert sorted(map(tuple, s[table].select(*cols).collect())) == sorted(map(tuple, b[table].select(*cols).collect())), table
    hours = {(r.project_name, r.month): (r.hours_worked, r.rows) for r in read_project_month_hours(spark, stream_root).collect()}
    direct = b["month_work"].groupBy("project_name", F.date_format("date", "yyyyMM").alias("month")).agg(
        F.sum("hours_worked").alias("h"), F.count("*").alias("n"))
    assert hours == {(r.project_name, r.month): (r.h, r.n) for r in direct.collect()}
    alerts = {(r.batch_id, r.feed): r.sample for r in read_alerts(spark, stream_root).collect()}
    details = b["error_details"].groupBy("batch_id", "feed").agg(F.min("detail").alias("m"))
    assert alerts == {(r.batch_id, r.feed): r.m for r in details.collect()}
    again = stream_ingest(spark, small_landing, stream_root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_landing_dedup_passes_late_copies_once(spark):
    folder = _fresh(spark, "drip")
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    schema = FEED_SPECS["work"].schema
    first = [(1, 10, "2024-06-03", "00000000001", "P", "8"), (2, 10, "2024-06-03", "00000000002", "P", "8"),
             (2, 10, "2024-06-03", "00000000002", "P", "8")]
    later = [(2, 10, "2024-06-03", "00000000002", "P", "8"), (3, 10, "2024-06-04", "00000000001", "P", "7,5")]
    landing = f"{folder}/in/work_feed.parquet"
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    land_deduplicated(spark, feed_stream(spark, f"{folder}/in", "work"), out, ckpt)
    spark.createDataFrame(later, schema).coalesce(1).write.mode("append").parquet(landing)
    land_deduplicated(spark, feed_stream(spark, f"{folder}/in", "work"), out, ckpt)
    got = sorted(r.line_id for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]
    assert not Workspace(spark, ckpt).exists("state")  # nothing is kept but the landed lines


def test_batch_waits_for_files_that_come_after_its_manifest_row(spark, small_landing):
    folder, root = _fresh(spark, "late"), _fresh(spark, "late-stream")
    manifest = read_lookup(spark, small_landing, "feed_batches").orderBy("run_at", "batch_id").limit(2)
    batches = [r.batch_id for r in manifest.orderBy("run_at", "batch_id").collect()]
    manifest.coalesce(1).write.parquet(f"{folder}/feed_batches.parquet")
    read_lookup(spark, small_landing, "departments").coalesce(1).write.parquet(f"{folder}/departments.parquet")
    for feed, spec in FEED_SPECS.items():
        on_time = batches[:1] if feed == "client" else batches
        read_feed(spark, small_landing, feed).where(F.col("batch_id").isin(on_time)).coalesce(1).write.parquet(f"{folder}/{spec.table}.parquet")
    assert {r.batch_id for r in stream_ingest(spark, folder, root).collect()} == {batches[0]}
    late = read_feed(spark, small_landing, "client").where(F.col("batch_id") == batches[1])
    late.coalesce(1).write.mode("append").parquet(f"{folder}/client_feed.parquet")
    got = stream_ingest(spark, folder, root)
    want = run_ingest(spark, Landing.from_folder(spark, folder), _fresh(spark, "late-batch"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_late_lines_reopen_their_batch_and_those_after_it(spark, small_landing):
    """Half of an early timesheet file and all of a later project file come after every batch has run."""
    folder, root = _fresh(spark, "reopen"), _fresh(spark, "reopen-stream")
    late = {"work": F.col("line_id") % 2 == 0, "project": F.lit(True)}
    manifest = read_lookup(spark, small_landing, "feed_batches").orderBy("run_at", "batch_id").limit(5)
    batches = [r.batch_id for r in manifest.orderBy("run_at", "batch_id").collect()]
    manifest.coalesce(1).write.parquet(f"{folder}/feed_batches.parquet")
    read_lookup(spark, small_landing, "departments").coalesce(1).write.parquet(f"{folder}/departments.parquet")
    held_back = {"work": batches[1], "project": batches[3]}
    for feed, spec in FEED_SPECS.items():
        lines = read_feed(spark, small_landing, feed).where(F.col("batch_id").isin(batches))
        later = (F.col("batch_id") == held_back.get(feed, -1)) & late.get(feed, F.lit(False))
        lines.where(~later).coalesce(1).write.parquet(f"{folder}/{spec.table}.parquet")
    first = {(r.batch_id, r.feed): r.outcome for r in stream_ingest(spark, folder, root, last_delivery_complete=True).collect()}
    for feed, batch in held_back.items():
        rows = read_feed(spark, small_landing, feed).where((F.col("batch_id") == batch) & late[feed])
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{FEED_SPECS[feed].table}.parquet")
    got = stream_ingest(spark, folder, root)
    batch_root = _fresh(spark, "reopen-batch")
    want = run_ingest(spark, Landing.from_folder(spark, folder), batch_root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert {(r.batch_id, r.feed): r.outcome for r in got.collect()} != first
    b, s = warehouse_tables(spark, batch_root), warehouse_tables(spark, root)
    for table in b:
        cols = sorted(b[table].columns)
        assert sorted(map(tuple, s[table].select(*cols).collect()), key=str) == sorted(map(tuple, b[table].select(*cols).collect()), key=str), table


def test_missing_file_counts_as_empty_once_a_later_batch_lands(spark):
    manifest = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40)], "batch_id long, run_at long")
    lines = lambda *batches: spark.createDataFrame([(b,) for b in batches], "batch_id long")
    feeds = {"client": lines(1, 1, 3), "work": lines(1, 9)}
    assert sorted(r.batch_id for r in landed_batches(manifest, feeds).collect()) == [1, 2]


def test_forget_removes_the_working_copies(spark, small_landing):
    workspace = jobs.ingested(spark, small_landing).workspace
    assert workspace.exists("status")
    jobs.forget(spark, small_landing)
    assert not workspace.exists("status")

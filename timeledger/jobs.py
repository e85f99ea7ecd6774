"""Ready-to-run jobs: each takes a session and a landing folder, returns a DataFrame.

A landing folder holds the feed tables (``client_feed``, ``project_feed``,
``employee_feed``, ``work_feed``), the manifest ``feed_batches`` and the
lookups ``departments``, ``report_schemas`` and ``report_requests``.

Jobs that need the loaded tables share one ingest run per session and folder:
the run writes its stage tables once under ``spark.checkpoint.dir`` and every
later job reads them, as reporting jobs read a warehouse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.functions.dates import parse_date
from timeledger.functions.emails import is_valid_email
from timeledger.functions.numbers import number_rejected, parse_number
from timeledger.operators import constraints as C
from timeledger.operators.broadcast import release_checked
from timeledger.operators.ids import assign_dense_ids
from timeledger.operators.seeds import missing_departments, missing_report_versions, seed_table
from timeledger.plans import analytics as A
from timeledger.plans import history as H
from timeledger.plans import reports as R
from timeledger.plans import tracing as T
from timeledger.plans import validation as V
from timeledger.plans.csv_ingest import ingest_deliveries
from timeledger.plans.ingest import IngestOptions, IngestResult, plan_ingest
from timeledger.plans.lines import feed_lines, run_order
from timeledger.plans.reissue import loaded_entries, outdated_requests
from timeledger.plans.report_checks import document_validity
from timeledger.plans.routines import INVOICE_ROUTINE, run_requests, with_routine
from timeledger.plans.runner import IngestStopped, run_ingest
from timeledger.plans.workspace import Workspace
from timeledger.schemas import FEED_SPECS, FEEDS, LOOKUPS
from timeledger.session import configure, scratch_path
from timeledger.sources.csv import land_deliveries
from timeledger.sources.landing import Landing, distinct_lines, landing_line_summary as _landing_line_summary
from timeledger.sources.landing import read_feed, read_lookup
from timeledger.sources.staging import StagingTable, batch_lines

DEFAULT_MONTH = "202406"
DEFAULT_STAGE_BATCH = 2024060001

_RUNS: dict[tuple, IngestResult] = {}
_STREAMS: dict[tuple, str] = {}
_STAGING: dict[tuple, StagingTable] = {}


def ingested(spark: SparkSession, folder: str, options: IngestOptions | None = None) -> IngestResult:
    """The ingest run of ``folder`` in this session, computed on first use."""
    options = options or IngestOptions()
    key = (*_session_key(spark, folder), options.start_policy, options.number_mode, options.on_ragged, options.split_days)
    if key not in _RUNS:
        configure(spark)
        _RUNS[key] = plan_ingest(Landing.from_folder(spark, folder), Workspace(spark, name="ingest"), None, options)
        release_checked()  # all results are written by now
    return _RUNS[key]


def forget(spark: SparkSession, folder: str) -> None:
    """Drop this session's ingest runs of ``folder`` with their working copies, so the
    next job recomputes them (for example after new deliveries landed in the folder)."""
    mine = _session_key(spark, folder)
    for key in [k for k in _RUNS if k[:2] == mine]:
        _RUNS.pop(key).workspace.remove()
    if mine in _STREAMS:
        Workspace(spark, _STREAMS.pop(mine)).remove()


def _session_key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, os.path.abspath(folder)


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return ingested(spark, folder).tables


def _periods(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_periods(read_lookup(spark, folder, "feed_batches"))


def _run_state(spark: SparkSession, folder: str) -> V.RunState:
    return ingested(spark, folder).state


# ------------------------------------------------------------- ingest and audit

def ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Run the persistent ingest job into a fresh warehouse; one status row per batch and feed."""
    configure(spark)
    return run_ingest(spark, Landing.from_folder(spark, folder), scratch_path(spark, "warehouse"))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop an ingest run after its timesheet write, start it again, and return
    the status rows of the finished warehouse."""
    configure(spark)
    root = scratch_path(spark, "warehouse")
    landing = Landing.from_folder(spark, folder)
    try:
        run_ingest(spark, landing, root, stop_after="month_work")
    except IngestStopped:
        pass
    return run_ingest(spark, landing, root)


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).gates.select("batch_id", "feed", "rule", "offenders")


def _typed(spark, folder, table, columns):
    return _tables(spark, folder)[table].select(*columns)


def load_clients(spark: SparkSession, folder: str) -> DataFrame:
    from timeledger.schemas import CLIENTS_COLUMNS

    return _typed(spark, folder, "clients", CLIENTS_COLUMNS)


def load_projects(spark: SparkSession, folder: str) -> DataFrame:
    from timeledger.schemas import PROJECTS_COLUMNS

    return _typed(spark, folder, "projects", PROJECTS_COLUMNS)


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    from timeledger.schemas import EMPLOYEES_COLUMNS

    return _typed(spark, folder, "employees", EMPLOYEES_COLUMNS)


def load_month_work(spark: SparkSession, folder: str) -> DataFrame:
    from timeledger.schemas import MONTH_WORK_COLUMNS

    return _typed(spark, folder, "month_work", MONTH_WORK_COLUMNS)


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).error_log


def error_details(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).error_details


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).load_log


def load_details(spark: SparkSession, folder: str) -> DataFrame:
    return ingested(spark, folder).load_details


def work_rows_unknown_employee(spark: SparkSession, folder: str) -> DataFrame:
    run = ingested(spark, folder)
    loaded = run.status.filter((F.col("feed") == "work") & (F.col("outcome") == "loaded"))
    return V.work_rows_unknown_employee(run.state, loaded)


def assign_work_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 1..n over loaded timesheet rows in load order, computed distributed."""
    rows = _tables(spark, folder)["month_work"].select("pesel", "date", "project_name", "first_seq", "line_id")
    return assign_dense_ids(rows, ["first_seq", "line_id"]).select("pesel", "date", "project_name", "id")


def table_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    tables = dict(_tables(spark, folder))
    tables["departments"] = read_lookup(spark, folder, "departments")
    return C.check_constraints(tables, C.LOADED_TABLES)


def period_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    run = ingested(spark, folder)
    return A.period_acceptance(run.state.order, run.status)


def refusals_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Which rules refuse files, how often and since when."""
    run = ingested(spark, folder)
    return A.refusals_by_rule(run.state.order, run.status)


def ignored_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    run = ingested(spark, folder)
    loaded = run.status.filter(F.col("outcome") == "loaded")
    accepted = {
        f: run.state.lines[f].join(F.broadcast(loaded.filter(F.col("feed") == f).select("batch_id")), "batch_id", "left_semi")
        for f in ("client", "employee")
    }
    return A.ignored_attribute_changes(accepted, run.state.clients, run.state.employees, read_lookup(spark, folder, "departments"))


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each employee's record to a history table and read it back."""
    run = ingested(spark, folder)
    versions = H.employee_history(H.loaded_lines(run.state.lines["employee"], run.status, "employee"))
    return Workspace(spark, name="history").save("employee_history", versions)


def back_pay_due(spark: SparkSession, folder: str) -> DataFrame:
    """What employees are owed because loads keep their first hourly rate."""
    run = ingested(spark, folder)
    lines = H.loaded_lines(run.state.lines["employee"], run.status, "employee")
    return H.back_pay_due(run.tables["month_work"], run.tables["employees"], lines)


def timesheet_line_fates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and hours per batch by what became of them; every delivered line counts once."""
    run = ingested(spark, folder)
    fates = T.work_line_fates(run.state.lines["work"], run.status, run.tables["employees"], run.tables["month_work"])
    return T.fate_totals(fates, T.lines_without_manifest(read_feed(spark, folder, "work"), "work", run.state.order))


def correction_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines the next file of a period removed from and added to a refused one."""
    run = ingested(spark, folder)
    return T.changed_lines(run.state.lines, T.next_deliveries(run.state.order, run.status))


# ------------------------------------------------------------ validation rules

def _named(job, fn):
    job.__name__, job.__doc__ = fn.__name__, fn.__doc__
    return job


def _rule(fn):
    """A job listing the offenders of a rule that consults loaded tables."""
    return _named(lambda spark, folder: fn(_run_state(spark, folder)), fn)


def _line_rule(fn, *feeds: str, manifest: bool = False, copies: str = "first"):
    """A job listing the offenders of a rule that reads only the lines of ``feeds``.

    Nothing is ingested. With ``manifest`` the lines also know when their batch ran.
    ``copies`` says when redelivered copies of a line go: ``first`` for rules that count
    lines, ``last`` for those that judge each line alone, so that only offenders are
    shuffled, and ``never`` where copies change nothing.
    """

    def job(spark: SparkSession, folder: str) -> DataFrame:
        configure(spark)
        order = run_order(read_lookup(spark, folder, "feed_batches")) if manifest else None
        lines = {feed: feed_lines(read_feed(spark, folder, feed), feed, order, copies == "first") for feed in feeds}
        found = fn(V.RunState(order=order, departments=read_lookup(spark, folder, "departments"), lines=lines))
        return found.dropDuplicates([c for c in ("feed", "line_id", "column_name") if c in found.columns]) if copies == "last" else found

    return _named(job, fn)


clients_empty = _line_rule(V.empty_file("client"), "client", manifest=True, copies="never")
projects_empty = _line_rule(V.empty_file("project"), "project", manifest=True, copies="never")
employees_empty = _line_rule(V.empty_file("employee"), "employee", manifest=True, copies="never")
work_empty = _line_rule(V.empty_file("work"), "work", manifest=True, copies="never")
feed_missing_values = _line_rule(V.all_missing_values, *FEEDS, copies="last")
clients_duplicate_nip = _line_rule(V.clients_duplicate_nip, "client")
clients_vat_out_of_range = _line_rule(V.clients_vat_out_of_range, "client", copies="last")
clients_invalid_email = _line_rule(V.clients_invalid_email, "client", copies="last")
projects_bad_date_range = _line_rule(V.projects_bad_date_range, "project", manifest=True, copies="last")
projects_unknown_client = _rule(V.projects_unknown_client)
projects_duplicate_name = _line_rule(V.projects_duplicate_name, "project")
ambiguous_lookups = _rule(V.ambiguous_lookups)
employees_ragged_lines = _line_rule(V.employees_ragged_lines, "employee", copies="last")
employees_duplicate_pesel = _line_rule(V.employees_duplicate_pesel, "employee")
employees_unknown_department = _line_rule(V.employees_unknown_department, "employee", copies="last")
work_missing_employees = _rule(V.work_missing_employees)
work_duplicate_days = _line_rule(V.work_duplicate_days, "work")
work_future_days = _line_rule(V.work_future_days, "work", manifest=True, copies="last")
work_outside_period = _line_rule(V.work_outside_period, "work", manifest=True, copies="last")
work_mixed_months = _line_rule(V.work_mixed_months, "work", copies="never")
work_unknown_project = _rule(V.work_unknown_project)
work_excess_hours = _line_rule(V.work_excess_hours, "work", copies="last")
work_excess_daily_hours = _line_rule(V.work_excess_daily_hours, "work")


# ------------------------------------------------------------------ parsing

def _distinct_feed(spark, folder, feed):
    return distinct_lines(read_feed(spark, folder, feed))


def _parsed_texts(spark: SparkSession, folder: str, feed: str, columns: tuple[str, ...], value, rejected) -> DataFrame:
    """One row per distinct line and column: its text, what it parses to, and whether it was rejected."""
    items = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), value(F.col(c)).alias("value"), rejected(F.col(c)).alias("rejected")) for c in columns))
    return _distinct_feed(spark, folder, feed).select(F.lit(feed).alias("feed"), "line_id", F.inline(items))


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return _union([_parsed_texts(spark, folder, f, FEED_SPECS[f].numbers, parse_number, number_rejected) for f in ("client", "employee", "work")])


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    rejected = lambda text: text.isNotNull() & parse_date(text).isNull()
    return _union([_parsed_texts(spark, folder, f, FEED_SPECS[f].dates, parse_date, rejected) for f in ("project", "employee", "work")])


def screen_emails(spark: SparkSession, folder: str) -> DataFrame:
    parts = [
        _distinct_feed(spark, folder, feed).select(
            F.lit(feed).alias("feed"), "line_id", "email", is_valid_email(F.col("email")).alias("valid")
        )
        for feed in ("client", "employee")
    ]
    return _union(parts)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ sources and seeds

def landing_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_line_summary(spark, folder)


def csv_delivery_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read all delivered CSV files into the landing layout; rejected ones are quarantined."""
    return land_deliveries(spark.read.parquet(f"{folder}/csv_files.parquet"), scratch_path(spark, "csv-landing"))


def ingest_csv_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Take all delivered CSV files to loaded tables in a new warehouse; one row per batch and feed."""
    configure(spark)
    manifest = spark.read.schema(LOOKUPS["feed_batches"]).parquet(f"{folder}/csv_batches.parquet")
    return ingest_deliveries(spark.read.parquet(f"{folder}/csv_files.parquet"), manifest, scratch_path(spark, "csv-warehouse"))


def stage_work_batch(spark: SparkSession, folder: str, batch_id: int = DEFAULT_STAGE_BATCH) -> DataFrame:
    """Overwrite the session's staging table of ``folder`` with one batch's lines."""
    staging = _STAGING.setdefault(_session_key(spark, folder), StagingTable(spark))
    return staging.replace(batch_lines(read_feed(spark, folder, "work"), "work", batch_id))


def _seeded(spark: SparkSession, folder: str, table: str, missing) -> DataFrame:
    """Store a working copy of a lookup table and append the seed rows it lacks."""
    path = f"{scratch_path(spark, 'lookups')}/{table}"
    read_lookup(spark, folder, table).write.parquet(path)
    return seed_table(spark, path, missing)


def seed_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _seeded(spark, folder, "departments", missing_departments)


def seed_report_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _seeded(spark, folder, "report_schemas", missing_report_versions).dropDuplicates(["type", "from_date"])


# ------------------------------------------------------------------- streaming

def stream_landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the timesheet feed into a landing table, each line once."""
    from timeledger.streaming.landing import feed_stream, land_deduplicated

    configure(spark)
    root = scratch_path(spark, "landing")
    land_deduplicated(spark, feed_stream(spark, folder, "work"), f"{root}/work_feed", f"{root}/_streams/work_feed")
    return spark.read.schema(FEED_SPECS["work"].schema).parquet(f"{root}/work_feed").select(*FEED_SPECS["work"].schema.fieldNames())


def _streamed(spark: SparkSession, folder: str) -> str:
    from timeledger.streaming.ingest import stream_ingest

    key = _session_key(spark, folder)
    if key not in _STREAMS:
        configure(spark)
        root = scratch_path(spark, "stream")
        stream_ingest(spark, folder, root, last_delivery_complete=True)
        _STREAMS[key] = root
    return _STREAMS[key]


def stream_ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    from timeledger.sources.warehouse import Warehouse

    root = _streamed(spark, folder)
    return Warehouse(spark, root).read("ingest_status").select("batch_id", "feed", "outcome", "rule", "offenders", "rows_added")


def stream_project_month_hours(spark: SparkSession, folder: str) -> DataFrame:
    from timeledger.streaming.ingest import read_project_month_hours

    return read_project_month_hours(spark, _streamed(spark, folder))


def stream_refusal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from timeledger.streaming.ingest import read_alerts

    return read_alerts(spark, _streamed(spark, folder))


# ---------------------------------------------------------------------- reports

def active_projects(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return R.active_projects(_tables(spark, folder)["projects"], month)


def monthly_payroll(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, folder)
    return R.monthly_payroll(t["month_work"], t["employees"], t["projects"], month)


def payroll_all_months(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.payroll_all_months(t["month_work"], t["employees"], t["projects"], _periods(spark, folder))


def monthly_report_xml(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, folder)
    return R.monthly_report_xml(t["month_work"], t["employees"], t["projects"], month)


def publish_month_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build every period's XML report, write one file per month, return the documents."""
    t = _tables(spark, folder)
    docs = R.month_documents(t["month_work"], t["employees"], t["projects"], _periods(spark, folder))
    target = out or scratch_path(spark, "reports")
    R.write_month_documents(docs, target)
    written = spark.read.text(f"{target}/report_month=*", wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"report_month=([0-9]{6})", 1).alias("report_month"),
        F.regexp_replace(F.col("value"), r"\n\z", "").alias("document"),
    )
    return written.join(docs.select("report_month", "projects"), "report_month")


def monthly_invoice(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, folder)
    return R.monthly_invoice(t["month_work"], t["employees"], t["projects"], t["clients"], month)


def invoices_all_months(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.invoices_all_months(t["month_work"], t["employees"], t["projects"], t["clients"], _periods(spark, folder))


def resolve_report_versions(spark: SparkSession, folder: str) -> DataFrame:
    return R.resolve_versions(read_lookup(spark, folder, "report_requests"), read_lookup(spark, folder, "report_schemas"))


def generate_requested_reports(spark: SparkSession, folder: str, out: str | None = None, routines: dict[str, R.Routine] | None = None) -> DataFrame:
    """Answer each report request; write a document for every answered version and month.

    ``routines`` adds report types: it maps routine names of the version registry to
    the functions that make their documents. Other routines make the month report.
    """
    t = _tables(spark, folder)
    resolved = R.resolve_versions(read_lookup(spark, folder, "report_requests"), read_lookup(spark, folder, "report_schemas"))
    periods = _periods(spark, folder)
    payroll = Workspace(spark, name="payroll").save("payroll", R.payroll_exact_all_months(t["month_work"], t["employees"], t["projects"], periods))
    answers = R.answer_requests(resolved, R.payroll_sizes(payroll, periods))
    documents = R.requested_documents(answers, payroll, t["month_work"], t["employees"], t["projects"], periods, routines or {})
    R.write_month_documents(documents, out or scratch_path(spark, "requested-reports"), ["version", "report_month"])
    return answers


def monthly_report_xml_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Read every published month document back and compare it with the month's payroll."""
    t, periods = _tables(spark, folder), _periods(spark, folder)
    payroll = R.payroll_exact_all_months(t["month_work"], t["employees"], t["projects"], periods)
    return document_validity(publish_month_reports(spark, folder), payroll, periods)


def reissue_outdated_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Find requests answered before all timesheets of their month were loaded, and write those months' documents anew."""
    run, t, periods = ingested(spark, folder), _tables(spark, folder), _periods(spark, folder)
    made = read_lookup(spark, folder, "report_requests")
    resolved = R.resolve_versions(made, read_lookup(spark, folder, "report_schemas")).where("version IS NOT NULL")
    answered = made.join(resolved.select("request_id"), "request_id").select("request_id", F.date_format("wanted_date", "yyyyMM").alias("report_month"), "requested_at")
    entries = loaded_entries(t["month_work"], t["employees"], t["projects"], periods, run.state.order)
    outdated = Workspace(spark, name="reissue").save("outdated_requests", outdated_requests(answered, entries))
    months = periods.join(F.broadcast(outdated.select("report_month").distinct()), "report_month", "left_semi")
    R.write_month_documents(R.month_documents(t["month_work"], t["employees"], t["projects"], months), out or scratch_path(spark, "reissued-reports"))
    return outdated


def run_registered_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Register the client invoice as a report type, then run the routine behind each request."""
    registry = Workspace(spark, name="registry").save("report_schemas", with_routine(read_lookup(spark, folder, "report_schemas"), "invoice", INVOICE_ROUTINE))
    resolved = R.resolve_versions(read_lookup(spark, folder, "report_requests"), registry)
    return run_requests(resolved, _tables(spark, folder), _periods(spark, folder), out or scratch_path(spark, "registered-reports"))


# -------------------------------------------------------------------- analytics

def department_month_cost(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.department_month_cost(t["month_work"], t["employees"], read_lookup(spark, folder, "departments"))


def employee_month_hours(spark: SparkSession, folder: str) -> DataFrame:
    return A.employee_month_hours(_tables(spark, folder)["month_work"])


def project_cost_to_date(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return A.project_cost_to_date(t["month_work"], t["employees"], t["projects"])


def project_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return A.project_staffing(_tables(spark, folder)["month_work"])


def approx_project_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_project_staffing(_tables(spark, folder)["month_work"])


def approx_daily_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_hours_quantiles(_tables(spark, folder)["month_work"])


def headcount_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return A.headcount_by_department(
        _tables(spark, folder)["employees"], read_lookup(spark, folder, "departments"), _periods(spark, folder)
    )

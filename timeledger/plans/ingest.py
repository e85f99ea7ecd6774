"""The ingest job: validate every landed batch in run order and load it.

The classic way to run it is a loop: for each batch, for each feed, run the
rules against the tables as they stand, then append. Here the whole run is one
fixed sequence of Spark stages, however many batches there are:

* no rule of a feed depends on that same feed's loaded rows (projects consult
  clients, timesheets consult employees and projects), so every feed can be
  validated for all batches at once once the feeds before it are loaded;
* loads only insert, so the table as it stood before batch ``b`` is "rows whose
  first load position ``first_seq`` is at most ``seq(b)``" (see
  ``timeledger.operators.lookup``).

Order of stages: client rules -> clients -> project rules -> projects ->
employee rules -> employees -> timesheet rules -> month_work -> audit. A feed
loads in a batch only when every earlier feed of that batch loaded; otherwise
it is skipped. Each stage's result is written to the run's workspace.

``existing`` carries tables loaded by earlier runs; their rows count as loaded
before every batch of this run (``first_seq`` 0).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions.dates import year_month
from timeledger.operators.broadcast import checked_broadcast
from timeledger.operators.firsts import first_occurrences, first_of_nearly_unique, later_occurrences, not_yet_loaded
from timeledger.operators.ids import assign_dense_ids
from timeledger.plans.lines import parsed_lines, run_order, value_col
from timeledger.plans.validation import RunState, days_worked, feed_offenders, gate, rules_for, with_repeated_days
from timeledger.plans.workspace import Workspace, run_concurrently
from timeledger.schemas import (
    CLIENTS_COLUMNS, EMPLOYEES_COLUMNS, FEEDS, MONTH_WORK_COLUMNS, PROJECTS_COLUMNS,
)
from timeledger.sources.landing import Landing

FEED_NO = {f: i for i, f in enumerate(FEEDS, start=1)}
TABLE_OF = {"client": "clients", "project": "projects", "employee": "employees", "work": "month_work"}
KEYS = {
    "clients": ["nip", "client_name"],
    "projects": ["project_name", "client_id"],
    "employees": ["pesel", "first_name", "last_name"],
    "month_work": ["pesel", "date", "project_name"],
}
#: The timesheet table is partitioned by month, so that a month's reports read one month.
WORK_COLUMNS = (*MONTH_WORK_COLUMNS, "month")
#: As many timesheet rows are sorted in memory by one task.
ROWS_PER_TASK = 1_000_000
PLACEHOLDER_DESCRIPTION = "No description"


@dataclass
class IngestOptions:
    """Behaviour switches of the ingest job (see ``rules_for``)."""

    start_policy: str = "not_past"
    number_mode: str = "decimal"
    on_ragged: str = "refuse"
    split_days: bool = False


@dataclass
class IngestResult:
    """Everything one run produced, as DataFrames over its written tables."""

    state: RunState
    gates: DataFrame
    offenders: DataFrame
    status: DataFrame
    new_rows: dict[str, DataFrame]
    tables: dict[str, DataFrame]
    error_log: DataFrame
    error_details: DataFrame
    load_log: DataFrame
    load_details: DataFrame
    workspace: Workspace
    extra: dict = field(default_factory=dict)


def _max_id(df: DataFrame | None) -> int:
    if df is None:
        return 0
    return df.agg(F.max("id")).first()[0] or 0


def _with_ids(new: DataFrame, existing: DataFrame | None, columns, materialize, **how) -> DataFrame:
    start = _max_id(existing) + 1
    return assign_dense_ids(new, ["first_seq", "line_id"], start=start, materialize=materialize, **how).select(*columns, "first_seq", "line_id")


def _in_load_order(rows: DataFrame, lines: DataFrame) -> tuple[DataFrame, int]:
    """Add ``_place``, the task of each row when ``rows`` are split in load order, and return how many tasks there are.

    ``rows`` come from ``lines``. Line ids within a batch are taken as about evenly spread;
    if they are not, tasks differ in size but the order holds.
    """
    earlier = Window.orderBy("first_seq").rowsBetween(Window.unboundedPreceding, -1)  # over a row per delivery
    batches = checked_broadcast(
        lines.groupBy(F.col("seq").alias("first_seq"))
        .agg(F.min("line_id").alias("_least"), (F.max("line_id") - F.min("line_id") + 1.0).alias("_span"), F.count("*").alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    total = batches.agg(F.coalesce(F.sum("_lines"), F.lit(1))).first()[0]
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // ROWS_PER_TASK)
    position = F.col("_before") + (F.col("line_id") - F.col("_least")) / F.col("_span") * F.col("_lines")
    place = F.least(F.floor(position / total * tasks), F.lit(tasks - 1)).cast("int")
    return rows.join(batches, "first_seq").select(*rows.columns, place.alias("_place")), tasks


def _existing_state(existing: dict[str, DataFrame] | None, table: str) -> DataFrame | None:
    if not existing or existing.get(table) is None:
        return None
    return existing[table].withColumn("first_seq", F.lit(0)).withColumn("line_id", F.lit(None).cast("long"))


def _accepted(lines: DataFrame, ok: DataFrame) -> DataFrame:
    return lines.join(F.broadcast(ok.select("batch_id")), "batch_id", "left_semi")


def _append(existing: DataFrame | None, new: DataFrame, columns) -> DataFrame:
    cols = [*columns, "first_seq", "line_id"]
    return new.select(*cols) if existing is None else existing.select(*cols).unionByName(new.select(*cols))


def new_clients(lines: DataFrame, ok: DataFrame, existing: DataFrame | None, materialize) -> DataFrame:
    rows = _accepted(lines, ok).select(
        "client_name", "street", "address", "city", "postal_code",
        F.col(value_col("vat_rate_percent")).alias("vat_rate_percent"), "phone", "email", "nip", "batch_id",
        F.col("seq").alias("first_seq"), "line_id",
    )
    first = first_occurrences(rows, KEYS["clients"], ["first_seq", "line_id"])
    if existing is not None:
        first = not_yet_loaded(first, existing, KEYS["clients"])
    return _with_ids(first, existing, CLIENTS_COLUMNS, materialize)


def new_projects(lines: DataFrame, ok: DataFrame, clients: DataFrame, existing: DataFrame | None, materialize) -> DataFrame:
    owners = clients.select("client_name", F.col("id").alias("client_id"), F.col("first_seq").alias("_cseq"))
    blank = F.col("description").isNull() | F.col("description").rlike(r"^\s*\z")
    rows = (
        _accepted(lines, ok).join(owners, "client_name").filter(F.col("_cseq") <= F.col("seq"))
        .select(
            "project_name", F.when(blank, F.lit(PLACEHOLDER_DESCRIPTION)).otherwise(F.col("description")).alias("description"),
            F.col(value_col("start_date")).alias("start_date"), F.col(value_col("end_date")).alias("end_date"),
            "client_id", "client_name", "batch_id", F.col("seq").alias("first_seq"), "line_id",
        )
    )
    first = first_occurrences(rows, KEYS["projects"], ["first_seq", "line_id"])
    if existing is not None:
        first = not_yet_loaded(first, existing, KEYS["projects"])
    return _with_ids(first, existing, PROJECTS_COLUMNS, materialize)


def new_employees(lines: DataFrame, ok: DataFrame, departments: DataFrame, existing: DataFrame | None, materialize) -> DataFrame:
    depts = F.broadcast(departments.groupBy(F.col("name").alias("department")).agg(F.min("id").alias("department_id")))
    rows = _accepted(lines, ok).join(depts, "department").select(
        "first_name", "last_name", "email", "phone_number", "pesel", "department_id", "position",
        F.col(value_col("salary_per_hour")).alias("salary_per_hour"),
        F.col(value_col("start_date")).alias("employment_date"),
        "batch_id", F.col("seq").alias("first_seq"), "line_id",
    )
    first = first_occurrences(rows, KEYS["employees"], ["first_seq", "line_id"])
    if existing is not None:
        first = not_yet_loaded(first, existing, KEYS["employees"])
    return _with_ids(first, existing, EMPLOYEES_COLUMNS, materialize)


def resolved_work(lines: DataFrame, ok: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Accepted timesheet lines with the employee and project loaded by then.

    Lines whose pesel matches no employee loaded by then drop out here. Both
    lookups hold one narrow row per loaded record; they are broadcast when
    their measured size allows, so lines never shuffle on a hot project name.
    """
    return (
        _accepted(lines, ok)
        .join(employees.withColumnRenamed("first_seq", "_eseq"), "pesel").filter(F.col("_eseq") <= F.col("seq"))
        .join(projects.withColumnRenamed("first_seq", "_pseq"), "project_name").filter(F.col("_pseq") <= F.col("seq"))
        .select(
            "employee_id", "pesel", "project_id", "project_name", F.col(value_col("date")).alias("date"),
            F.col(value_col("hours_worked")).alias("hours_worked"), "batch_id", F.col("seq").alias("first_seq"), "line_id",
        )
    )


def new_month_work(st: RunState, days: DataFrame, ok: DataFrame, existing: DataFrame | None, materialize) -> DataFrame:
    """Accepted timesheet rows that are not loaded yet, numbered in load order.

    As a rule few employees have two lines for a day (see ``days_worked``), so only theirs
    are compared to find the first one. Rows are moved into load order with ids alone;
    texts follow afterwards.
    """
    lines, key, order = st.lines["work"], KEYS["month_work"], ["first_seq", "line_id"]
    emps = checked_broadcast(st.employees.select("pesel", F.col("id").alias("employee_id"), "first_seq"))
    prjs = checked_broadcast(st.projects.select("project_name", F.col("id").alias("project_id"), "first_seq"))
    some = with_repeated_days(lines, _accepted(days, ok), ["pesel"])
    if some is None:
        first = first_of_nearly_unique(resolved_work(lines, ok, emps, prjs), key, order)
    else:
        later = checked_broadcast(later_occurrences(resolved_work(some, ok, emps, prjs), key, order).select("line_id"))
        first = resolved_work(lines.join(later, "line_id", "left_anti"), ok, emps, prjs)
    if existing is not None:
        # Only the months this run touches can hold the same key; as a plain
        # list (of months, not rows) they prune the loaded table's partitions.
        month = year_month(value_col("date"))
        months = [r[0] for r in _accepted(lines, ok).select(month).distinct().collect() if r[0]]
        first = not_yet_loaded(first, existing.where(F.col("month").isin(months)), key)
    narrow, tasks = _in_load_order(first.select("employee_id", "project_id", "date", "hours_worked", "first_seq", "line_id"), lines)
    batches = F.broadcast(st.order.select("batch_id", F.col("seq").alias("first_seq")))

    def with_texts(numbered: DataFrame) -> DataFrame:
        rows = numbered.join(emps.drop("first_seq"), "employee_id").join(prjs.drop("first_seq"), "project_id").join(batches, "first_seq")
        return materialize(rows.drop("_place").withColumn("month", year_month("date")))

    return _with_ids(narrow, existing, WORK_COLUMNS, with_texts, partitions=tasks, place=F.col("_place"))


def _ok_after(gate_df: DataFrame, prior_ok: DataFrame | None) -> DataFrame:
    ok = gate_df.filter(F.col("rule").isNull()).select("batch_id")
    return ok if prior_ok is None else ok.join(prior_ok, "batch_id", "left_semi")


LABELS = {"client": "client_name", "project": "project_name", "employee": "pesel", "work": "pesel"}
DISTINCT_LABELS = {
    "client": lambda: F.col("client_name"),
    "project": lambda: F.col("project_name"),
    "employee": lambda: F.col("pesel"),
    "work": lambda: F.col("date"),
}


def plan_ingest(landing: Landing, ws: Workspace, existing: dict[str, DataFrame] | None = None, options: IngestOptions | None = None, keep_outputs: bool = True) -> IngestResult:
    """Validate and load every batch of ``landing.manifest``; write stages to ``ws``.

    With ``keep_outputs`` the status and audit tables are written to ``ws``
    too; without, they stay lazy for a caller that writes them elsewhere.
    Stages that an earlier call with the same inputs finished in ``ws`` do not run again.
    """
    options = options or IngestOptions()
    order = ws.stage("order", lambda: run_order(landing.manifest))
    lines = run_concurrently(
        {f: (lambda f=f: ws.stage(f"lines_{f}", lambda: parsed_lines(landing.feeds[f], f, order, options.number_mode, landing.distinct))) for f in FEEDS}
    )
    days = ws.stage("work_days", lambda: days_worked(lines["work"]))
    booked = ws.stage("work_projects", lambda: lines["work"].select("batch_id", "seq", "project_name").distinct())
    st = RunState(order=order, departments=landing.departments, lines=lines, references={("work", "pesel"): days, ("work", "project_name"): booked})
    old = {t: _existing_state(existing, t) for t in TABLE_OF.values()}

    offenders, gates, ok, new = {}, {}, {}, {}
    rules = {f: rules_for(f, options.start_policy, options.on_ragged, options.split_days) for f in FEEDS}
    # Rules that read no loaded table run for all feeds at once, side by side.
    fixed = run_concurrently({
        f: (lambda f=f: ws.stage(f"offenders_fixed_{f}", lambda: feed_offenders(st, f, rules[f], False)))
        for f in FEEDS
    })
    fixed |= {f: fixed[f].unionByName(found) for f, found in landing.faults.items()}
    prior = None
    for feed in FEEDS:
        offenders[feed] = fixed[feed]
        if any(rule.consults_loaded for rule in rules[feed]):
            offenders[feed] = fixed[feed].unionByName(ws.stage(f"offenders_state_{feed}", lambda: feed_offenders(st, feed, rules[feed], True)))
        gates[feed] = ws.stage(f"gate_{feed}", lambda: gate(order, offenders[feed], feed))
        ok[feed] = _ok_after(gates[feed], prior)
        prior = ok[feed]
        table = TABLE_OF[feed]
        tag = lambda df, t=table: ws.save(f"numbered_{t}", df, ["month"] if t == "month_work" else None)
        if feed == "client":
            add = lambda: new_clients(lines[feed], ok[feed], old[table], tag)
            cols = CLIENTS_COLUMNS
        elif feed == "project":
            add = lambda: new_projects(lines[feed], ok[feed], st.clients, old[table], tag)
            cols = PROJECTS_COLUMNS
        elif feed == "employee":
            add = lambda: new_employees(lines[feed], ok[feed], landing.departments, old[table], tag)
            cols = EMPLOYEES_COLUMNS
        else:
            add = lambda: new_month_work(st, days, ok[feed], old[table], tag)
            cols = WORK_COLUMNS
        new[table] = ws.once(f"new_{table}", add)
        if feed != "work":
            state = _append(old[table], new[table], cols)
            setattr(st, table, state if old[table] is None else ws.stage(f"state_{table}", lambda: state))

    all_gates = gates["client"]
    all_offenders = offenders["client"]
    for feed in FEEDS[1:]:
        all_gates = all_gates.unionByName(gates[feed])
        all_offenders = all_offenders.unionByName(offenders[feed])

    keep = (lambda name, df: ws.save(name, df)) if keep_outputs else (lambda name, df: df)
    status = ws.stage("status", lambda: _status(order, gates, ok, new))
    ctx = order.select("batch_id", "run_at", "run_user", "run_host")
    error_log = keep("error_log", _error_log(status, ctx))
    error_details = keep("error_details", _error_details(all_offenders, error_log))
    load_log = keep("load_log", _load_log(status, new, ctx))
    load_details = _labelled(keep("load_details", _load_details(new, load_log)))
    dropped = keep("dropped_work_lines", _dropped_work_lines(st, ok["work"]))
    tables = {
        "clients": st.clients,
        "projects": st.projects,
        "employees": st.employees,
        "month_work": _append(old["month_work"], new["month_work"], WORK_COLUMNS),
    }
    return IngestResult(
        state=st, gates=all_gates, offenders=all_offenders, status=status, new_rows=new, tables=tables,
        error_log=error_log, error_details=error_details, load_log=load_log, load_details=load_details, workspace=ws,
        extra={"dropped_work_lines": dropped},
    )


def _dropped_work_lines(st: RunState, loaded_work: DataFrame) -> DataFrame:
    """Per loaded timesheet file: lines dropped because no employee had their pesel."""
    from timeledger.plans.validation import work_rows_unknown_employee

    dropped = work_rows_unknown_employee(st, loaded_work).groupBy("batch_id").agg(F.count("*").alias("dropped"))
    return loaded_work.select("batch_id").join(dropped, "batch_id", "left").select(
        "batch_id", F.coalesce(F.col("dropped"), F.lit(0)).cast("long").alias("dropped_lines")
    )


def _status(order: DataFrame, gates: dict, ok: dict, new: dict) -> DataFrame:
    parts = []
    prior = None
    for feed in FEEDS:
        added = new[TABLE_OF[feed]].groupBy("batch_id").agg(F.count("*").alias("_added"))
        loaded = ok[feed].select("batch_id", F.lit(True).alias("_loaded"))
        g = gates[feed].select("batch_id", "rule", "offenders")
        df = order.select("batch_id").join(g, "batch_id", "left").join(loaded, "batch_id", "left").join(added, "batch_id", "left")
        if prior is not None:
            df = df.join(prior.select("batch_id", F.lit(True).alias("_ran")), "batch_id", "left")
            ran = F.col("_ran").isNotNull()
        else:
            ran = F.lit(True)
        loaded_c = F.col("_loaded").isNotNull()
        outcome = F.when(loaded_c, "loaded").when(ran, "refused").otherwise("skipped")
        refused = ~loaded_c & ran
        parts.append(
            df.select(
                "batch_id", F.lit(feed).alias("feed"), outcome.alias("outcome"),
                F.when(refused, F.col("rule")).alias("rule"),
                F.when(refused, F.col("offenders")).cast("long").alias("offenders"),
                F.when(loaded_c, F.coalesce(F.col("_added"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_added"),
            )
        )
        prior = ok[feed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _log_id(batch: str = "batch_id", feed: str = "feed"):
    feed_no = F.coalesce(*[F.when(F.col(feed) == f, F.lit(n)) for f, n in FEED_NO.items()])
    return (F.col(batch) * F.lit(10) + feed_no).cast("long")


def _error_log(status: DataFrame, ctx: DataFrame) -> DataFrame:
    return (
        status.filter(F.col("outcome") == "refused").join(F.broadcast(ctx), "batch_id")
        .select(
            _log_id().alias("id"), "batch_id", "feed", "rule", "offenders",
            F.col("run_at").alias("logged_at"), F.col("run_user").alias("username"), F.col("run_host").alias("hostname"),
        )
    )


def _error_details(offenders: DataFrame, error_log: DataFrame) -> DataFrame:
    logs = error_log.select(F.col("id").alias("log_id"), "batch_id", "feed", "rule")
    return offenders.join(F.broadcast(logs), ["batch_id", "feed", "rule"]).select("log_id", "batch_id", "feed", "rule", "detail")


def _load_log(status: DataFrame, new: dict, ctx: DataFrame) -> DataFrame:
    counts = None
    for feed in FEEDS:
        c = new[TABLE_OF[feed]].groupBy("batch_id").agg(
            F.count("*").alias("rows_added_"), F.count_distinct(DISTINCT_LABELS[feed]()).alias("labels")
        ).withColumn("feed", F.lit(feed))
        counts = c if counts is None else counts.unionByName(c)
    return (
        status.filter(F.col("outcome") == "loaded").select("batch_id", "feed")
        .join(counts, ["batch_id", "feed"], "left").join(F.broadcast(ctx), "batch_id")
        .select(
            _log_id().alias("id"), "batch_id", "feed",
            F.coalesce(F.col("rows_added_"), F.lit(0)).cast("long").alias("rows_added"),
            F.coalesce(F.col("labels"), F.lit(0)).cast("long").alias("labels"),
            F.col("run_at").alias("logged_at"), F.col("run_user").alias("username"), F.col("run_host").alias("hostname"),
        )
    )


def _load_details(new: dict, load_log: DataFrame) -> DataFrame:
    """Each added row's label in two parts, ``day`` (timesheets only) and ``name``, which take far less room than their text."""
    out = None
    for feed in FEEDS:
        day = F.col("date") if feed == "work" else F.lit(None).cast("date")
        part = new[TABLE_OF[feed]].select("batch_id", F.lit(feed).alias("feed"), day.alias("day"), F.col(LABELS[feed]).alias("name"))
        out = part if out is None else out.unionByName(part)
    logs = F.broadcast(load_log.select(F.col("id").alias("log_id"), "batch_id", "feed"))
    return out.join(logs, ["batch_id", "feed"]).select("log_id", "batch_id", "feed", "day", "name")


def _labelled(details: DataFrame) -> DataFrame:
    label = F.when(F.col("feed") == "work", F.concat_ws(" ", F.col("day").cast("string"), "name")).otherwise(F.col("name"))
    return details.select("log_id", "batch_id", "feed", label.alias("label"))

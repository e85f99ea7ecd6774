"""The ordered validation rules of each feed.

Every rule is a function of a ``RunState`` (parsed lines, run order, lookups and
the loaded tables with their load positions) that lists its offenders over
all batches at once. ``FEED_RULES`` fixes the order in which the gate consults
them and the text each offender leaves in the error details.

Rules that consult loaded tables see, for a line of batch ``b``, exactly the
records loaded before that feed's step in ``b``: ``first_seq <= seq(b)``. The
feed order inside a batch (client, project, employee, work) is what makes the
same batch's earlier feeds count.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions.dates import year_month
from timeledger.functions.emails import is_valid_email
from timeledger.operators.broadcast import DEFAULT_MAX_ROWS, checked_broadcast, small_broadcast
from timeledger.operators.lookup import lookup_index, resolve_references
from timeledger.operators.rules import repeated_groups, repeated_lines, require_rows, single_value
from timeledger.plans.lines import value_col
from timeledger.schemas import FEED_SPECS, FEEDS


@dataclass
class RunState:
    """Inputs the rules read. Loaded tables carry ``first_seq``."""

    order: DataFrame
    departments: DataFrame
    lines: dict[str, DataFrame]
    clients: DataFrame | None = None
    projects: DataFrame | None = None
    employees: DataFrame | None = None
    #: By feed and column: a smaller table with the same ``(batch_id, seq, column)`` as the lines.
    references: dict[tuple[str, str], DataFrame] = field(default_factory=dict)
    _indexes: dict = field(default_factory=dict)

    def index(self, table: str, key: str) -> DataFrame:
        if (table, key) not in self._indexes:
            self._indexes[(table, key)] = lookup_index(getattr(self, table), key)
        return self._indexes[(table, key)]

    def referring(self, feed: str, column: str) -> DataFrame:
        return self.references.get((feed, column), self.lines[feed])


def _txt(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


# ---------------------------------------------------------------- shared rules

def empty_file(feed: str) -> Callable[[RunState], DataFrame]:
    """The rule listing manifest batches whose ``feed`` file has no line at all."""

    def rule(st: RunState) -> DataFrame:
        return require_rows(st.order.select("batch_id"), st.referring(feed, "pesel"))

    rule.__name__ = f"{feed}s_empty" if feed != "work" else "work_empty"
    return rule


def feed_missing_values(st: RunState, feed: str) -> DataFrame:
    """Mandatory values that are NULL, empty, or unparseable numbers or dates."""
    spec = FEED_SPECS[feed]
    checks, any_problem = [], F.lit(False)
    for c in spec.checked_columns:
        text = F.col(c)
        missing = text.isNull() | (text == F.lit(""))
        if c in spec.numbers or c in spec.dates:
            bad = F.col(value_col(c)).isNull()
        else:
            bad = F.lit(False)
        any_problem = any_problem | missing | bad
        problem = F.when(missing, F.lit("missing")).when(bad, F.lit("unparseable"))
        checks.append(F.struct(F.lit(c).alias("column_name"), text.alias("value"), problem.alias("problem")))
    found = F.filter(F.array(*checks), lambda x: x["problem"].isNotNull())
    return st.lines[feed].where(any_problem).select(F.lit(feed).alias("feed"), "batch_id", "line_id", F.inline(found))


def all_missing_values(st: RunState) -> DataFrame:
    out = None
    for feed in FEEDS:
        part = feed_missing_values(st, feed)
        out = part if out is None else out.unionByName(part)
    return out


def _ambiguous(st: RunState, feed: str, column: str, table: str) -> DataFrame:
    lines = st.lines[feed]
    refs = resolve_references(st.referring(feed, column), column, st.index(table, column)).filter(F.col("matches") >= 2)
    hits = lines.join(checked_broadcast(refs.select("batch_id", column, "matches")), ["batch_id", column])
    return hits.select(
        F.lit(feed).alias("feed"), "batch_id", "line_id", F.lit(column).alias("column_name"),
        F.col(column).alias("value"), F.col("matches").cast("long").alias("matches"),
    )


def ambiguous_project_lookups(st: RunState) -> DataFrame:
    return _ambiguous(st, "project", "client_name", "clients")


def ambiguous_work_lookups(st: RunState) -> DataFrame:
    return _ambiguous(st, "work", "pesel", "employees").unionByName(_ambiguous(st, "work", "project_name", "projects"))


def ambiguous_lookups(st: RunState) -> DataFrame:
    return ambiguous_project_lookups(st).unionByName(ambiguous_work_lookups(st))


def _unknown(st: RunState, feed: str, column: str, table: str) -> DataFrame:
    lines = st.lines[feed]
    refs = resolve_references(st.referring(feed, column), column, st.index(table, column)).filter(F.col("matches") == 0)
    return lines.join(checked_broadcast(refs.select("batch_id", column)), ["batch_id", column], "left_semi")


# ---------------------------------------------------------------- client rules

def clients_duplicate_nip(st: RunState) -> DataFrame:
    return repeated_lines(st.lines["client"], ["batch_id", "nip"]).select("batch_id", "line_id", "nip", "client_name")


def clients_vat_out_of_range(st: RunState) -> DataFrame:
    vat = F.col(value_col("vat_rate_percent"))
    return (
        st.lines["client"].filter((vat < 0) | (vat > 100))
        .select("batch_id", "line_id", "client_name", vat.alias("vat_rate_percent"))
    )


def clients_invalid_email(st: RunState) -> DataFrame:
    email = F.col("email")
    return st.lines["client"].filter(email.isNotNull() & ~is_valid_email(email)).select("batch_id", "line_id", "client_name", "email")


# --------------------------------------------------------------- project rules

def projects_bad_date_range(st: RunState, start_policy: str = "not_past") -> DataFrame:
    """Start after end always fails; ``start_policy`` decides about the run date.

    ``not_past`` refuses a start before the batch ran, ``not_future`` a start
    after it, and ``any`` neither.
    """
    start, end = F.col(value_col("start_date")), F.col(value_col("end_date"))
    start_ts = start.cast("timestamp_ntz")
    if start_policy == "not_past":
        timing = start_ts < F.col("run_at")
        label = "start_in_past"
    elif start_policy == "not_future":
        timing = start_ts > F.col("run_at")
        label = "start_in_future"
    elif start_policy == "any":
        timing = F.lit(False)
        label = "none"
    else:
        raise ValueError(f"unknown start policy {start_policy!r}")
    reason = F.when(start > end, F.lit("start_after_end")).when(timing, F.lit(label))
    return (
        st.lines["project"].filter(start.isNotNull() & end.isNotNull())
        .select("batch_id", "line_id", "project_name", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def projects_unknown_client(st: RunState) -> DataFrame:
    return _unknown(st, "project", "client_name", "clients").select("batch_id", "line_id", "project_name", "client_name")


def projects_duplicate_name(st: RunState) -> DataFrame:
    return repeated_groups(st.lines["project"], ["batch_id", "project_name"]).select("batch_id", "project_name", "lines")


# -------------------------------------------------------------- employee rules

def employees_ragged_lines(st: RunState) -> DataFrame:
    return st.lines["employee"].filter(F.col("extra_field").isNotNull()).select("batch_id", "line_id", "pesel", "extra_field")


def employees_duplicate_pesel(st: RunState) -> DataFrame:
    return repeated_groups(st.lines["employee"], ["batch_id", "pesel"]).select("batch_id", "pesel", "lines")


def employees_unknown_department(st: RunState) -> DataFrame:
    names = F.broadcast(st.departments.select(F.col("name").alias("department")).distinct())
    return (
        st.lines["employee"].filter(F.col("department").isNotNull())
        .join(names, "department", "left_anti")
        .select("batch_id", "line_id", "first_name", "last_name", "department")
    )


# ------------------------------------------------------------------ work rules

def work_missing_employees(st: RunState) -> DataFrame:
    """Loaded employees with no line in a batch's timesheet file.

    An employee loaded at ``first_seq`` is expected in every batch from then
    on. Counting, per employee, the batches whose file carries the pesel finds
    the few employees with gaps; only those are expanded to their batches.
    Records loaded before this run carry ``first_seq`` 0 and are expected in
    every batch of the run.
    """
    order = st.order.select("batch_id", "seq")
    # Per run position: how many batches run at or after it (manifest-sized).
    ahead = st.order.select(
        F.col("seq").alias("from_seq"),
        F.count("*").over(Window.orderBy("seq").rowsBetween(0, Window.unboundedFollowing)).alias("expected"),
    )
    present = st.referring("work", "pesel").filter(F.col("pesel").isNotNull()).select("seq", "pesel").distinct()
    emps = st.employees.select(
        "pesel", "first_name", "last_name", F.greatest(F.col("first_seq"), F.lit(1)).alias("from_seq")
    )
    key = ["pesel", "first_name", "last_name", "from_seq"]
    seen = (
        emps.join(present, "pesel")
        .filter(F.col("seq") >= F.col("from_seq"))
        .groupBy(*key)
        .agg(F.count("*").alias("seen"))
    )
    gaps = (
        emps.join(F.broadcast(ahead), "from_seq")
        .join(seen, key, "left")
        .filter(F.coalesce(F.col("seen"), F.lit(0)) < F.col("expected"))
    )
    expected = gaps.select(
        "pesel", "first_name", "last_name",
        F.explode(F.sequence(F.col("from_seq"), F.col("from_seq") + F.col("expected") - 1)).alias("seq"),
    )
    missing = expected.join(present, ["seq", "pesel"], "left_anti")
    return missing.join(F.broadcast(order), "seq").select("batch_id", "pesel", "first_name", "last_name")


def _work_dated(st: RunState) -> DataFrame:
    return st.lines["work"].withColumn("date", F.col(value_col("date")))


def work_duplicate_days(st: RunState, by_project: bool = False) -> DataFrame:
    """Employee-days on two or more lines; with ``by_project`` a day may be split
    across projects and only a repeated (employee, day, project) counts."""
    dated = _work_dated(st).filter(F.col("date").isNotNull())
    key = ["batch_id", "pesel", "date"] + (["project_name"] if by_project else [])
    return repeated_groups(dated, key).select(*key, "lines")


def days_worked(lines: DataFrame) -> DataFrame:
    """Per batch, employee and 64 days: the number of lines, and a bit for each day that has one.

    A batch's lines are combined before they are shuffled, so this takes about a row per
    employee and batch instead of one per line.
    """
    day = F.unix_date(value_col("date"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day.bitwiseAND(F.lit(63)))
    return lines.groupBy("batch_id", "seq", "pesel", F.shiftright(day, 6).alias("days")).agg(F.count("*").alias("lines"), F.bit_or(bit).alias("worked"))


def with_repeated_days(lines: DataFrame, days: DataFrame, key: list[str]) -> DataFrame | None:
    """The few lines whose ``key`` has two lines for some day within the same 64 days.

    ``days`` is as ``days_worked`` returns it. None if there are too many to pick them out.
    """
    repeated = days.groupBy(*key, "days").agg(F.sum("lines").alias("lines"), F.bit_or("worked").alias("worked")).where("lines > bit_count(worked)")
    few = small_broadcast(repeated.select(*key, "days"), DEFAULT_MAX_ROWS)
    if few is None:
        return None
    return lines.withColumn("days", F.shiftright(F.unix_date(value_col("date")), 6)).join(few, [*key, "days"], "left_semi").select(*lines.columns)


def repeated_work_days(st: RunState) -> DataFrame:
    """As ``work_duplicate_days``, but only lines of employees who have a repeated day are compared."""
    days = st.references.get(("work", "pesel"))
    few = None if days is None else with_repeated_days(st.lines["work"], days, ["batch_id", "pesel"])
    return work_duplicate_days(st if few is None else replace(st, lines={"work": few}))


def work_future_days(st: RunState) -> DataFrame:
    d = F.col(value_col("date"))
    return (
        st.lines["work"].filter(d > F.to_date(F.col("run_at")))
        .select("batch_id", "line_id", "pesel", F.col("date").alias("date_text"), d.alias("date"))
    )


def work_outside_period(st: RunState) -> DataFrame:
    d = F.col(value_col("date"))
    return (
        st.lines["work"].filter(d.isNotNull() & (year_month(d) != F.col("period")))
        .select("batch_id", "line_id", F.col("date").alias("date_text"), d.alias("date"))
    )


def dates_worked(days: DataFrame) -> DataFrame:
    """The different dates of each batch, from ``days`` as ``days_worked`` returns it."""
    worked = days.groupBy("batch_id", "days").agg(F.bit_or("worked").alias("worked"))
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit("worked", place) == 1)
    return worked.select("batch_id", "days", F.explode(places).alias("place")).select("batch_id", F.date_from_unix_date(F.col("days") * 64 + F.col("place")).alias("date"))


def work_mixed_months(st: RunState) -> DataFrame:
    days = st.references.get(("work", "pesel"))
    dated = dates_worked(days) if days is not None else _work_dated(st).filter(F.col("date").isNotNull()).select("batch_id", "date").distinct()
    mixed = single_value(dated, ["batch_id"], F.trunc("date", "month"), "_month").select("batch_id").distinct()
    return dated.join(mixed, "batch_id", "left_semi").select("batch_id", "date")


def work_unknown_project(st: RunState) -> DataFrame:
    return _unknown(st, "work", "project_name", "projects").select("batch_id", "line_id", "project_name")


def work_excess_hours(st: RunState, limit: int = 24, carry: tuple[str, ...] = ()) -> DataFrame:
    """Lines with more than ``limit`` hours; ``carry`` names extra line columns to keep."""
    h = F.col(value_col("hours_worked"))
    return (
        st.lines["work"].filter(h > F.lit(limit))
        .select("batch_id", "line_id", "pesel", F.col("hours_worked").alias("hours_text"), h.alias("hours"), *carry)
    )


def work_excess_daily_hours(st: RunState, limit: int = 24) -> DataFrame:
    """Employee-days whose hours summed over the file's lines exceed ``limit``."""
    h = F.col(value_col("hours_worked"))
    dated = _work_dated(st).filter(F.col("pesel").isNotNull() & F.col("date").isNotNull() & h.isNotNull())
    return (
        dated.groupBy("batch_id", "pesel", "date")
        .agg(F.sum(h).cast("decimal(22,4)").alias("hours"), F.count("*").alias("lines"))
        .filter(F.col("hours") > F.lit(limit))
    )


def work_rows_unknown_employee(st: RunState, loaded_batches: DataFrame) -> DataFrame:
    """Lines of loaded work files whose pesel matches no employee loaded by then."""
    lines = st.lines["work"].join(loaded_batches.select("batch_id"), "batch_id", "left_semi")
    references = {k: rows.join(F.broadcast(loaded_batches.select("batch_id")), "batch_id", "left_semi") for k, rows in st.references.items()}
    sub = replace(st, lines={"work": lines}, references=references)
    return _unknown(sub, "work", "pesel", "employees").select("batch_id", "line_id", "pesel", "project_name")


# ----------------------------------------------------------------- rule order

def _names(*cols: str) -> Column:
    return F.concat_ws(" ", *[_txt(c) for c in cols])


def no_rows_detail() -> Column:
    return F.lit("no rows")


def missing_value_detail() -> Column:
    return F.concat(F.col("column_name"), F.lit("="), _txt("value"))


@dataclass(frozen=True)
class Rule:
    name: str
    find: Callable[[RunState], DataFrame]
    detail: Callable[[], Column]
    consults_loaded: bool = False


FEED_RULES: dict[str, list[Rule]] = {
    "client": [
        Rule("clients_empty", empty_file("client"), no_rows_detail),
        Rule("feed_missing_values", lambda st: feed_missing_values(st, "client"), missing_value_detail),
        Rule("clients_duplicate_nip", clients_duplicate_nip, lambda: _txt("client_name")),
        Rule("clients_vat_out_of_range", clients_vat_out_of_range, lambda: _txt("client_name")),
        Rule("clients_invalid_email", clients_invalid_email, lambda: _txt("client_name")),
    ],
    "project": [
        Rule("projects_empty", empty_file("project"), no_rows_detail),
        Rule("feed_missing_values", lambda st: feed_missing_values(st, "project"), missing_value_detail),
        Rule("projects_bad_date_range", projects_bad_date_range, lambda: _txt("project_name")),
        Rule("projects_unknown_client", projects_unknown_client, lambda: _txt("project_name"), consults_loaded=True),
        Rule("projects_duplicate_name", projects_duplicate_name, lambda: _txt("project_name")),
        Rule("ambiguous_lookups", ambiguous_project_lookups, lambda: _txt("value"), consults_loaded=True),
    ],
    "employee": [
        Rule("employees_empty", empty_file("employee"), no_rows_detail),
        Rule("feed_missing_values", lambda st: feed_missing_values(st, "employee"), missing_value_detail),
        Rule("employees_ragged_lines", employees_ragged_lines, lambda: _txt("pesel")),
        Rule("employees_duplicate_pesel", employees_duplicate_pesel, lambda: _txt("pesel")),
        Rule("employees_unknown_department", employees_unknown_department, lambda: _names("first_name", "last_name")),
    ],
    "work": [
        Rule("work_empty", empty_file("work"), no_rows_detail),
        Rule("feed_missing_values", lambda st: feed_missing_values(st, "work"), missing_value_detail),
        Rule("work_missing_employees", work_missing_employees, lambda: _names("first_name", "last_name"), consults_loaded=True),
        Rule("work_duplicate_days", repeated_work_days, lambda: F.concat_ws(" ", F.date_format("date", "yyyy-MM-dd"), _txt("pesel"))),
        Rule("work_future_days", work_future_days, lambda: _txt("date_text")),
        Rule("work_outside_period", work_outside_period, lambda: _txt("date_text")),
        Rule("work_mixed_months", work_mixed_months, lambda: F.date_format("date", "yyyy-MM-dd")),
        Rule("work_unknown_project", work_unknown_project, lambda: _txt("project_name"), consults_loaded=True),
        Rule("work_excess_hours", work_excess_hours, lambda: _txt("hours_text")),
        Rule("ambiguous_lookups", ambiguous_work_lookups, lambda: _txt("value"), consults_loaded=True),
    ],
}


def rules_for(feed: str, start_policy: str = "not_past", on_ragged: str = "refuse", split_days: bool = False) -> list[Rule]:
    """The ordered rules of ``feed`` under the ingest options.

    ``start_policy`` decides about project starts relative to the run;
    ``on_ragged="truncate"`` accepts employee lines with an extra field (the
    field is not loaded); ``split_days`` lets an employee book one day on
    several projects, applying the hours limit to the day's total instead.
    """
    if on_ragged not in ("refuse", "truncate"):
        raise ValueError(f"unknown ragged-line policy {on_ragged!r}")
    rules = list(FEED_RULES[feed])
    if feed == "project" and start_policy != "not_past":
        rules = [
            Rule(r.name, lambda s, p=start_policy: projects_bad_date_range(s, p), r.detail, r.consults_loaded)
            if r.name == "projects_bad_date_range" else r
            for r in rules
        ]
    if feed == "employee" and on_ragged == "truncate":
        rules = [r for r in rules if r.name != "employees_ragged_lines"]
    if feed == "work" and split_days:
        day = lambda: F.concat_ws(" ", F.date_format("date", "yyyy-MM-dd"), _txt("pesel"))
        replaced = {
            "work_duplicate_days": Rule("work_duplicate_days", lambda s: work_duplicate_days(s, by_project=True), day),
            "work_excess_hours": Rule("work_excess_daily_hours", work_excess_daily_hours, day),
        }
        rules = [replaced.get(r.name, r) for r in rules]
    return rules


def feed_offenders(st: RunState, feed: str, rules: list[Rule] | None = None, consults_loaded: bool | None = None) -> DataFrame | None:
    """Every offender of the rules of ``feed``: batch_id, feed, pos, rule, detail.

    ``consults_loaded`` picks only the rules that do (True) or do not (False)
    read loaded tables; ``pos`` stays the rule's place in the full order.
    None when no rule is picked.
    """
    out = None
    for pos, rule in enumerate(rules or FEED_RULES[feed], start=1):
        if consults_loaded is not None and rule.consults_loaded != consults_loaded:
            continue
        part = rule.find(st).select(
            "batch_id", F.lit(feed).alias("feed"), F.lit(pos).alias("pos"), F.lit(rule.name).alias("rule"),
            F.substring(rule.detail(), 1, 300).alias("detail"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def gate(order: DataFrame, offenders: DataFrame, feed: str) -> DataFrame:
    """Per batch: the first rule in order with offenders and its offender count.

    Offender counts aggregate map-side to one row per batch and rule before the
    shuffle; the result has one row per batch of the manifest.
    """
    counts = offenders.groupBy("batch_id", "pos", "rule").agg(F.count("*").alias("offenders"))
    first = counts.groupBy("batch_id").agg(F.min(F.struct("pos", "rule", "offenders")).alias("_f"))
    return (
        order.select("batch_id").join(first, "batch_id", "left")
        .select(
            "batch_id", F.lit(feed).alias("feed"), F.col("_f.rule").alias("rule"),
            F.coalesce(F.col("_f.offenders"), F.lit(0)).cast("long").alias("offenders"),
        )
    )

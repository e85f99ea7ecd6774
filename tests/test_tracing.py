"""Pay in force, employee history, line fates and changed lines against a plain loop."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.batch_loop import FEEDS, Loop, py_date, py_number
from tests.conftest import data_dir
from timeledger import jobs
from timeledger.plans import history
from timeledger.schemas import FEED_SPECS
from timeledger.sources.landing import Landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark):
    folder = data_dir(request.param)
    landing = Landing.from_folder(spark, folder)
    rows = lambda df: [r.asDict() for r in df.collect()]
    loop = Loop(rows(landing.manifest), rows(landing.departments), {f: rows(landing.feeds[f]) for f in FEEDS}).run()
    return folder, loop, {(b, f): outcome for b, f, outcome, *_ in loop.status}


def key(r):
    return r["pesel"], r["first_name"], r["last_name"]


def test_history_and_back_pay(spark, loaded):
    folder, loop, outcome = loaded
    versions, rate, due = defaultdict(list), {}, {}
    work = defaultdict(list)
    for w in loop.work:
        work[w["batch_id"]].append(w)
    people = {e["id"]: e for e in loop.employees}
    for b in loop.manifest:
        if outcome[b["batch_id"], "employee"] == "loaded":
            for r in loop.files["employee"][b["batch_id"]].values():
                record = (r["email"], r["phone_number"], r["department"], r["position"], py_number(r["salary_per_hour"]), py_date(r["start_date"]))
                rate[key(r)] = record[4]
                if not versions[key(r)] or versions[key(r)][-1][0] != record:
                    versions[key(r)].append((record, b["batch_id"], b["run_at"]))
        for w in work[b["batch_id"]]:
            e = people[w["employee_id"]]
            total = due.setdefault((*key(e), w["date"].strftime("%Y%m")), [0, 0, 0])
            for i, x in enumerate((1, e["salary_per_hour"], rate[key(e)])):
                total[i] += w["hours_worked"] * x
    wanted = {(*k, *record, batch, start, found[i + 1][2] if i + 1 < len(found) else None) for k, found in versions.items() for i, (record, batch, start) in enumerate(found)}
    found = [tuple(r) for r in jobs.employee_history(spark, folder).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    owing = {(*k, h, paid, owed, owed - paid) for k, (h, paid, owed) in due.items() if owed != paid}
    assert owing or folder.endswith("odd"), "the data should carry raises"
    back_pay = [tuple(r) for r in jobs.back_pay_due(spark, folder).collect()]
    assert len(back_pay) == len(owing) and set(back_pay) == owing


def test_each_line_has_one_fate(spark, loaded):
    folder, loop, outcome = loaded
    kept = {(w["batch_id"], w["pesel"], w["date"], w["project_name"]) for w in loop.work}
    position = {b["batch_id"]: i for i, b in enumerate(loop.manifest)}
    hired = defaultdict(lambda: len(position))
    for e in loop.employees:
        hired[e["pesel"]] = min(hired[e["pesel"]], position[e["batch_id"]])
    lines, hours = Counter(), Counter()
    for batch, file in loop.files["work"].items():
        for r in file.values():
            fate = outcome.get((batch, "work"), "no_manifest")
            if fate == "loaded" and (batch, r["pesel"], py_date(r["date"]), r["project_name"]) not in kept:
                fate = "already_loaded" if hired[r["pesel"]] <= position[batch] else "unknown_employee"
            lines[batch, fate] += 1
            hours[batch, fate] += py_number(r["hours_worked"]) or 0
    found = jobs.timesheet_line_fates(spark, folder).collect()
    assert {(r.batch_id, r.fate): (r.lines, r.hours) for r in found} == {k: (lines[k], hours[k]) for k in lines}
    loaded_rows = [r for r in found if r.fate == "loaded"]
    assert sum(r.lines for r in loaded_rows) == len(loop.work)
    assert sum(r.hours for r in loaded_rows) == sum(w["hours_worked"] for w in loop.work)


def test_changes_of_resent_files(spark, loaded):
    folder, loop, outcome = loaded
    wanted = set()
    for i, b in enumerate(loop.manifest):
        following = next((n["batch_id"] for n in loop.manifest[i + 1 :] if n["period"] == b["period"]), None)
        for feed in FEEDS:
            if following and outcome[b["batch_id"], feed] == "refused":
                sides = []
                for batch in (b["batch_id"], following):
                    copies = defaultdict(list)
                    for r in sorted(loop.files[feed][batch].values(), key=lambda r: r["line_id"]):
                        copies[tuple(r[c] for c in FEED_SPECS[feed].text_columns)].append(r["line_id"])
                    sides.append(copies)
                for change, one, other in (("removed", *sides), ("added", *sides[::-1])):
                    wanted |= {(b["batch_id"], following, feed, change, line) for text, ids in one.items() for line in ids[len(other.get(text, [])) :]}
    found = [tuple(r) for r in jobs.correction_line_changes(spark, folder).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted


def test_a_raise_a_cut_and_a_refused_file(spark):
    """Made-up rates: 10, then 12, 99 in a refused file, then 9."""
    batches = [(1, 1, "10", "loaded"), (2, 2, "12,0", "loaded"), (3, 3, "99", "refused"), (4, 4, "9", "loaded")]
    columns = "batch_id long, seq int, line_id long, pesel string, first_name string, last_name string, salary_per_hour_value decimal(12,4)"
    lines = spark.createDataFrame([(b, s, b, "1", "Ann", "Li", py_number(rate)) for b, s, rate, _ in batches], columns)
    status = spark.createDataFrame([(b, "employee", o) for b, _, _, o in batches], "batch_id long, feed string, outcome string")
    employees = spark.createDataFrame([(7, "1", "Ann", "Li", Decimal(10))], "id long, pesel string, first_name string, last_name string, salary_per_hour decimal(12,4)")
    work = spark.createDataFrame([(7, dt.date(2024, m, 3), Decimal(2), m) for m in range(1, 5)], "employee_id long, date date, hours_worked decimal(12,4), first_seq int")
    found = history.back_pay_due(work, employees, history.loaded_lines(lines, status, "employee"))
    assert {r.month: r.back_pay for r in found.collect()} == {"202402": 4, "202403": 4, "202404": -2}

"""A plain-Python ingest that walks batches one at a time, for brute-force checks.

It restates the rules independently of the Spark code: for each batch in run
order and each feed in turn, it evaluates the ordered rules against the
tables loaded so far, refuses the file on the first rule with offenders, and
otherwise appends the new rows. Only meant for small inputs.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FEEDS = ("client", "project", "employee", "work")
DEPT_SEED = ("HR", "Development", "Finance", "Marketing", "Sales", "Management")


def py_number(t):
    if t is None:
        return None
    s = t.replace(" ", "")
    c, d = s.count(","), s.count(".")
    if c and d:
        s = s.replace(".", "").replace(",", ".") if s.rfind(",") > s.rfind(".") else s.replace(",", "")
    elif c == 1:
        s = s.replace(",", ".")
    elif c > 1:
        s = s.replace(",", "")
    elif d > 1:
        s = s.replace(".", "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) <= Decimal("99999999.9999") else None


def py_date(t):
    if t is None:
        return None
    if re.fullmatch(r"[0-9]{8}", t):
        y, m, d = t[:4], t[4:6], t[6:]
    else:
        u = t.replace("-", ".").replace("/", ".")
        if re.match(r"[0-9]{4}\.[0-9]{2}\.[0-9]{2}", u):
            y, m, d = u[:4], u[5:7], u[8:10]
        else:
            mm = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", u)
            if not mm:
                return None
            d, m, y = mm.groups()
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def py_email(e):
    if e is None:
        return None
    return re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", e) is not None


CHECKED = {
    "client": [("client_name", "t"), ("street", "t"), ("address", "t"), ("city", "t"), ("postal_code", "t"),
               ("vat_rate_percent", "n"), ("phone", "t"), ("email", "t"), ("nip", "t")],
    "project": [("project_name", "t"), ("start_date", "d"), ("end_date", "d"), ("client_name", "t")],
    "employee": [("first_name", "t"), ("last_name", "t"), ("email", "t"), ("phone_number", "t"), ("pesel", "t"),
                 ("department", "t"), ("position", "t"), ("salary_per_hour", "n"), ("start_date", "d")],
    "work": [("date", "d"), ("pesel", "t"), ("project_name", "t"), ("hours_worked", "n")],
}


def _missing(feed, rows):
    out = []
    for r in rows:
        for c, kind in CHECKED[feed]:
            v = r[c]
            if v is None or v == "":
                out.append(f"{c}=" + (v or ""))
            elif kind == "n" and py_number(v) is None:
                out.append(f"{c}={v}")
            elif kind == "d" and py_date(v) is None:
                out.append(f"{c}={v}")
    return out


class Loop:
    def __init__(self, manifest, departments, feeds):
        self.manifest = sorted(manifest, key=lambda b: (b["run_at"], b["batch_id"]))
        self.dept_names = {d["name"] for d in departments}
        self.dept_id = {}
        for d in departments:
            self.dept_id[d["name"]] = min(d["id"], self.dept_id.get(d["name"], d["id"]))
        self.files = {f: defaultdict(dict) for f in FEEDS}
        for f in FEEDS:
            for r in feeds[f]:
                self.files[f][r["batch_id"]][r["line_id"]] = r
        self.clients, self.projects, self.employees, self.work = [], [], [], []
        self.work_keys = set()
        self.status, self.errors, self.loads = [], [], []
        self.dropped = {}

    # ---------------------------------------------------------------- rules
    def rules(self, feed, b, rows):
        n = lambda r, c: py_number(r[c])
        d = lambda r, c: py_date(r[c])
        if feed == "client":
            yield "clients_empty", (["no rows"] if not rows else [])
            yield "feed_missing_values", _missing(feed, rows)
            nips = defaultdict(int)
            for r in rows:
                if r["nip"] is not None:
                    nips[r["nip"]] += 1
            yield "clients_duplicate_nip", [r["client_name"] or "" for r in rows if r["nip"] is not None and nips[r["nip"]] > 1]
            yield "clients_vat_out_of_range", [r["client_name"] or "" for r in rows if n(r, "vat_rate_percent") is not None and not (0 <= n(r, "vat_rate_percent") <= 100)]
            yield "clients_invalid_email", [r["client_name"] or "" for r in rows if r["email"] is not None and not py_email(r["email"])]
        elif feed == "project":
            yield "projects_empty", (["no rows"] if not rows else [])
            yield "feed_missing_values", _missing(feed, rows)
            bad = []
            for r in rows:
                s, e = d(r, "start_date"), d(r, "end_date")
                if s is not None and e is not None and (s > e or dt.datetime.combine(s, dt.time()) < b["run_at"]):
                    bad.append(r["project_name"] or "")
            yield "projects_bad_date_range", bad
            names = defaultdict(int)
            for c in self.clients:
                names[c["client_name"]] += 1
            yield "projects_unknown_client", [r["project_name"] or "" for r in rows if r["client_name"] is not None and names[r["client_name"]] == 0]
            pn = defaultdict(int)
            for r in rows:
                if r["project_name"] is not None:
                    pn[r["project_name"]] += 1
            yield "projects_duplicate_name", [k for k, v in pn.items() if v > 1]
            yield "ambiguous_lookups", [r["client_name"] for r in rows if r["client_name"] is not None and names[r["client_name"]] >= 2]
        elif feed == "employee":
            yield "employees_empty", (["no rows"] if not rows else [])
            yield "feed_missing_values", _missing(feed, rows)
            yield "employees_ragged_lines", [r["pesel"] or "" for r in rows if r["extra_field"] is not None]
            pc = defaultdict(int)
            for r in rows:
                if r["pesel"] is not None:
                    pc[r["pesel"]] += 1
            yield "employees_duplicate_pesel", [k for k, v in pc.items() if v > 1]
            yield "employees_unknown_department", [
                f"{r['first_name'] or ''} {r['last_name'] or ''}" for r in rows
                if r["department"] is not None and r["department"] not in self.dept_names
            ]
        else:
            yield "work_empty", (["no rows"] if not rows else [])
            yield "feed_missing_values", _missing(feed, rows)
            present = {r["pesel"] for r in rows}
            yield "work_missing_employees", [f"{e['first_name']} {e['last_name']}" for e in self.employees if e["pesel"] not in present]
            days = defaultdict(int)
            for r in rows:
                if r["pesel"] is not None and d(r, "date") is not None:
                    days[(r["pesel"], d(r, "date"))] += 1
            yield "work_duplicate_days", [f"{k[1].isoformat()} {k[0]}" for k, v in days.items() if v > 1]
            yield "work_future_days", [r["date"] for r in rows if d(r, "date") is not None and d(r, "date") > b["run_at"].date()]
            yield "work_outside_period", [r["date"] for r in rows if d(r, "date") is not None and d(r, "date").strftime("%Y%m") != b["period"]]
            dates = {d(r, "date") for r in rows if d(r, "date") is not None}
            months = {x.strftime("%Y%m") for x in dates}
            yield "work_mixed_months", ([x.isoformat() for x in dates] if len(months) > 1 else [])
            prj = defaultdict(int)
            for p in self.projects:
                prj[p["project_name"]] += 1
            yield "work_unknown_project", [r["project_name"] for r in rows if r["project_name"] is not None and prj[r["project_name"]] == 0]
            yield "work_excess_hours", [r["hours_worked"] for r in rows if n(r, "hours_worked") is not None and n(r, "hours_worked") > 24]
            emp = defaultdict(int)
            for e in self.employees:
                emp[e["pesel"]] += 1
            amb = [r["pesel"] for r in rows if r["pesel"] is not None and emp[r["pesel"]] >= 2]
            amb += [r["project_name"] for r in rows if r["project_name"] is not None and prj[r["project_name"]] >= 2]
            yield "ambiguous_lookups", amb

    # ----------------------------------------------------------------- loads
    def load(self, feed, b, rows):
        bid = b["batch_id"]
        added = []
        rows = sorted(rows, key=lambda r: r["line_id"])
        if feed == "client":
            keys = {(c["nip"], c["client_name"]) for c in self.clients}
            for r in rows:
                k = (r["nip"], r["client_name"])
                if k not in keys:
                    keys.add(k)
                    row = {c: r[c] for c in ("client_name", "street", "address", "city", "postal_code", "phone", "email", "nip")}
                    row.update(vat_rate_percent=py_number(r["vat_rate_percent"]), batch_id=bid, id=len(self.clients) + 1)
                    self.clients.append(row)
                    added.append(r["client_name"])
        elif feed == "project":
            keys = {(p["project_name"], p["client_id"]) for p in self.projects}
            for r in rows:
                owner = [c for c in self.clients if c["client_name"] == r["client_name"]][0]
                k = (r["project_name"], owner["id"])
                if k not in keys:
                    keys.add(k)
                    desc = r["description"]
                    if desc is None or desc.strip(" \t\n\r\f\v") == "":
                        desc = "No description"
                    self.projects.append(dict(
                        id=len(self.projects) + 1, project_name=r["project_name"], description=desc,
                        start_date=py_date(r["start_date"]), end_date=py_date(r["end_date"]),
                        client_id=owner["id"], client_name=r["client_name"], batch_id=bid,
                    ))
                    added.append(r["project_name"])
        elif feed == "employee":
            keys = {(e["pesel"], e["first_name"], e["last_name"]) for e in self.employees}
            for r in rows:
                k = (r["pesel"], r["first_name"], r["last_name"])
                if k not in keys:
                    keys.add(k)
                    row = {c: r[c] for c in ("first_name", "last_name", "email", "phone_number", "pesel", "position")}
                    row.update(
                        id=len(self.employees) + 1, department_id=self.dept_id[r["department"]],
                        salary_per_hour=py_number(r["salary_per_hour"]), employment_date=py_date(r["start_date"]), batch_id=bid,
                    )
                    self.employees.append(row)
                    added.append(r["pesel"])
        else:
            emp = {e["pesel"]: e for e in self.employees}
            prj = {p["project_name"]: p for p in self.projects}
            dropped = 0
            for r in rows:
                e = emp.get(r["pesel"])
                if e is None:
                    dropped += 1
                    continue
                p = prj[r["project_name"]]
                day = py_date(r["date"])
                k = (e["id"], day, p["id"])
                if k not in self.work_keys:
                    self.work_keys.add(k)
                    self.work.append(dict(
                        id=len(self.work) + 1, employee_id=e["id"], pesel=r["pesel"], project_id=p["id"],
                        project_name=r["project_name"], date=day, hours_worked=py_number(r["hours_worked"]), batch_id=bid,
                    ))
                    added.append((day.isoformat(), r["pesel"]))
            self.dropped[bid] = dropped
        return added

    def run(self):
        for b in self.manifest:
            ok = True
            for feed in FEEDS:
                if not ok:
                    self.status.append((b["batch_id"], feed, "skipped", None, None, 0))
                    continue
                rows = list(self.files[feed].get(b["batch_id"], {}).values())
                failed = None
                for rule, offenders in self.rules(feed, b, rows):
                    if offenders:
                        failed = (rule, offenders)
                        break
                if failed:
                    ok = False
                    self.status.append((b["batch_id"], feed, "refused", failed[0], len(failed[1]), 0))
                    self.errors.append((b["batch_id"], feed, failed[0], sorted(x[:300] for x in failed[1])))
                else:
                    added = self.load(feed, b, rows)
                    self.status.append((b["batch_id"], feed, "loaded", None, None, len(added)))
                    if feed == "work":
                        labels = [f"{a} {p}" for a, p in added]
                        distinct = len({a for a, _ in added})
                    else:
                        labels = list(added)
                        distinct = len(set(added))
                    self.loads.append((b["batch_id"], feed, len(added), distinct, sorted(labels)))
        return self

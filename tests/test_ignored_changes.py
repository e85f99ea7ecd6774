"""Attribute changes that insert-only loads ignore, checked against a plain loop."""


from tests.batch_loop import FEEDS, Loop, py_date, py_number
from tests.conftest import data_dir
from timeledger import jobs
from timeledger.sources.landing import Landing

CLIENT_COLS = [("street", None), ("address", None), ("city", None), ("postal_code", None),
               ("vat_rate_percent", py_number), ("phone", None), ("email", None)]
EMPLOYEE_COLS = [("email", None), ("phone_number", None), ("department", None), ("position", None),
                 ("salary_per_hour", py_number), ("start_date", py_date)]


def _expected(loop, files):
    order = [b["batch_id"] for b in loop.manifest]
    pos = {b: i for i, b in enumerate(order)}
    loaded = {(b, f) for b, f, outcome, *_ in loop.status if outcome == "loaded"}
    dept_name = {}
    for name, i in loop.dept_id.items():
        dept_name.setdefault(i, name)
    state = {
        "client": {(c["nip"], c["client_name"]): c for c in loop.clients},
        "employee": {(e["pesel"], e["first_name"], e["last_name"]): dict(e, department=dept_name[e["department_id"]], start_date=e["employment_date"]) for e in loop.employees},
    }
    out = {}
    for feed, cols, keyf, text in (
        ("client", CLIENT_COLS, lambda r: (r["nip"], r["client_name"]), lambda k: f"{k[0]} {k[1]}"),
        ("employee", EMPLOYEE_COLS, lambda r: (r["pesel"], r["first_name"], r["last_name"]), lambda k: " ".join(k)),
    ):
        firsts, latest = {}, {}
        for b in order:
            if (b, feed) not in loaded:
                continue
            for r in files[feed].get(b, {}).values():
                k = keyf(r)
                rec = state[feed].get(k)
                if rec is None or pos[rec["batch_id"]] > pos[b]:
                    continue
                for c, parse in cols:
                    latest[(k, c)] = r[c]
                    if pos[rec["batch_id"]] < pos[b]:
                        new = parse(r[c]) if parse else r[c]
                        if new != rec[c]:
                            firsts.setdefault((k, c), b)
        for (k, c), b in firsts.items():
            out[(feed, text(k), c)] = (b, latest[(k, c)])
    return out


def test_ignored_attribute_changes(spark):
    folder = data_dir("sf0.001")
    landing = Landing.from_folder(spark, folder)
    rows = lambda df: [r.asDict() for r in df.collect()]
    loop = Loop(rows(landing.manifest), rows(landing.departments), {f: rows(landing.feeds[f]) for f in FEEDS}).run()
    want = _expected(loop, loop.files)
    got = {(r.feed, r.key_text, r.column_name): (r.first_batch_id, r.latest_value) for r in jobs.ignored_attribute_changes(spark, folder).collect()}
    assert want, "the data should carry ignored changes"
    assert got == want

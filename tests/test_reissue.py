"""Outdated month reports against a plain recomputation for each request."""

from collections import defaultdict

from tests.conftest import data_dir
from timeledger import jobs
from timeledger.sources.landing import read_lookup


def test_outdated_requests_equal_a_plain_recomputation(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "reports")
    t = {name: rows.collect() for name, rows in jobs._tables(spark, folder).items()}
    run_at = {r.batch_id: r.run_at for r in read_lookup(spark, folder, "feed_batches").collect()}
    people = {e.id: e for e in t["employees"]}
    ends = defaultdict(list)
    for p in t["projects"]:
        ends[p.project_name].append(p.end_date)

    def entries(month, until):
        found = defaultdict(lambda: [0, 0])
        for w in t["month_work"]:
            active = any(f"{end:%Y%m}" >= month for end in ends[w.project_name])
            if f"{w.date:%Y%m}" == month and active and (until is None or run_at[w.batch_id] <= until):
                entry = found[w.project_name, w.pesel]
                entry[0] += w.hours_worked
                entry[1] += w.hours_worked * people[w.employee_id].salary_per_hour
        return found

    answers = {r.request_id: r for r in jobs.generate_requested_reports(spark, folder).collect()}
    wanted = {}
    for q in read_lookup(spark, folder, "report_requests").collect():
        if answers[q.request_id].status == "ok":
            month = answers[q.request_id].report_month
            then, now = entries(month, q.requested_at), entries(month, None)
            if any(k not in then or then[k][0] != v[0] for k, v in now.items()):
                total = lambda e, i: sum(v[i] for v in e.values())
                wanted[q.request_id] = (month, q.requested_at, len(then), len(now), total(then, 0), total(now, 0), total(then, 1), total(now, 1))
    found = jobs.reissue_outdated_reports(spark, folder, out).collect()
    assert wanted and {r.request_id: tuple(r)[1:] for r in found} == wanted and len(found) == len(wanted)
    months = {str(r.report_month) for r in spark.read.text(out).select("report_month").distinct().collect()}
    assert months == {v[0] for v in wanted.values()}

"""Running the ingest job against a persistent warehouse, with resume.

``run_ingest`` ingests every batch of the manifest that the warehouse has not
completed. All its results, refusal alerts and monthly hours included, become
visible together when the run is committed. After a stop at any point, running
it again finishes with exactly the tables of one uninterrupted run, and running
it once more changes nothing. If it runs again in the same session on the same
input, it goes on from the last stage that the stopped run finished.

What a batch loads depends on those before it. If a batch turns up before finished
ones, or more of a finished batch has landed, all batches from there on run again and
replace their earlier results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.operators.broadcast import release_checked
from timeledger.plans.analytics import project_month_partials, refusal_alerts
from timeledger.plans.ingest import IngestOptions, plan_ingest
from timeledger.plans.lines import run_order
from timeledger.plans.workspace import Workspace, run_concurrently
from timeledger.schemas import CLIENTS_COLUMNS, EMPLOYEES_COLUMNS, MONTH_WORK_COLUMNS, PROJECTS_COLUMNS
from timeledger.sources.landing import Landing
from timeledger.sources.warehouse import Warehouse, new_run_id

TYPED = {
    "clients": CLIENTS_COLUMNS,
    "projects": PROJECTS_COLUMNS,
    "employees": EMPLOYEES_COLUMNS,
    "month_work": MONTH_WORK_COLUMNS,
}
STATUS_COLUMNS = ("batch_id", "feed", "outcome", "rule", "offenders", "rows_added")
STATUS = "batch_id long, feed string, outcome string, rule string, offenders long, rows_added long"
WRITE_ORDER = (
    "clients", "projects", "employees", "month_work", "dropped_work_lines",
    "error_log", "error_details", "load_log", "load_details", "refusal_alerts", "project_month_partials", "landed_sizes", "ingest_status",
)


@dataclass
class StoppedRun:
    """What a run that did not end well worked on, and the stages it finished."""

    landing: Landing
    files: list[tuple]
    settings: tuple
    workspace: Workspace

    def goes_on(self, landing: Landing, files: list[tuple], settings: tuple) -> bool:
        mine, theirs = _inputs(self.landing), _inputs(landing)
        same = self.settings == settings and self.files == files and mine.keys() == theirs.keys()
        return same and all(rows.sameSemantics(theirs[name]) for name, rows in mine.items())


#: By session and warehouse folder.
_STOPPED: dict[tuple[str, str], StoppedRun] = {}


def _inputs(landing: Landing) -> dict[str, DataFrame]:
    faults = {f"faults {feed}": rows for feed, rows in landing.faults.items()}
    return {"manifest": landing.manifest, "departments": landing.departments, **landing.feeds, **faults}


class IngestStopped(RuntimeError):
    """Raised when a run is told to stop after a step (used to exercise resume)."""


def landed_sizes(feeds: dict[str, DataFrame], faults: dict[str, DataFrame]) -> DataFrame:
    """Per batch the number of lines and faults that have landed; it grows with each file."""
    parts = [rows.select("batch_id") for rows in (*feeds.values(), *faults.values())]
    return reduce(DataFrame.union, parts).groupBy("batch_id").agg(F.count("*").alias("size"))


def grown_batches(warehouse: Warehouse, landing: Landing) -> set[int]:
    """Finished batches of which more has landed since they ran."""
    before = warehouse.read("landed_sizes")
    if before is None:
        return set()
    now = landed_sizes(landing.feeds, landing.faults).withColumnRenamed("size", "now")
    finished = warehouse.read("ingest_status").select("batch_id").distinct()
    grown = finished.join(before, "batch_id", "left").join(now, "batch_id").where(~F.col("size").eqNullSafe(F.col("now")))
    return {r.batch_id for r in grown.select("batch_id").collect()}  # at most one per delivery


def run_ingest(spark: SparkSession, landing: Landing, warehouse_root: str, options: IngestOptions | None = None, stop_after: str | None = None, reopen: bool = False) -> DataFrame:
    """Ingest the manifest's unfinished batches into the warehouse; return all status rows.

    With ``reopen`` finished batches run again if more of them has landed, which takes
    landing tables that hold each line once.
    """
    wh = Warehouse(spark, warehouse_root)
    done = wh.read("ingest_status")
    manifest, existing, replaced = landing.manifest, None, set()
    if done is not None:
        finished = {r.batch_id for r in done.select("batch_id").distinct().collect()}
        again = grown_batches(wh, landing) if reopen else set()
        order = [r.batch_id for r in run_order(manifest).orderBy("seq").select("batch_id").collect()]
        start = next((i for i, batch in enumerate(order) if batch not in finished or batch in again), len(order))
        if start == len(order):
            return done.select(*STATUS_COLUMNS)
        replaced = finished.intersection(order[start:])
        manifest = manifest.where(F.col("batch_id").isin(*order[start:]))
        kept = ~F.col("batch_id").isin(*replaced) if replaced else F.lit(True)
        existing = {table: wh.read(table).where(kept) for table in TYPED}
    elif manifest.isEmpty():
        return spark.createDataFrame([], STATUS)
    run = new_run_id()
    landing = replace(landing, manifest=manifest)
    settings = (options or IngestOptions(), landing.distinct, wh.committed_runs(), replaced)
    ws = _workspace(wh, run, landing, settings)
    try:
        result = plan_ingest(landing, ws, existing, options, keep_outputs=False)
        outputs = {t: result.new_rows[t].select(*cols) for t, cols in TYPED.items()}
        outputs.update(
            error_log=result.error_log, error_details=result.error_details,
            load_log=result.load_log, load_details=result.load_details, ingest_status=result.status,
            dropped_work_lines=result.extra["dropped_work_lines"],
            refusal_alerts=refusal_alerts(result.error_log, result.error_details),
            project_month_partials=project_month_partials(result.new_rows["month_work"]),
            landed_sizes=landed_sizes(result.state.lines, {f: rows.join(F.broadcast(result.state.order.select("batch_id")), "batch_id", "left_semi") for f, rows in landing.faults.items()}),
        )
        if stop_after is None:
            run_concurrently({t: (lambda t=t: wh.write(t, outputs[t], run)) for t in WRITE_ORDER})
        else:
            for table in WRITE_ORDER:
                wh.write(table, outputs[table], run)
                if stop_after == table:
                    raise IngestStopped(f"stopped after writing {table}")
        wh.commit(run, replaced)
    except Exception:
        _STOPPED[_place(wh)] = StoppedRun(landing, wh.file_versions(_inputs(landing).values()), settings, ws)
        raise
    finally:
        release_checked()
    ws.remove()
    return wh.read("ingest_status").select(*STATUS_COLUMNS)


def _place(wh: Warehouse) -> tuple[str, str]:
    return wh.spark.sparkContext.applicationId, wh.root


def _workspace(wh: Warehouse, run: str, landing: Landing, settings: tuple) -> Workspace:
    """The workspace of the run that stopped last, if this one has the same work to do, or a new one."""
    stopped = _STOPPED.pop(_place(wh), None)
    if stopped and stopped.goes_on(landing, wh.file_versions(_inputs(landing).values()), settings):
        return stopped.workspace
    if stopped:
        stopped.workspace.remove()
    return Workspace(wh.spark, f"{wh.root}/_runs/{run}", name="run")


def warehouse_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """Every warehouse table, as far as finished runs filled it."""
    wh = Warehouse(spark, warehouse_root)
    found = {table: wh.read(table) for table in WRITE_ORDER}
    return {table: rows for table, rows in found.items() if rows is not None}

"""A stopped ingest resumes to the tables of one uninterrupted run; streaming equals batch."""

import uuid

import pytest
from tests.conftest import data_dir
from timeledger.plans.runner import IngestStopped, run_ingest, warehouse_tables
from timeledger.plans.workspace import Workspace
from timeledger.sources.landing import Landing
from timeledger.session import checkpoint_root
from timeledger.sources.warehouse import Warehouse


def _first_batches(spark, n):
    """The first ``n`` deliveries of the sf0.001 tables, as a small landing."""
    full = Landing.from_folder(spark, data_dir("sf0.001"))
    keep = full.manifest.orderBy("run_at", "batch_id").limit(n)
    return Landing(keep, full.departments, full.feeds), keep


def _snapshot(spark, root):
    out = {}
    for name, df in warehouse_tables(spark, root).items():
        out[name] = sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())
    return out


def _fresh(spark, name):
    """A new warehouse folder under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:10]}"


@pytest.fixture(scope="module")
def landing(spark):
    return _first_batches(spark, 14)


@pytest.fixture(scope="module")
def clean(spark, landing):
    root = _fresh(spark, "clean")
    run_ingest(spark, landing[0], root)
    return _snapshot(spark, root)


@pytest.mark.parametrize("stop_after", ["clients", "month_work", "ingest_status"])
def test_resume_after_stop(spark, landing, clean, stop_after):
    root = _fresh(spark, f"stop-{stop_after}")
    with pytest.raises(IngestStopped):
        run_ingest(spark, landing[0], root, stop_after=stop_after)
    run_ingest(spark, landing[0], root)
    assert _snapshot(spark, root) == clean


def test_a_run_started_again_goes_on_from_finished_stages(spark, landing, clean, monkeypatch):
    root, saved = _fresh(spark, "go-on"), []
    save = Workspace.save
    monkeypatch.setattr(Workspace, "save", lambda self, name, *rest: saved.append(name) or save(self, name, *rest))
    with pytest.raises(IngestStopped):
        run_ingest(spark, landing[0], root, stop_after="clients")
    assert "lines_work" in saved and "numbered_month_work" in saved
    saved.clear()
    run_ingest(spark, landing[0], root)
    assert not saved and _snapshot(spark, root) == clean


def test_a_run_started_again_on_other_input_starts_over(spark, landing, clean):
    root, (full, manifest) = _fresh(spark, "other-input"), landing
    first = manifest.orderBy("run_at", "batch_id").limit(6)
    with pytest.raises(IngestStopped):
        run_ingest(spark, Landing(first, full.departments, full.feeds), root, stop_after="clients")
    run_ingest(spark, full, root)
    assert _snapshot(spark, root) == clean


def test_stored_load_details_hold_their_labels(spark, landing):
    """Warehouses written earlier keep labels as text, so later runs have to as well."""
    root = _fresh(spark, "labels")
    run_ingest(spark, landing[0], root)
    assert set(Warehouse(spark, root).read("load_details").columns) == {"log_id", "batch_id", "feed", "label"}


def test_rerun_changes_nothing(spark, landing, clean):
    root = _fresh(spark, "rerun")
    run_ingest(spark, landing[0], root)
    run_ingest(spark, landing[0], root)
    assert _snapshot(spark, root) == clean


def test_incremental_runs_equal_one_run(spark, landing, clean):
    root = _fresh(spark, "incremental")
    full, manifest = landing
    first = manifest.orderBy("run_at", "batch_id").limit(6)
    run_ingest(spark, Landing(first, full.departments, full.feeds), root)
    run_ingest(spark, full, root)
    assert _snapshot(spark, root) == clean


def test_partly_written_status_counts_for_nothing(spark, landing, clean):
    """A run that ended inside its status write left the rows of some batches."""
    root = _fresh(spark, "partial")
    warehouse = Warehouse(spark, root)
    status = spark.createDataFrame([(r.batch_id, "client", "loaded", None, None, 1) for r in landing[1].tail(3)], "batch_id long, feed string, outcome string, rule string, offenders long, rows_added long")
    warehouse.write("ingest_status", status, "rstopped")
    assert warehouse.read("ingest_status") is None
    run_ingest(spark, landing[0], root)
    assert _snapshot(spark, root) == clean

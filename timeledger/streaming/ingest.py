"""Continuous ingest: batches are handled as they arrive.

Each call lands what is new, first the manifest, then the four feeds
(deduplicated by ``line_id``), and runs the same ingest job as the batch path
over the batches that the warehouse has not finished. Files may arrive after
their manifest row: a batch waits until every feed has a line of it. Batches are
sent in run order, so once a later one has begun to land, a file still missing
counts as empty, and the batch runs without it. If more of a finished batch lands
after all, it runs again, and so do the batches after it.

The ingest commits a batch's tables, refusal alerts and monthly hours together,
so a restart after a crash neither loses nor repeats any of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeledger.plans.ingest import IngestOptions
from timeledger.plans.runner import STATUS_COLUMNS, run_ingest
from timeledger.schemas import FEED_SPECS, FEEDS, LOOKUPS
from timeledger.sources.landing import Landing, read_lookup
from timeledger.sources.warehouse import Warehouse
from timeledger.streaming.landing import feed_stream, land_deduplicated, land_stream, manifest_stream


def _landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/landing/{name}"


def project_month_hours(partials: DataFrame) -> DataFrame:
    """Running totals from the per-batch partials."""
    return partials.groupBy("project_name", "month").agg(
        F.sum("hours_worked").cast("decimal(22,4)").alias("hours_worked"), F.sum("rows").cast("long").alias("rows")
    )


def landed_batches(manifest: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """The manifest's batches with lines in every feed, and those before one that has lines."""
    wanted = F.broadcast(manifest.select("batch_id"))  # one row per delivery
    seen = [lines.join(wanted, "batch_id", "left_semi").select("batch_id").distinct() for lines in feeds.values()]
    files = reduce(DataFrame.union, seen).groupBy("batch_id").agg(F.count("*").alias("files"))
    later = Window.orderBy("run_at", "batch_id").rowsBetween(1, Window.unboundedFollowing)
    known = manifest.join(files, "batch_id", "left").withColumn("later_files", F.max("files").over(later))
    return known.where((F.col("files") == len(feeds)) | F.col("later_files").isNotNull()).select(*manifest.columns)


def stream_ingest(spark: SparkSession, landing_folder: str, root: str, options: IngestOptions | None = None, last_delivery_complete: bool = False) -> DataFrame:
    """Land what has arrived, then ingest every batch that is there and not finished.

    Runs all available input to completion and returns the warehouse's status
    rows. ``root`` holds the landing tables, the warehouse and the stream
    checkpoints; starting again with the same ``root`` continues. With
    ``last_delivery_complete`` the last batch does not wait for missing files.
    """
    land_stream(manifest_stream(spark, landing_folder), _landing_path(root, "feed_batches"), f"{root}/_streams/feed_batches")
    manifest = spark.read.schema(LOOKUPS["feed_batches"]).parquet(_landing_path(root, "feed_batches")).dropDuplicates(["batch_id"])
    feeds = {}
    for feed in FEEDS:
        spec = FEED_SPECS[feed]
        land_deduplicated(spark, feed_stream(spark, landing_folder, feed), _landing_path(root, spec.table), f"{root}/_streams/{spec.table}")
        feeds[feed] = spark.read.schema(spec.schema).parquet(_landing_path(root, spec.table))
    arrived = manifest
    if not last_delivery_complete:
        done, arrived = Warehouse(spark, root).read("ingest_status"), landed_batches(manifest, feeds)
        if done is not None:
            arrived = manifest.join(F.broadcast(arrived.select("batch_id").union(done.select("batch_id")).distinct()), "batch_id", "left_semi")
    status = run_ingest(spark, Landing(arrived, read_lookup(spark, landing_folder, "departments"), feeds, distinct=True), root, options, reopen=True)
    return status.select(*STATUS_COLUMNS)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).read("refusal_alerts").select("batch_id", "feed", "rule", "offenders", "logged_at", "sample")


def read_project_month_hours(spark: SparkSession, root: str) -> DataFrame:
    return project_month_hours(Warehouse(spark, root).read("project_month_partials"))

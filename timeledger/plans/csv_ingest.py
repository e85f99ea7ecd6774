"""From delivered CSV files to loaded, audited tables in a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.operators.seeds import missing_departments, missing_report_versions, seed_table
from timeledger.plans.runner import run_ingest
from timeledger.schemas import DEPARTMENTS, FEED_SPECS, FEEDS, REPORT_SCHEMAS
from timeledger.sources.csv import EXTRA, land_deliveries
from timeledger.sources.landing import Landing


def delivery_faults(lines: DataFrame, quarantine: DataFrame, feed: str) -> DataFrame:
    """Files that could not be read, then lines with fields beyond their header."""
    offender = lambda pos, rule, detail: ("batch_id", F.lit(feed).alias("feed"), F.lit(pos).alias("pos"), F.lit(rule).alias("rule"), F.substring(detail, 1, 300).alias("detail"))
    rejected = quarantine.where(F.col("feed") == feed).select(*offender(-1, "rejected_file", "rejected"))
    return rejected.union(lines.where((F.col("feed") == feed) & F.col(EXTRA).isNotNull()).select(*offender(0, "ragged_line", EXTRA)))


def seeded_departments(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's departments; it and the report versions are seeded on first use."""
    for table, schema, missing in (("report_schemas", REPORT_SCHEMAS, missing_report_versions), ("departments", DEPARTMENTS, missing_departments)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/{table}")
        stored = seed_table(spark, f"{root}/{table}", missing)
    return stored


def csv_landing(lines: DataFrame, quarantine: DataFrame, manifest: DataFrame, departments: DataFrame) -> Landing:
    """Landed CSV lines and what was wrong with their files, as inputs of the ingest."""
    feeds = {f: lines.where(F.col("feed") == f).select("line_id", "batch_id", *FEED_SPECS[f].text_columns) for f in FEEDS}
    return Landing(manifest, departments, feeds, {f: delivery_faults(lines, quarantine, f) for f in FEEDS})


def with_delivered(status: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the numbers of ``files`` and ``lines`` delivered to the ingest's status rows."""
    count = lambda rows, name: rows.groupBy("batch_id", "feed").agg(F.count("*").alias(name))
    counted = status.join(count(files, "files"), ["batch_id", "feed"], "left").join(count(lines, "lines"), ["batch_id", "feed"], "left")
    return counted.select("batch_id", "feed", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("files", "lines")), "outcome", "rule", "offenders", "rows_added")


def ingest_deliveries(files: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Land the files, seed the lookups and ingest every batch of the manifest into ``root``.

    Returns one row per batch and feed: ``files`` and ``lines`` delivered, and the ingest's
    ``outcome``, ``rule``, ``offenders`` and ``rows_added``. Files of other batches are landed only.
    """
    spark = files.sparkSession
    lines = land_deliveries(files, f"{root}/landing")
    landing = csv_landing(lines, spark.read.parquet(f"{root}/landing/quarantine"), manifest, seeded_departments(spark, root))
    return with_delivered(run_ingest(spark, landing, root), files, lines)

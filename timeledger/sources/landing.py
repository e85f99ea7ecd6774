"""Reading landed feeds and lookups with their declared schemas.

A landing folder holds one Parquet table per feed (``client_feed``,
``project_feed``, ``employee_feed``, ``work_feed``) plus the delivery manifest
(``feed_batches``), ``departments``, ``report_schemas`` and ``report_requests``.
Columns are bound by name against the declared schema, so a file that orders
its columns differently still reads correctly and types are never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.schemas import FEED_SPECS, FEEDS, LOOKUPS


def _table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one landed feed as all-text columns plus ``line_id`` and ``batch_id``."""
    spec = FEED_SPECS[feed]
    df = spark.read.schema(spec.schema).parquet(_table_path(folder, spec.table))
    return df.select(*spec.schema.fieldNames())


def read_lookup(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = LOOKUPS[table]
    return spark.read.schema(schema).parquet(_table_path(folder, table)).select(*schema.fieldNames())


def distinct_lines(feed_rows: DataFrame) -> DataFrame:
    """One row per delivered line: redelivered copies share ``line_id`` and every value.

    Copies are rare, so combining on the map side buys nothing; hash
    partitioning on ``line_id`` first lets the whole deduplication run after
    the one shuffle, in as many tasks as there are shuffle partitions.
    """
    return feed_rows.repartition("line_id").dropDuplicates(["line_id"])


@dataclass
class Landing:
    """The landed inputs of the ingest job.

    ``faults`` holds what landing itself found wrong, per feed, as offenders that
    precede those of the rules: ``batch_id``, ``feed``, ``pos`` (below 1), ``rule``, ``detail``.
    ``distinct`` says that the feeds hold no redelivered copies of lines.
    """

    manifest: DataFrame
    departments: DataFrame
    feeds: dict[str, DataFrame]
    faults: dict[str, DataFrame] = field(default_factory=dict)
    distinct: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        return cls(
            manifest=read_lookup(spark, folder, "feed_batches"),
            departments=read_lookup(spark, folder, "departments"),
            feeds={f: read_feed(spark, folder, f) for f in FEEDS},
        )


def landing_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct lines and redelivered copies per feed and batch file."""
    parts = []
    for feed in FEEDS:
        rows = read_feed(spark, folder, feed)
        parts.append(
            rows.groupBy("batch_id")
            .agg(F.count("*").alias("rows"), F.count_distinct("line_id").alias("lines"))
            .select(F.lit(feed).alias("feed"), "batch_id", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Continuous ingest of CSV deliveries whose files may come long after their manifest row.

A batch runs as soon as its manifest row is there, with the files that have come. A file
that comes later opens its batch again, and the batches after it, whose outcome may
change with it. Whatever the order of arrival, the tables end as those of one run over
everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.plans.csv_ingest import csv_landing, seeded_departments, with_delivered
from timeledger.plans.runner import run_ingest
from timeledger.schemas import MANIFEST
from timeledger.sources.csv import LINE_COLUMNS, parse_files
from timeledger.streaming.landing import land_stream, table_stream

FILES = "file_id long, batch_id long, feed string, content string, arrived_at timestamp_ntz"
ARRIVALS = "file_id long, batch_id long, feed string, arrived_at timestamp_ntz"
LINES = "feed string, batch_id long, file_id long, line_no long, rejected string, " + ", ".join(f"`{c}` string" for c in LINE_COLUMNS) + ", line_id long"


def _land_files(root: str):
    """Land the lines of files that are new, then note every arrival.

    One task parses a file and writes it as one piece, so after a stop a file has landed
    whole or not at all, and is not landed twice.
    """

    def land(files: DataFrame, _: int) -> None:
        spark, path = files.sparkSession, f"{root}/landing/lines"
        lines = spark.read.schema(LINES).parquet(path)
        start = lines.agg(F.coalesce(F.max("line_id") + 1, F.lit(0))).first()[0]
        batches = [r.batch_id for r in files.select("batch_id").distinct().collect()]  # at most one per delivery
        known = lines.where(F.col("batch_id").isin(*batches)).select("file_id").distinct()
        new = files.dropDuplicates(["file_id"]).join(known, "file_id", "left_anti")
        parse_files(new).withColumn("line_id", F.monotonically_increasing_id() + start).write.mode("append").partitionBy("feed", "batch_id").parquet(path)
        files.drop("content").write.mode("append").parquet(f"{root}/landing/arrivals")

    return land


def stream_deliveries(spark: SparkSession, drop: str, root: str) -> DataFrame:
    """Take all that has arrived in the folder ``drop`` to the warehouse at ``root``.

    ``drop`` holds the manifest ``csv_batches`` and ``csv_files`` with a row for each time
    a file arrived. Returns one row per batch and feed as ``ingest_deliveries`` does, and
    ``late_files``, the number of files that first came after their batch's ``run_at``.
    Called again, it goes on where it stopped.
    """
    for table, schema in (("lines", LINES), ("arrivals", ARRIVALS)):
        empty = spark.createDataFrame([], schema).write.mode("append")
        (empty.partitionBy("feed", "batch_id") if table == "lines" else empty).parquet(f"{root}/landing/{table}")
    land_stream(table_stream(spark, drop, "csv_batches", MANIFEST), f"{root}/landing/csv_batches", f"{root}/_streams/csv_batches")
    files = table_stream(spark, drop, "csv_files", FILES)
    files.writeStream.foreachBatch(_land_files(root)).option("checkpointLocation", f"{root}/_streams/csv_files").trigger(availableNow=True).start().awaitTermination()

    manifest = spark.read.schema(MANIFEST).parquet(f"{root}/landing/csv_batches").dropDuplicates(["batch_id"])
    landed = spark.read.schema(LINES).parquet(f"{root}/landing/lines")
    lines = landed.where("rejected is null")
    landing = csv_landing(lines, landed.where("rejected is not null"), manifest, seeded_departments(spark, root))
    status = run_ingest(spark, landing, root, reopen=True)
    arrived = spark.read.schema(ARRIVALS).parquet(f"{root}/landing/arrivals").groupBy("file_id", "batch_id", "feed").agg(F.min("arrived_at").alias("first"))
    late = arrived.join(F.broadcast(manifest.select("batch_id", "run_at")), "batch_id").where("first > run_at").groupBy("batch_id", "feed").agg(F.count("*").alias("late_files"))
    return with_delivered(status, arrived, lines).join(late, ["batch_id", "feed"], "left").withColumn("late_files", F.coalesce("late_files", F.lit(0)))

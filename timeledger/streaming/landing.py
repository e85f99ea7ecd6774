"""Landing streams: feed lines arrive as files and are passed on once each.

A redelivered line carries the same ``line_id`` (and every value) as the original,
however late it arrives. What has landed already is looked up in the landing table
itself, which is partitioned by batch: only the batches that new lines belong to are
read, and no stream state grows with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.operators.broadcast import checked_broadcast, release_checked
from timeledger.operators.firsts import choose_among_repeats
from timeledger.schemas import FEED_SPECS, LOOKUPS
from timeledger.session import COMPACT


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, folder: str, table: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` landing in ``folder``.

    A table is either a folder ``<table>.parquet/`` of part files, or files
    ``<table>.parquet`` / ``<table>-*.parquet`` directly in ``folder``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    as_folder = f"{folder.rstrip('/')}/{table}.parquet"
    if _is_dir(spark, as_folder):
        return reader.parquet(as_folder)
    return reader.option("pathGlobFilter", f"{{{table}.parquet,{table}-*.parquet}}").parquet(folder)


def feed_stream(spark: SparkSession, folder: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    spec = FEED_SPECS[feed]
    return table_stream(spark, folder, spec.table, spec.schema, max_files_per_trigger)


def manifest_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "feed_batches", LOOKUPS["feed_batches"], max_files_per_trigger)


def land_deduplicated(spark: SparkSession, lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append each new line once to the Parquet landing table at ``out_path``.

    Runs every available file to completion (``availableNow``); started again
    with the same checkpoint it continues where it stopped. If it stopped while
    appending, the lines that are there already are not appended again.
    """

    def append(rows: DataFrame, _: int) -> None:
        append_new(rows, out_path, "line_id")

    lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table lacks, each once; rows of one key share their ``batch_id``."""
    rows.limit(0).write.mode("append").partitionBy("batch_id").parquet(path)  # the table may be new
    batches = [r.batch_id for r in rows.select("batch_id").distinct().collect()]  # at most one per delivery
    landed = rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("batch_id").isin(*batches) | F.col("batch_id").isNull())
    new = choose_among_repeats(rows, [key], lambda some: some.dropDuplicates([key]))
    if not landed.isEmpty():
        # Only keys are shuffled to find what is there already, which is little as a rule.
        known = rows.select(key).join(landed.select(key), key, "left_semi").distinct()
        new = new.join(checked_broadcast(known), key, "left_anti")
    new.select(*rows.columns).write.mode("append").options(**COMPACT).partitionBy("batch_id").parquet(path)
    release_checked()


def land_stream(rows: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append all rows that have arrived since the last call to a Parquet table."""
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_path)
    )
    query.awaitTermination()

"""The warehouse: typed and audit tables as Parquet, one folder per ingest run.

A run appends its rows under its own ``run=<id>`` folder of every table and then
creates one marker file. Readers see only runs with a marker, so a run that is
stopped at any point, even inside a write, leaves nothing that counts: started
again, it finishes with exactly the tables of one uninterrupted run.

Below the run, tables are partitioned by ``batch_id`` (``month_work`` by ``month``
first, so a month's report reads one month).

A run may replace batches of earlier runs, for example when a late file changes what a
batch and those after it load. Its marker then hides their old rows in the same moment.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.session import COMPACT

PARTITIONS = {"month_work": ["month", "batch_id"]}
# Tables with at most a few rows per batch and feed.
SMALL = {"error_log", "load_log", "ingest_status", "dropped_work_lines", "refusal_alerts", "landed_sizes"}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def file_versions(self, tables: Iterable[DataFrame]) -> list[tuple]:
        """The files that ``tables`` are read from, with their sizes and times of change."""
        uri = self.spark.sparkContext._jvm.java.net.URI
        found = []
        for name in sorted({name for rows in tables for name in rows.inputFiles()}):
            p, fs = self._fs(uri(name))
            status = fs.getFileStatus(p)
            found.append((name, status.getLen(), status.getModificationTime()))
        return found

    def committed_runs(self) -> list[str]:
        """Ids of the finished runs; their number is that of runs, not of rows."""
        p, fs = self._fs(f"{self.root}/_commits")
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def commit(self, run: str, replaced: Collection[int] = ()) -> None:
        """Make all that ``run`` wrote visible at once, and hide what earlier runs have of ``replaced`` batches."""
        if replaced:
            self._write_text(f"_replaced/{run}", json.dumps({"batches": sorted(replaced), "in": self.committed_runs()}))
        p, fs = self._fs(f"{self.root}/_commits/{run}")
        fs.createNewFile(p)

    def _write_text(self, name: str, text: str) -> None:
        p, fs = self._fs(f"{self.root}/{name}")
        out = fs.create(p, True)
        out.write(bytearray(text, "utf-8"))
        out.close()

    def _read_text(self, name: str) -> str | None:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _save_schema(self, table: str, run: str, schema: T.StructType) -> None:
        """Record what a run's table looks like, so that empty tables read back too."""
        self._write_text(f"_schemas/{run}/{table}.json", schema.json())

    def _schema(self, table: str, run: str) -> T.StructType | None:
        text = self._read_text(f"_schemas/{run}/{table}.json")
        return T.StructType.fromJson(json.loads(text)) if text else None

    def _hidden(self, runs: list[str]) -> dict[str, set[int]]:
        """Per run the batches that later runs replaced; as many as there were deliveries."""
        hidden: dict[str, set[int]] = {}
        for run in runs:
            if text := self._read_text(f"_replaced/{run}"):
                replaced = json.loads(text)
                for earlier in replaced["in"]:
                    hidden.setdefault(earlier, set()).update(replaced["batches"])
        return hidden

    def read(self, table: str) -> DataFrame | None:
        """The rows of all finished runs; None before the first one."""
        runs = self.committed_runs()
        schema = self._schema(table, runs[-1]) if runs else None
        if schema is None:
            return None
        rows = self.spark.read.schema(schema).parquet(self.path(table)).where(F.col("run").isin(runs))
        for run, batches in self._hidden(runs).items():
            rows = rows.where((F.col("run") != run) | ~F.col("batch_id").isin(*batches))
        return rows.drop("run")

    def write(self, table: str, df: DataFrame, run: str) -> None:
        """Append one run's rows; they count once the run is committed."""
        if table == "month_work":
            df = df.withColumn("month", F.date_format("date", "yyyyMM"))
        elif table in SMALL:
            # A handful of rows per batch: one file per batch partition.
            df = df.repartition("batch_id")
        df = df.withColumn("run", F.lit(run))
        df.write.mode("append").options(**COMPACT).partitionBy("run", *PARTITIONS.get(table, ["batch_id"])).parquet(self.path(table))
        self._save_schema(table, run, df.schema)


def new_run_id() -> str:
    return f"r{uuid.uuid4().hex}"

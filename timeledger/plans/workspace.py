"""A run's working folder: intermediate tables written once and read back.

Writing a stage's result to Parquet in the shared checkpoint folder cuts the
lineage (a lost executor recomputes from the last written table, not from the
raw feeds) and gives the optimizer real sizes, so the broadcast decisions for
the next stage rest on measured bytes rather than estimates.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from timeledger.session import COMPACT, scratch_path


class Workspace:
    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "run"):
        self.spark = spark
        self.root = (root or scratch_path(spark, name)).rstrip("/")
        self._finished: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The result of ``build``, which saves its rows here; a run that goes on after a stop takes what is there."""
        if name not in self._finished:
            self._finished[name] = build()
        return self._finished[name]

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Save what ``build`` returns, once."""
        return self.once(name, lambda: self.save(name, build()))

    def save(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite").options(**COMPACT)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        reader = self.spark.read.schema(df.schema) if partition_by else self.spark.read  # partition values keep their type
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(conf).exists(p)

    def remove(self) -> None:
        """Delete this workspace's own folder (only ever one this object created)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        p.getFileSystem(conf).delete(p, True)


def run_concurrently(tasks: dict[str, Callable[[], object]], threads: int = 4) -> dict[str, object]:
    """Run independent Spark jobs from several threads and wait for all of them.

    Spark schedules jobs submitted from different threads side by side, so
    stages that cannot fill the cluster on their own (a scan of few files,
    a small table) overlap instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

"""Session helpers: configuration defaults and shared scratch locations.

Intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), never under a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Numbers and texts in sequence are stored as differences, and dictionaries may hold
# all employees of a large company; both keep Parquet tables small. For columns whose
# values hardly repeat, building a dictionary would only take time.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.dictionary.page.size": str(8 << 20)} | {
    f"parquet.enable.dictionary#{column}": "false" for column in ("line_id", "_mid", "id")
}


def build_session(master: str = "local[*]", app: str = "timeledger", shuffle_partitions: int = 8, checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for."""
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    b = b.config("spark.ui.showConsoleProgress", "false")
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    configure(spark)
    return spark


def submitted_session(app: str = "timeledger") -> SparkSession:
    """The session of a submitted application: master and partitions are the cluster's own."""
    spark = SparkSession.builder.appName(app).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the session settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Shuffle files go with the job that needed them, not when the driver next collects garbage.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    # Tasks write a few months or batches side by side instead of sorting their rows by them once more.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/timeledger/{name}-{uuid.uuid4().hex[:12]}"

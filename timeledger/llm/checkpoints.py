"""Durable intermediate tables.

A reliable checkpoint lies in the shared folder that ``spark.checkpoint.dir``
names, so it outlives lost executors, and Spark's cleaner removes it after use
where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()

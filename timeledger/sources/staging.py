"""The staging area: exactly one batch of one feed, as validation expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.schemas import FEED_SPECS
from timeledger.session import scratch_path
from timeledger.sources.landing import distinct_lines


def batch_lines(feed_rows: DataFrame, feed: str, batch_id: int) -> DataFrame:
    """The distinct lines of one batch's file with their raw text columns."""
    spec = FEED_SPECS[feed]
    one = feed_rows.filter(F.col("batch_id") == F.lit(batch_id))
    return distinct_lines(one).select("line_id", *spec.text_columns)


class StagingTable:
    """Holds one batch at a time, in a folder of its own that nothing else writes to."""

    def __init__(self, spark: SparkSession):
        self.path = scratch_path(spark, "staging")

    def replace(self, lines: DataFrame) -> DataFrame:
        """Overwrite the table with ``lines`` and read it back."""
        lines.write.mode("overwrite").parquet(self.path)
        return lines.sparkSession.read.parquet(self.path)

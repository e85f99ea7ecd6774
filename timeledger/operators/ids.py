"""Distributed dense numbering.

``assign_dense_ids`` numbers rows 1..n (plus an offset) in a total order without
moving all rows into one task: rows are range-partitioned and sorted on the
order, each row gets its position inside its partition, and a tiny table of
per-partition counts (one row per partition) turns positions into global ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_BITS = 33


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def assign_dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "id", start: int | Column = 1, partitions: int | None = None, materialize: Callable[[DataFrame], DataFrame] = _checkpoint, place: Column | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row in ``order`` (unique per row).

    The tagged rows are checkpointed (reliably, under the checkpoint folder)
    before they are counted: the per-partition counts and the positions must
    come from one and the same range partitioning, and two separately planned
    range shuffles may sample different bounds. ``materialize`` may instead
    write them as a table (it must return the written rows).

    ``place`` may name each row's partition, from 0 and never falling along ``order``, for a
    caller that knows how the rows are spread; otherwise Spark first reads them all to find out.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    moved = df.repartitionByRange(n, *order) if place is None else df.repartitionById(n, place)
    ordered = moved.sortWithinPartitions(*order)
    # monotonically_increasing_id = partition index << 33 | position in the partition;
    # it is evaluated right after the sort, so positions follow the order.
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    # One count per range partition: bounded by the partition count, not the data.
    counts = dict(tuple(r) for r in tagged.groupBy("_part").agg(F.count("*")).collect())
    running, offsets = 0, []
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    start_col = start if isinstance(start, Column) else F.lit(start)
    if not offsets:
        return tagged.withColumn(id_col, start_col.cast("long")).drop("_mid", "_part", "_pos")
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (F.col("_part") + 1).cast("int"))
    return tagged.withColumn(id_col, (start_col + offset + F.col("_pos")).cast("long")).drop("_mid", "_part", "_pos")

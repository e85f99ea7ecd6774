"""Point-in-run lookups against insert-only tables.

Rows of the typed tables are only ever added, so the table as it stood before
any step of the run is "every row first loaded at or before that step". Each
loaded row carries ``first_seq``, the run position of the batch that loaded it.
A lookup index keeps, per lookup value, the sorted list of ``(seq, n)``: how
many records with that value each batch loaded. Its length is bounded by the
number of batches, not by the data, however hot one value is.

Lines are resolved against the index after collapsing them to their distinct
``(batch, value)`` references, so a value carried by a third of all lines costs
one row per batch in the shuffle, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_index(state: DataFrame, key: str, seq: str = "first_seq") -> DataFrame:
    """One row per distinct ``key``: ``loads`` = sorted array of (seq, n)."""
    return (
        state.filter(F.col(key).isNotNull())
        .groupBy(key, seq)
        .agg(F.count("*").alias("n"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(seq).alias("seq"), F.col("n")))).alias("loads"))
    )


def matches_at(loads: Column, at_seq: Column) -> Column:
    """Number of records with the value that were loaded at or before ``at_seq``."""
    hits = F.filter(loads, lambda x: x["seq"] <= at_seq)
    return F.coalesce(F.aggregate(hits, F.lit(0).cast("long"), lambda acc, x: acc + x["n"]), F.lit(0).cast("long"))


def resolve_references(lines: DataFrame, key: str, index: DataFrame, seq: str = "seq") -> DataFrame:
    """Distinct ``(batch_id, seq, key)`` references with ``matches`` as of ``seq``."""
    refs = lines.filter(F.col(key).isNotNull()).select("batch_id", seq, key).distinct()
    return refs.join(index, key, "left").select(
        "batch_id", seq, key, matches_at(F.col("loads"), F.col(seq)).alias("matches")
    )

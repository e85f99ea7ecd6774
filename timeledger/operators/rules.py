"""Generic validation-rule builders.

Each builder returns the offending rows of a table; an empty result means the
rule passes. Rules are bound to feed columns in ``timeledger.plans.validation``.
All of them are aggregations or joins on keys that include the batch, so a
batch never has to fit in one task; duplicate checks aggregate map-side before
they shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_rows(batches: DataFrame, lines: DataFrame, key: str = "batch_id") -> DataFrame:
    """Batches of the manifest that have no line at all in the feed."""
    present = lines.select(key).distinct()
    return batches.join(present, key, "left_anti")


def repeated_groups(lines: DataFrame, key: Sequence[str], count_col: str = "lines") -> DataFrame:
    """Groups of ``key`` (NULLs excluded) that occur on two or more lines."""
    keyed = lines
    for k in key:
        keyed = keyed.filter(F.col(k).isNotNull())
    return keyed.groupBy(*key).agg(F.count("*").alias(count_col)).filter(F.col(count_col) > 1)


def repeated_lines(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every line whose ``key`` (NULLs excluded) occurs on two or more lines."""
    groups = repeated_groups(lines, key, "_n").drop("_n")
    return lines.join(groups, list(key), "left_semi")


def single_value(lines: DataFrame, group: Sequence[str], expr: Column, name: str = "_v") -> DataFrame:
    """Groups where ``expr`` takes two or more distinct non-NULL values.

    Returns one row per group and distinct value, so the offending values can be
    listed; the distinct pre-aggregation keeps each group's rows small.
    """
    values = lines.select(*group, expr.alias(name)).filter(F.col(name).isNotNull()).distinct()
    mixed = values.groupBy(*group).agg(F.count("*").alias("_k")).filter(F.col("_k") > 1).drop("_k")
    return values.join(mixed, list(group), "left_semi")

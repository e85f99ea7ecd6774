"""Idempotent seeding of lookup tables: add what is missing, keep what exists."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six standard department names, in seed order.
DEPARTMENT_SEED = ("HR", "Development", "Finance", "Marketing", "Sales", "Management")

# The three yearly versions of the standard month report: (type, first valid day, routine).
REPORT_VERSION_SEED = (
    ("standard", _dt.date(2022, 4, 1), "standard_month_report_v0"),
    ("standard", _dt.date(2023, 4, 1), "standard_month_report_v1"),
    ("standard", _dt.date(2024, 4, 1), "standard_month_report_v2"),
)


def missing_rows(existing: DataFrame, seed: DataFrame, key: Sequence[str], id_col: str | None = None, seed_order: str = "_seed_pos") -> DataFrame:
    """Each ``seed`` row whose ``key`` is absent from ``existing``, with its columns.

    With ``id_col``, added rows get the ids after the largest existing id, in
    seed order. The seed is a handful of rows, so numbering it in one window
    is bounded by the seed's size.
    """
    missing = seed.join(existing.select(*key).distinct(), list(key), "left_anti")
    if id_col is not None:
        top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
        missing = missing.withColumn(id_col, top + F.row_number().over(Window.orderBy(seed_order)))
    return missing.select(*existing.columns)


def missing_departments(departments: DataFrame) -> DataFrame:
    """The standard departments that the table lacks."""
    seed = departments.sparkSession.createDataFrame(
        [(n, i) for i, n in enumerate(DEPARTMENT_SEED)],
        T.StructType([T.StructField("name", T.StringType()), T.StructField("_seed_pos", T.IntegerType())]),
    )
    return missing_rows(departments.select("id", "name"), seed, ["name"], id_col="id")


def missing_report_versions(registry: DataFrame) -> DataFrame:
    """The standard report versions that the registry lacks."""
    seed = registry.sparkSession.createDataFrame(
        [(t, d, r, i) for i, (t, d, r) in enumerate(REPORT_VERSION_SEED)],
        T.StructType(
            [
                T.StructField("type", T.StringType()),
                T.StructField("from_date", T.DateType()),
                T.StructField("sql_procedure_name", T.StringType()),
                T.StructField("_seed_pos", T.IntegerType()),
            ]
        ),
    )
    return missing_rows(registry.select("type", "from_date", "sql_procedure_name"), seed, ["type", "from_date"])


def seed_table(spark: SparkSession, path: str, missing: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append to the stored lookup table what ``missing`` finds absent; return the table.

    Rows already there stay as they are, and seeding again adds nothing.
    """
    stored = spark.read.parquet(path)
    rows = missing(stored).collect()  # at most the seed's few rows
    if rows:
        spark.createDataFrame(rows, stored.schema).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(stored.schema).parquet(path)

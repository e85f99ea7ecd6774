"""Constraint checks that plain Parquet tables do not enforce.

Not-null, unique and reference constraints are checked with one conditional
aggregate per table, a grouped count per unique key and an anti-join per
reference. The result lists each violated constraint with its count of
violating rows; it is empty when the tables are sound.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableConstraints:
    not_null: tuple[str, ...]
    unique: dict[str, tuple[str, ...]] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)  # column -> (parent table, parent column)


def check_constraints(tables: dict[str, DataFrame], spec: dict[str, TableConstraints]) -> DataFrame:
    parts: list[DataFrame] = []
    for name, rules in spec.items():
        df = tables[name]
        counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in rules.not_null])
        stacked = counts.select(
            F.inline(F.array(*[
                F.struct(F.lit(f"not_null_{c}").alias("constraint_name"), F.coalesce(F.col(c), F.lit(0)).alias("violations"))
                for c in rules.not_null
            ]))
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "constraint_name", "violations"))
        for cname, key in rules.unique.items():
            dup = df.groupBy(*key).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
            parts.append(dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit(cname).alias("constraint_name"), "violations"))
        for col, (parent, pcol) in rules.references.items():
            orphans = df.filter(F.col(col).isNotNull()).join(
                tables[parent].select(F.col(pcol).alias(col)).distinct(), col, "left_anti")
            parts.append(orphans.agg(F.count("*").alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit(f"fk_{col}").alias("constraint_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("long")).filter(F.col("violations") > 0)


LOADED_TABLES = {
    "clients": TableConstraints(
        not_null=("id", "client_name", "street", "address", "city", "postal_code", "vat_rate_percent", "phone", "email", "nip", "batch_id"),
        unique={"unique_id": ("id",), "unique_nip_client_name": ("nip", "client_name")},
    ),
    "projects": TableConstraints(
        not_null=("id", "project_name", "description", "start_date", "end_date", "client_id", "client_name", "batch_id"),
        unique={"unique_id": ("id",), "unique_project_name_client_id": ("project_name", "client_id")},
        references={"client_id": ("clients", "id")},
    ),
    "employees": TableConstraints(
        not_null=("id", "first_name", "department_id", "last_name", "position", "phone_number", "email", "pesel",
                  "salary_per_hour", "employment_date", "batch_id"),
        unique={"unique_id": ("id",), "unique_pesel_first_name_last_name": ("pesel", "first_name", "last_name")},
        references={"department_id": ("departments", "id")},
    ),
    "month_work": TableConstraints(
        not_null=("id", "employee_id", "pesel", "date", "project_id", "project_name", "hours_worked", "batch_id"),
        unique={"unique_id": ("id",), "unique_employee_id_date_project_id": ("employee_id", "date", "project_id")},
        references={"employee_id": ("employees", "id"), "project_id": ("projects", "id")},
    ),
}

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from timeledger.operators.constraints import TableConstraints, check_constraints
from timeledger.operators.firsts import first_occurrences
from timeledger.operators.ids import assign_dense_ids
from timeledger.operators.seeds import missing_departments, missing_report_versions, seed_table
from timeledger.session import scratch_path


def test_dense_ids_match_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("a"), (F.col("id") * 7919 % 100003).alias("b"), F.col("id").alias("payload")
    ).repartition(5)
    got = assign_dense_ids(df, ["a", "b"], start=101, partitions=7)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("a", "b")) + 100)
    assert sorted(got.select("payload", "id").collect()) == sorted(want.select("payload", "id").collect())


def test_dense_ids_on_empty_input(spark):
    empty = spark.createDataFrame([], "a long")
    assert assign_dense_ids(empty, ["a"]).count() == 0


def test_first_occurrences_keeps_earliest(spark):
    rows = spark.createDataFrame(
        [("k1", 2, 5, "late"), ("k1", 1, 9, "early"), ("k2", 3, 1, "only"), ("k1", 1, 3, "earliest")],
        "k string, seq int, line_id long, v string",
    )
    got = {r.k: r.v for r in first_occurrences(rows, ["k"], ["seq", "line_id"]).collect()}
    assert got == {"k1": "earliest", "k2": "only"}


def stored(spark, rows, schema):
    path = scratch_path(spark, "seeds")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def test_seeding_departments_keeps_ids_and_is_idempotent(spark):
    path = stored(spark, [(7, "Sales"), (3, "Legal")], "id long, name string")
    once = seed_table(spark, path, missing_departments)
    got = {r.name: r.id for r in once.collect()}
    assert got == {"Sales": 7, "Legal": 3, "HR": 8, "Development": 9, "Finance": 10, "Marketing": 11, "Management": 12}
    rows = sorted(once.collect())
    seed_table(spark, path, missing_departments)
    assert sorted(spark.read.parquet(path).collect()) == rows


def test_seeding_report_versions_is_idempotent(spark):
    path = stored(
        spark,
        [("standard", dt.date(2023, 4, 1), None), ("invoice", dt.date(2025, 1, 1), None)],
        "type string, from_date date, sql_procedure_name string",
    )
    once = seed_table(spark, path, missing_report_versions)
    assert once.count() == 4
    assert once.filter((F.col("type") == "standard") & (F.col("from_date") == dt.date(2023, 4, 1))).first().sql_procedure_name is None
    seed_table(spark, path, missing_report_versions)
    assert spark.read.parquet(path).count() == 4


def test_constraint_checks_find_each_kind(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    children = spark.createDataFrame([(1, 1, "x"), (1, 3, None), (2, 2, "y")], "id long, parent_id long, v string")
    spec = {"children": TableConstraints(not_null=("id", "v"), unique={"unique_id": ("id",)}, references={"parent_id": ("parents", "id")})}
    got = {(r.table_name, r.constraint_name): r.violations for r in check_constraints({"children": children, "parents": parents}, spec).collect()}
    assert got == {("children", "not_null_v"): 1, ("children", "unique_id"): 2, ("children", "fk_parent_id"): 1}

"""Steps over many rows shuffle only what has to meet, and leave no shuffle files behind."""

from pathlib import Path

from pyspark.sql import functions as F

from timeledger.operators.firsts import choose_among_repeats, first_of_nearly_unique, near_repeated_numbers
from timeledger.plans.analytics import _changes, approx_daily_hours_quantiles
from timeledger.plans.ingest import _in_load_order
from timeledger.plans.lines import parsed_lines, run_order, with_parsed, with_texts_parsed_once
from timeledger.plans.validation import RunState, dates_worked, days_worked, empty_file, with_repeated_days, work_mixed_months
from timeledger.plans.workspace import Workspace
from timeledger.schemas import FEED_SPECS, LOOKUPS
from timeledger.session import configure
from timeledger.streaming.landing import append_new


def _work_lines(spark, ids):
    """Made-up timesheet lines with the given ids, in that order and in one file's worth of rows."""
    rows = [(i, 1, "2024-06-03", f"{i:011d}", "Project", "8") for i in ids]
    return spark.createDataFrame(rows, "line_id long, batch_id long, date string, pesel string, project_name string, hours_worked string").coalesce(1).select(*FEED_SPECS["work"].schema.fieldNames())


def test_lines_without_copies_stay_in_delivery_order(spark):
    manifest = spark.createDataFrame([(1, "202406", "regular", None, "u", "h")], LOOKUPS["feed_batches"])
    lines = parsed_lines(_work_lines(spark, [*range(200), 7, 7]), "work", run_order(manifest)).select("line_id").collect()
    kept = [r.line_id for r in lines]
    assert kept == [i for i in range(200) if i != 7] + [7]


def test_only_rows_with_repeated_keys_are_compared(spark):
    rows = spark.range(100).select(F.when(F.col("id") < 96, F.col("id")).alias("k"), (-F.col("id")).alias("at"))
    seen = []
    choose_among_repeats(rows, ["k"], lambda some: seen.append(some.count()) or some)
    assert seen == [4]  # those with a null key
    first = first_of_nearly_unique(rows, ["k"], ["at"])
    assert first.count() == 97 and first.where("k IS NULL").first()["at"] == -99


def test_numbers_in_sequence_shuffle_as_one_row_for_64(spark):
    ids = [*range(1000), 70, 10**15, None, -5, -5]
    rows = spark.createDataFrame([(i,) for i in ids], "line_id long").coalesce(1)
    near = sorted(-(10**9) if r.line_id is None else r.line_id for r in near_repeated_numbers(rows, "line_id").collect())
    assert near == [-(10**9), -5, -5, *range(64, 71), 70, *range(71, 128)]


def test_landed_tables_take_no_more_room_than_plain_columns(spark, tmp_path):
    """Line numbers in sequence and repeated texts are stored as differences and dictionaries."""
    append_new(_work_lines(spark, range(20_000)).withColumn("pesel", F.lit("1")), str(tmp_path / "work_feed"), "line_id")
    assert sum(f.stat().st_size for f in (tmp_path / "work_feed").rglob("*.parquet")) < 20_000


def test_landed_lines_are_appended_once_in_delivery_order(spark, tmp_path):
    path = str(tmp_path / "work_feed")
    append_new(_work_lines(spark, [*range(100), 5]), path, "line_id")
    first = [r.line_id for r in spark.read.parquet(path).collect()]
    assert sorted(first) == list(range(100)) and [i for i in first if i != 5] == [i for i in range(100) if i != 5]
    append_new(_work_lines(spark, range(90, 110)), path, "line_id")
    assert sorted(r.line_id for r in spark.read.parquet(path).collect()) == list(range(110))


def test_a_saved_stage_leaves_no_shuffle_files(spark):
    configure(spark)
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {str(f) for d in disks for f in Path(d.getPath()).rglob("shuffle_*.data")}
    before = files()
    Workspace(spark, name="stage").save("counts", spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    assert not files() - before


def _dated(spark, rows):
    """Made-up parsed timesheet lines: (line_id, batch_id, pesel, date)."""
    lines = spark.createDataFrame(rows, "line_id long, batch_id long, pesel string, date string")
    return lines.withColumn("seq", F.col("batch_id").cast("int")).withColumn("date_value", F.col("date").cast("date"))


def test_each_different_text_is_parsed_once_with_the_same_values(spark):
    texts = [("2024-06-03", "7,5"), ("5/3/2024", " 8"), ("31.02.2024", "eight"), (None, None), ("2024-06-03", "7,5")]
    lines = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "line_id long, date string, hours_worked string")
    looked_up = with_texts_parsed_once(lines, lines, "work")
    values = ["line_id", "date_value", "hours_worked_value"]
    assert sorted(looked_up.select(*values).collect()) == sorted(with_parsed(lines, "work").select(*values).collect())
    assert "try_to_date" not in looked_up._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]


def test_days_shuffle_one_row_per_employee_and_batch(spark):
    june = [(i, 1, "a", f"2024-06-{i:02d}") for i in range(1, 31)]
    lines = _dated(spark, [*june, (40, 1, "b", "2024-06-05"), (41, 1, "b", "2024-06-05"), (42, 1, "b", None), (43, 2, "a", "1969-12-31"), (44, 2, "a", "1969-12-31")])
    days = days_worked(lines)
    assert days.count() == 5  # the 64 days from 2024-04-21 end within June
    repeated = with_repeated_days(lines, days, ["batch_id", "pesel"])
    assert sorted(r.line_id for r in repeated.collect()) == [40, 41, 43, 44]
    assert with_repeated_days(lines.where("line_id < 40"), days.where("batch_id = 1 AND pesel = 'a'"), ["pesel"]).isEmpty()


def test_rows_are_placed_in_load_order_however_their_ids_are_spread(spark):
    ids = [(i, 2, "a", None) for i in (1, 2, 3, 10**12)] + [(i, 1, "a", None) for i in range(50, 90)] + [(7, 3, "a", None)]
    lines = _dated(spark, ids)
    rows, tasks = _in_load_order(lines.select(F.col("seq").alias("first_seq"), "line_id"), lines)
    places = [r["_place"] for r in rows.orderBy("first_seq", "line_id").collect()]
    assert places == sorted(places) and places[0] == 0 and places[-1] < tasks and len(set(places)) > 1


def test_dates_of_a_batch_come_from_its_days(spark):
    dates = ["1969-12-31", "1970-01-01", "2024-06-30", "2024-07-01", "2024-07-01", None]
    lines = _dated(spark, [(i, 1 + i // 4, "a", day) for i, day in enumerate(dates)])
    days = days_worked(lines)
    want = sorted(tuple(r) for r in lines.where("date IS NOT NULL").select("batch_id", "date_value").distinct().collect())
    assert sorted(tuple(r) for r in dates_worked(days).collect()) == want
    state = RunState(order=lines.select("batch_id").distinct(), departments=None, lines={"work": lines.where("false")}, references={("work", "pesel"): days})
    assert {r.batch_id for r in work_mixed_months(state).collect()} == {1}
    assert empty_file("work")(state).isEmpty()


def test_hours_are_counted_before_they_are_ranked(spark):
    hours = [("a", h) for h in ["8", "8", "4", "7.5", None]] + [("b", str(h)) for h in range(1, 11)]
    work = spark.createDataFrame(hours, "project_name string, hours string").select("project_name", F.col("hours").cast("decimal(12,4)").alias("hours_worked"))
    found = approx_daily_hours_quantiles(work)
    assert sorted(tuple(r) for r in found.collect()) == [("a", 5, 7.5, 8.0), ("b", 10, 5.0, 9.0)]
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_changes_are_grouped_before_they_are_split_by_column(spark):
    lines = spark.createDataFrame([(1, 10, "k", "x", "1"), (2, 20, "k", "y", "1"), (3, 30, "k", "x", None)], "seq int, batch_id long, key string, a string, b string")
    found = _changes("client", lines.selectExpr("*", "1 AS _fseq", "'x' AS _old_a", "'1' AS _old_b"), [("a", "a"), ("b", "b")], F.col("key"))
    assert sorted(tuple(r) for r in found.collect()) == [("client", "k", "a", 20, "x"), ("client", "k", "b", 30, None)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")

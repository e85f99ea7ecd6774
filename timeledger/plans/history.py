"""Employee records over time, and the pay that follows from them.

Loads keep an employee's first record for good. The files they came from keep telling
of raises and moves, so the history is read from the lines of loaded employee files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.operators.asof import as_of
from timeledger.plans.lines import value_col

EMPLOYEE_KEY = ("pesel", "first_name", "last_name")
RATE, HIRED = value_col("salary_per_hour"), value_col("start_date")
RECORD = ("email", "phone_number", "department", "position", RATE, HIRED)


def loaded_lines(lines: DataFrame, status: DataFrame, feed: str) -> DataFrame:
    """The lines of those ``feed`` files that were loaded."""
    loaded = status.where((F.col("feed") == feed) & (F.col("outcome") == "loaded")).select("batch_id")
    return lines.join(F.broadcast(loaded), "batch_id", "left_semi")  # at most one row per delivery


def _changes(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each employee's first line, and every line whose ``columns`` differ from the one before."""
    order = Window.partitionBy(*EMPLOYEE_KEY).orderBy("seq", "line_id")
    record = F.struct(*columns)
    first, before = F.row_number().over(order) == 1, F.lag(record).over(order)
    return lines.withColumn("_changed", first | ~record.eqNullSafe(before)).where("_changed").drop("_changed")


def employee_history(lines: DataFrame) -> DataFrame:
    """Every version of each employee's record and the time it was valid.

    ``lines`` are the parsed lines of loaded employee files. A version lasts until the
    employee's next line with another record; files without the employee change nothing.
    """
    later = F.lead("run_at").over(Window.partitionBy(*EMPLOYEE_KEY).orderBy("seq", "line_id"))
    return _changes(lines, RECORD).select(
        *EMPLOYEE_KEY, *RECORD[:4], F.col(RATE).alias("salary_per_hour"), F.col(HIRED).alias("employment_date"),
        F.col("batch_id").alias("first_batch_id"), F.col("run_at").alias("valid_from"), later.alias("valid_to"),
    )


def back_pay_due(month_work: DataFrame, employees: DataFrame, lines: DataFrame) -> DataFrame:
    """Per employee and month: pay at the loaded rate, at the rate then in force, and the difference.

    The rate in force for a timesheet row is that of the employee's line in the latest
    employee file up to the batch that loaded the row. ``lines`` are those of loaded
    employee files. Months without a difference are left out; after a cut it is negative.
    """
    hours = month_work.groupBy("employee_id", F.date_format("date", "yyyyMM").alias("month"), F.col("first_seq").alias("seq")).agg(F.sum("hours_worked").alias("hours"))
    people = employees.select(F.col("id").alias("employee_id"), *EMPLOYEE_KEY, F.col("salary_per_hour").alias("paid_rate"))
    rates = _changes(lines, (RATE,)).select(*EMPLOYEE_KEY, "seq", F.col(RATE).alias("due_rate"))
    rated = as_of(hours.join(people, "employee_id").drop("employee_id"), rates, EMPLOYEE_KEY, "seq", ["due_rate"])
    exact = lambda total: F.sum(total).cast("decimal(38,8)")
    pay = rated.groupBy(*EMPLOYEE_KEY, "month").agg(
        F.sum("hours").cast("decimal(22,4)").alias("hours_worked"),
        exact(F.col("hours") * F.col("paid_rate")).alias("gross_paid"),
        exact(F.col("hours") * F.col("due_rate")).alias("gross_due"),
    )
    return pay.withColumn("back_pay", (F.col("gross_due") - F.col("gross_paid")).cast("decimal(38,8)")).where("back_pay <> 0")

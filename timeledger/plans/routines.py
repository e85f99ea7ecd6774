"""Report requests answered by the routine that the version registry names.

A routine makes the rows of its report for many months at once. All requests for a
routine and month share one run: its rows are written once, and counts and sums are
read from what was written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.plans import reports as R

ANSWER = "routine string, report_month string, result_rows long, amount double"


@dataclass(frozen=True)
class Routine:
    """``rows`` makes a report from the loaded tables and the months wanted, with a column
    ``report_month``; ``amount`` is the column that the answer adds up."""

    rows: Callable[[dict[str, DataFrame], DataFrame], DataFrame]
    amount: str


PAYROLL = Routine(lambda t, months: R.payroll_all_months(t["month_work"], t["employees"], t["projects"], months), "salary_in_month_brutto")
INVOICE = Routine(lambda t, months: R.invoices_all_months(t["month_work"], t["employees"], t["projects"], t["clients"], months), "total")
INVOICE_ROUTINE = "create_month_invoice"
#: The three yearly versions of the month report, and the client invoice.
ROUTINES = {"std_month_v0": PAYROLL, "std_month_v1": PAYROLL, "std_month_v2": PAYROLL, INVOICE_ROUTINE: INVOICE}


def with_routine(registry: DataFrame, report_type: str, routine: str) -> DataFrame:
    """The registry with ``routine`` for those versions of ``report_type`` that have none."""
    missing = (F.col("type") == report_type) & F.col("sql_procedure_name").isNull()
    return registry.withColumn("sql_procedure_name", F.when(missing, routine).otherwise(F.col("sql_procedure_name")))


def run_requests(resolved: DataFrame, tables: dict[str, DataFrame], periods: DataFrame, out: str, routines: Mapping[str, Routine] = ROUTINES) -> DataFrame:
    """Run each requested routine for its months, write the reports and answer the requests.

    ``resolved`` is the result of ``resolve_versions``. Each report is written under
    ``out/<routine>/report_month=<yyyyMM>``; ``out`` must be new. ``status`` is
    ``no_version`` without an applicable version, ``unknown_routine`` if it names no
    routine of ``routines``, else ``ok``. Months outside ``periods`` have no rows.
    """
    spark = resolved.sparkSession
    known = F.col("version").isin(*routines) if routines else F.lit(False)
    status = F.when(F.col("from_date").isNull(), "no_version").when(F.coalesce(known, F.lit(False)), "ok").otherwise("unknown_routine")
    asked = resolved.select("request_id", F.col("version").alias("routine"), F.date_format("wanted_date", "yyyyMM").alias("report_month"), status.alias("status"))
    wanted = asked.where("status = 'ok'").select("routine", "report_month").distinct().join(F.broadcast(periods), "report_month", "left_semi")
    months: dict[str, list[str]] = {}
    for r in wanted.collect():  # at most routines times periods
        months.setdefault(r.routine, []).append(r.report_month)
    answers = [spark.createDataFrame([], ANSWER)]
    for name, chosen in sorted(months.items()):
        routine, path = routines[name], f"{out}/{name}"
        rows = routine.rows(tables, spark.createDataFrame([(m,) for m in chosen], "report_month string"))
        rows.repartition("report_month").write.partitionBy("report_month").parquet(path)
        written = spark.read.schema(rows.schema).parquet(path)
        answers.append(written.groupBy("report_month").agg(F.count("*").alias("result_rows"), F.sum(routine.amount).cast("double").alias("amount")).select(F.lit(name).alias("routine"), "report_month", "result_rows", "amount"))
    ok = F.col("status") == "ok"
    answered = asked.join(F.broadcast(reduce(DataFrame.union, answers)), ["routine", "report_month"], "left")
    return answered.select(
        "request_id", "routine", "report_month", "status",
        F.when(ok, F.coalesce("result_rows", F.lit(0))).cast("long").alias("result_rows"),
        F.when(ok, F.coalesce("amount", F.lit(0.0))).alias("amount"),
    )

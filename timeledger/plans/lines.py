"""Parsed feed lines: one row per delivered line with its batch's run context.

Each feed's distinct lines get the batch's run position ``seq``, ``run_at`` and
``period`` from the manifest, and typed versions of their number and date
columns (``<column>_value``). Validation rules and loads all start here, so the
text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.functions.dates import parse_date
from timeledger.functions.numbers import parse_number
from timeledger.operators.broadcast import small_broadcast
from timeledger.operators.firsts import choose_among_repeats
from timeledger.schemas import FEED_SPECS
from timeledger.sources.landing import distinct_lines

# Short texts with their values: about 100 MB at the bound.
MAX_TEXTS = 1_000_000


def run_order(manifest: DataFrame) -> DataFrame:
    """The manifest with ``seq``: 1-based position in run order (run_at, batch_id).

    The manifest holds one row per delivery, so ordering it in one window is
    bounded by the number of deliveries, not by the data.
    """
    w = Window.orderBy("run_at", "batch_id")
    return manifest.select("batch_id", "period", "kind", "run_at", "run_user", "run_host").withColumn(
        "seq", F.row_number().over(w).cast("int")
    )


def value_col(column: str) -> str:
    return f"{column}_value"


def with_parsed(lines: DataFrame, feed: str, number_mode: str = "decimal") -> DataFrame:
    """Add ``<column>_value`` for the feed's number and date columns."""
    spec = FEED_SPECS[feed]
    parsed = [parse_number(F.col(c), number_mode).alias(value_col(c)) for c in spec.numbers]
    parsed += [parse_date(F.col(c)).alias(value_col(c)) for c in spec.dates]
    return lines.select("*", *parsed)


def with_texts_parsed_once(lines: DataFrame, texts: DataFrame, feed: str, number_mode: str = "decimal") -> DataFrame:
    """As ``with_parsed``, but each different text of a column is parsed once and then looked up.

    ``texts`` holds all values of the columns, for example the unprepared lines. Dates,
    rates and hours repeat a lot; a column with too many different texts is parsed in place.
    """
    spec = FEED_SPECS[feed]
    parsers = {c: parse_number(F.col(c), number_mode) for c in spec.numbers} | {c: parse_date(F.col(c)) for c in spec.dates}
    for c, value in parsers.items():
        different = texts.select(c).where(F.col(c).isNotNull()).distinct()
        known = small_broadcast(different.select(c, value.alias(value_col(c))), MAX_TEXTS)
        lines = lines.withColumn(value_col(c), value) if known is None else lines.join(known, c, "left")
    return lines


def parsed_lines(feed_rows: DataFrame, feed: str, order: DataFrame, number_mode: str = "decimal", distinct: bool = False) -> DataFrame:
    """Distinct lines of the batches in ``order`` with their run context and parsed columns.

    Copies of a line share their batch, so other batches are left out first. Lines stay
    in delivery order, batch by batch, as only those with copies are shuffled: later
    steps can then combine a batch's lines before they shuffle them. ``distinct`` says
    that there are no copies.
    """
    spec = FEED_SPECS[feed]
    ctx = F.broadcast(order.select("batch_id", "seq", "run_at", "period"))
    known = feed_rows.join(ctx, "batch_id")
    lines = (known if distinct else choose_among_repeats(known, ["line_id"], distinct_lines)).select("batch_id", "line_id", "seq", "run_at", "period", *spec.text_columns)
    parsed = with_texts_parsed_once(lines, feed_rows, feed, number_mode)
    return parsed.select(*lines.columns, *(value_col(c) for c in (*spec.numbers, *spec.dates)))


def feed_lines(feed_rows: DataFrame, feed: str, order: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """All lines of one feed, parsed, also those of batches that no manifest row names.

    With ``order`` each line gets its batch's run context, or nulls. Without ``distinct``
    redelivered copies stay, for a caller that first picks a few lines.
    """
    lines = distinct_lines(feed_rows) if distinct else feed_rows
    if order is not None:
        lines = lines.join(F.broadcast(order.select("batch_id", "seq", "run_at", "period")), "batch_id", "left")
    return with_parsed(lines, feed)

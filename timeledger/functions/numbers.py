"""Exact decimal parsing of the number text found in the feeds.

Rates, VAT percentages and hours arrive as text written with either decimal
mark and with grouping marks (``7,5``, ``1 234,50``, ``1.234,56``). The rule:

* remove every space (U+0020);
* if both ``,`` and ``.`` remain, the one occurring last is the decimal mark and
  every occurrence of the other is removed;
* if only one kind occurs, a single occurrence is the decimal mark and several
  occurrences are grouping marks that are removed;
* the rest must be an optional sign, digits and at most one decimal mark, with
  at least one digit; it is rounded half up to 4 places and must fit
  ``decimal(12,4)``. Anything else is rejected (value NULL).

``mode="strip"`` reproduces the literal legacy behaviour instead: spaces are
removed, then all commas if there are any, otherwise all dots, so ``39.9``
becomes 399.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(12,4)"
_MAX_ABS = "99999999.9999"
_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def _canonical(text: Column, mode: str) -> Column:
    s = F.replace(text, F.lit(" "), F.lit(""))
    if mode == "strip":
        return F.when(F.instr(s, ",") > 0, F.replace(s, F.lit(","), F.lit(""))).otherwise(
            F.replace(s, F.lit("."), F.lit(""))
        )
    if mode != "decimal":
        raise ValueError(f"unknown number mode {mode!r}")
    commas = _count(s, ",")
    dots = _count(s, ".")
    last_comma = F.length(s) - F.instr(F.reverse(s), ",")
    last_dot = F.length(s) - F.instr(F.reverse(s), ".")
    comma_is_mark = F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    dot_is_mark = F.replace(s, F.lit(","), F.lit(""))
    return (
        F.when((commas > 0) & (dots > 0), F.when(last_comma > last_dot, comma_is_mark).otherwise(dot_is_mark))
        .when(commas == 1, F.replace(s, F.lit(","), F.lit(".")))
        .when(commas > 1, F.replace(s, F.lit(","), F.lit("")))
        .when(dots > 1, F.replace(s, F.lit("."), F.lit("")))
        .otherwise(s)
    )


def parse_number(text: Column | str, mode: str = "decimal") -> Column:
    """Parse number text into ``decimal(12,4)``; NULL when rejected or NULL."""
    text = F.col(text) if isinstance(text, str) else text
    s = _canonical(text, mode)
    well_formed = s.rlike(_SHAPE)
    # Leading zeros cannot change the value but could overflow the cast.
    s = F.regexp_replace(s, r"^([+-]?)0+([0-9])", "$1$2")
    # Half-up rounding to 4 places depends only on the 5th fractional digit,
    # so cutting the fraction there keeps the cast exact.
    s = F.regexp_replace(s, r"^([+-]?[0-9]*\.[0-9]{0,5})[0-9]*$", "$1")
    rounded = F.round(s.try_cast("decimal(38,5)"), 4)
    fits = F.abs(rounded) <= F.lit(_MAX_ABS).cast("decimal(12,4)")
    return F.when(well_formed & fits, rounded.cast(NUMBER_TYPE))


def number_rejected(text: Column | str, mode: str = "decimal") -> Column:
    """True when non-NULL text is not a number, False for numbers and NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & parse_number(text, mode).isNull()

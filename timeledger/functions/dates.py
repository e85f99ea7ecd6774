"""Date parsing of the date text found in the feeds.

Accepted layouts, in order of precedence (no trimming):

* exactly eight digits: ``yyyyMMdd``;
* otherwise ``-`` and ``/`` become ``.``; text that starts with four digits,
  ``.``, two digits, ``.``, two digits is read from those ten characters as
  year, month and day, and anything after them is ignored (``2024-03-05 10:00``);
* any other text must be, entirely, a day of one or two digits, ``.``, a month
  of one or two digits, ``.`` and a four-digit year (day first: ``5/3/2024``).

Impossible calendar dates and every other text are rejected (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column | str) -> Column:
    """Parse feed date text into a ``DateType``; NULL when rejected or NULL."""
    text = F.col(text) if isinstance(text, str) else text
    dotted = F.translate(text, "-/", "..")
    # The most common layout by a cast, which takes far less time than a pattern and reads the same days from year 1000 on.
    iso = F.translate(F.substring(text, 1, 10), "/.", "--")
    return (
        F.when(text.rlike(r"^[1-9][0-9]{3}[-/.][0-9]{2}[-/.][0-9]{2}"), iso.try_cast("date"))
        .when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))
        .when(dotted.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}"), F.try_to_date(F.substring(dotted, 1, 10), "yyyy.MM.dd"))
        .when(dotted.rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"), F.try_to_date(dotted, "d.M.yyyy"))
    )


def year_month(date: Column | str) -> Column:
    """The month of a date as ``yyyyMM`` text; takes far less time than ``date_format``."""
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def parse_report_month(month: str):
    """Turn a ``yyyyMM`` report month into ``(first_day, first_day_of_next_month)``.

    Report months are job parameters, not data, so they are checked in Python.
    """
    import datetime as _dt

    if len(month) != 6 or not month.isdigit():
        raise ValueError(f"report month must be yyyyMM, got {month!r}")
    year, mon = int(month[:4]), int(month[4:])
    if not 1 <= mon <= 12:
        raise ValueError(f"report month must be yyyyMM, got {month!r}")
    start = _dt.date(year, mon, 1)
    end = _dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end

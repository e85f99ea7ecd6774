"""Column-level normalisers: numbers, dates, e-mail addresses and XML text.

Every function here returns a Spark ``Column`` built from built-in expressions,
so it runs inside whole-stage code generation and never calls Python per row.
"""

from timeledger.functions.dates import parse_date, parse_report_month
from timeledger.functions.emails import is_valid_email
from timeledger.functions.numbers import parse_number, number_rejected

__all__ = [
    "parse_date",
    "parse_report_month",
    "is_valid_email",
    "parse_number",
    "number_rejected",
]

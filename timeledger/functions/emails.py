"""E-mail address screening.

An address is valid when the whole text is: one or more ASCII letters, digits
or ``._%+-``; ``@``; one or more ASCII letters, digits, ``.`` or ``-``; a ``.``;
two or more ASCII letters; and nothing after, not even a newline. NULL stays
NULL. The pattern ends in ``\\z`` because Java's ``$`` also matches before a
final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def is_valid_email(email: Column | str) -> Column:
    email = F.col(email) if isinstance(email, str) else email
    return email.rlike(EMAIL_PATTERN)

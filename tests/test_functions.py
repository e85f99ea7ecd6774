import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from timeledger.functions import (
    is_valid_email, number_rejected, parse_date, parse_number,
)
from timeledger.functions.dates import parse_report_month


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"t {dtype}")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


NUMBERS = [
    ("12", Decimal("12")), ("39.9", Decimal("39.9")), ("7,5", Decimal("7.5")), ("1 234,50", Decimal("1234.5")),
    ("1,234.56", Decimal("1234.56")), ("1.234,56", Decimal("1234.56")), ("1,234", Decimal("1.234")),
    ("1.234.567", Decimal("1234567")), ("-5", Decimal("-5")), (" 8 ", Decimal("8")), ("5,25", Decimal("5.25")),
    ("23,00", Decimal("23")), ("+3", Decimal("3")), (".5", Decimal("0.5")), ("5.", Decimal("5")),
    ("1.23455", Decimal("1.2346")), ("0.00004", Decimal("0")), ("0.00005", Decimal("0.0001")),
    ("99999999.9999", Decimal("99999999.9999")), ("000000000000000000000000000000000000000012", Decimal("12")),
    ("abc", None), ("23%", None), ("8h", None), ("-", None), ("", None), (" ", None), ("zw", None),
    ("100000000", None), ("1.2.3,4,5", None), ("8\n", None), ("28 zł", None), (None, None),
]


def test_parse_number_decimal_mode(spark):
    got = _eval(spark, [v for v, _ in NUMBERS], parse_number)
    for (text, want), value in zip(NUMBERS, got):
        assert (value is None and want is None) or value == want, text


def test_number_rejected_flags_text_only(spark):
    got = _eval(spark, ["7,5", "abc", None], number_rejected)
    assert got == [False, True, False]


def test_parse_number_strip_mode_matches_legacy(spark):
    cases = {"39.9": Decimal("399"), "7,5": Decimal("75"), "1 234,50": Decimal("123450"), "1,234.56": Decimal("1234.56")}
    got = _eval(spark, list(cases), lambda c: parse_number(c, "strip"))
    assert got == list(cases.values())


DATES = [
    ("20240305", dt.date(2024, 3, 5)), ("2024-03-05", dt.date(2024, 3, 5)), ("2024/03/05", dt.date(2024, 3, 5)),
    ("2024.03.05", dt.date(2024, 3, 5)), ("2024-03-05 10:00", dt.date(2024, 3, 5)), ("05.03.2024", dt.date(2024, 3, 5)),
    ("05-03-2024", dt.date(2024, 3, 5)), ("5/3/2024", dt.date(2024, 3, 5)), ("2024-03-05\n", dt.date(2024, 3, 5)),
    ("2024-02-30", None), ("03/25/2024", None), ("2024-3-5", None), ("5.3.24", None), ("202403", None),
    ("2025-13-01", None), ("31.02.2026", None), (" 2024-03-05", None), ("5/3/2024 ", None), ("", None), (None, None),
    ("29.02.2024", dt.date(2024, 2, 29)), ("29.02.2023", None),
]


def test_parse_date(spark):
    got = _eval(spark, [v for v, _ in DATES], parse_date)
    assert [(t, g) for (t, _), g in zip(DATES, got)] == [(t, w) for t, w in DATES]


EMAILS = [
    ("ann@example.org", True), ("a.b+c@mail.example.org", True), ("Kontakt@Firma.EXAMPLE.com", True),
    ("ann@", False), ("ann@example", False), ("ann@example.o", False), ("żak@example.org", False),
    ("ann@example.org\n", False), ("ann@example.org ", False), ("ann@exämple.org", False), (None, None),
]


def test_email_screen(spark):
    got = _eval(spark, [e for e, _ in EMAILS], is_valid_email)
    assert got == [w for _, w in EMAILS]


def test_report_month_bounds():
    assert parse_report_month("202412") == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    with pytest.raises(ValueError):
        parse_report_month("2024-1")

"""Typing of feed text: strict, optional and truncated integers, date prefixes."""

import pytest
from pyspark.sql import functions as F

from matchframe.functions import casts

STRICT = [
    ("7", 7), ("007", 7), ("+7", 7), (" 7 ", 7), ("-12", -12), ("", None), ("12.0", None),
    ("0x1F", None), ("1_000", None), ("G111111", None), (" ", None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("-9223372036854775808", -9223372036854775808), ("1e3", None),
    ("12d", None), ("\t7", None),
]

TRUNCATED = [
    ("99.9", 99), ("-3.7", -3), ("1e2", 100), (" 99 ", 99), ("+101", 101), ("101.0", 101), (".5", 0),
    ("1.", 1), ("", None), (" ", None), ("nan", None), ("inf", None), ("12d", None), ("0x64", None),
    ("abc", None), ("1e30", None), ("-9.3e18", None), ("9.2e18", 9200000000000000000),
]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return dict((r[0], r[1]) for r in df.select("raw", expr(F.col("raw"))).collect())


def test_strict_int(spark):
    got = _eval(spark, [v for v, _ in STRICT], casts.strict_int)
    assert got == dict(STRICT)


def test_plain_numbers_need_no_pattern(spark, monkeypatch):
    for pattern in ("STRICT_INT_PATTERN", "DECIMAL_PATTERN"):
        monkeypatch.setattr(casts, pattern, "matches nothing")
    assert _eval(spark, ["-12", "007"], casts.strict_int) == {"-12": -12, "007": 7}
    assert _eval(spark, ["99.9", "1e2", "0x1p3"], casts.truncated_int) == {"99.9": 99, "1e2": 100, "0x1p3": None}
    assert _eval(spark, ["7\t", "7\x7f", "7\n"], casts.strict_int) == {"7\t": None, "7\x7f": None, "7\n": None}


def test_optional_int_empty_and_null(spark):
    df = spark.createDataFrame([("",), (None,), (" ",), ("17000.0",), ("n/a",), ("0",), (" 18000 ",)], "raw string")
    got = {
        r[0]: (r[1], r[2])
        for r in df.select("raw", casts.optional_int("raw"), casts.optional_int_malformed("raw")).collect()
    }
    assert got == {
        "": (None, False), None: (None, False), " ": (None, True), "17000.0": (None, True),
        "n/a": (None, True), "0": (0, False), " 18000 ": (18000, False),
    }


def test_truncated_int(spark):
    got = _eval(spark, [v for v, _ in TRUNCATED], casts.truncated_int)
    assert got == dict(TRUNCATED)


@pytest.mark.parametrize(
    "raw,expected",
    [("2020-01-02 03:04", "2020-01-02"), (" 2020-01-02", ""), ("2020-01-02T03:04", "2020-01-02T03:04"),
     ("01/02/2020", "01/02/2020"), ("2020-01-02", "2020-01-02")],
)
def test_date_prefix(spark, raw, expected):
    assert _eval(spark, [raw], casts.date_prefix)[raw] == expected

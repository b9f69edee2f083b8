"""Single-value behaviour of the text, date and hashing expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import leading_hour, parse_mdy, text_day_key, text_month_key
from tillroll.functions.hashing import uniform_int
from tillroll.functions.text import strip_trailing_commas, strip_trailing_whitespace, trim_pad


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line,expected",
    [("a,b,,,\r", "a,b"), ("a, ,", "a, "), (",,,", ""), ("x \t", "x"), ("Café,,", "Café"), ("", "")],
)
def test_strip_trailing_delimiters(spark, line, expected):
    assert one(spark, line, lambda c: strip_trailing_commas(strip_trailing_whitespace(c))) == expected


def test_hashed_random_value(spark):
    assert one(spark, 7, lambda c: uniform_int(42, "a", c, 1, 100), "bigint") == 99


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2/1/17", dt.date(2017, 2, 1)),
        ("02/01/17", dt.date(2017, 2, 1)),
        (" 2/1/2017 ", dt.date(2017, 2, 1)),
        ("2/30/17", dt.date(2017, 3, 2)),
        ("13/1/17", dt.date(2018, 1, 1)),
        ("2/1/98", dt.date(1998, 2, 1)),
        ("2/1/50", dt.date(1950, 2, 1)),
        ("2/1/49", dt.date(2049, 2, 1)),
        ("4/31/16", dt.date(2016, 5, 1)),
    ],
)
def test_lenient_dates(spark, text, expected):
    assert one(spark, text, parse_mdy) == expected


@pytest.mark.parametrize("text", ["2017-02-01", "2/1", "two/1/17", ""])
def test_unparseable_date_fails(spark, text):
    with pytest.raises(Exception, match="unparseable date_text"):
        one(spark, text, parse_mdy)


def test_unparseable_date_can_be_null(spark):
    assert one(spark, "2017-02-01", lambda c: parse_mdy(c, on_error="null")) is None


@pytest.mark.parametrize("text,expected", [("2/1/17", "17-2"), ("02/01/17", "17-02"), ("2/1/2017", "2017-2"), (" 2 / 1 / 17 ", "17-2")])
def test_text_month_keys(spark, text, expected):
    assert one(spark, text, text_month_key) == expected


def test_day_key_is_text_before_first_dash(spark):
    assert one(spark, "2017-02-01", text_day_key) == "2017"
    assert one(spark, " 2/1/17\r", text_day_key) == "2/1/17"


def test_trim_pad_keeps_inner_spaces_and_null(spark):
    assert one(spark, " \tBolt  Co \t", trim_pad) == "Bolt  Co"
    assert one(spark, None, trim_pad) is None


def test_leading_hour(spark):
    assert one(spark, " 9:05", leading_hour) == 9
    assert one(spark, "09:05:00", leading_hour) == 9
    with pytest.raises(Exception, match="without an hour"):
        one(spark, "noon", leading_hour)


def test_inner_whitespace_runs_become_one_space(spark):
    from tillroll.functions.text import squeeze_inner_spaces

    assert one(spark, " \tAnna \t  Maria\tLee ", squeeze_inner_spaces) == "Anna Maria Lee"
    # Only spaces and tabs are trimmed at the ends; an inner line break is an inner run.
    assert one(spark, "Anna\n\nLee\r", squeeze_inner_spaces) == "Anna Lee\r"


def test_prices_are_rounded_once(spark):
    from tillroll.functions.text import to_money_strict

    texts = ["1.00499999999999", "1.005", "-2.5", "1e3", "12,5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] and str(r[0]) for r in df.select(to_money_strict("t")).collect()] == ["1.00", "1.01", "-2.50", None, None, None]

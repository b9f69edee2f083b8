"""Lenient month/day/year dates, month keys and times of day as column expressions.

Sale dates arrive as text such as ``2/1/17``, ``02/01/17`` or `` 2/1/2017 ``.
A lenient reading takes January 1 of the year and adds ``month - 1`` months and
``day - 1`` days, so impossible days roll forward (``2/30/17`` is 2017-03-02)
and a month of 13 is January of the next year. Spark's ``to_date`` would reject
those and reads ``98`` as 2098, so the date is built arithmetically instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of, trim_line, trim_pad

# A month/day/year date: three runs of digits separated by slashes.
MDY_PATTERN = "^([0-9]+)/([0-9]+)/([0-9]+)$"
# Hours:minutes with optional :seconds.
HMS_PATTERN = "^([0-9]+):([0-9]+)(?::([0-9]+))?$"

DEFAULT_CENTURY_START = 1950


def _part(text: Column, idx: int) -> Column:
    """The idx-th (1-based) '/'-separated part; a single-character split needs no regex."""
    return F.try_element_at(F.split(text, "/"), F.lit(idx))


def two_digit_year_pivot(year_text: Column, century_start: int = DEFAULT_CENTURY_START) -> Column:
    """Year from its text: two digits fall in the hundred years from ``century_start``."""
    y = year_text.cast("int")
    pivot = century_start % 100
    base = century_start - pivot
    return F.when(
        F.length(year_text) == 2,
        F.when(y >= pivot, F.lit(base) + y).otherwise(F.lit(base + 100) + y),
    ).otherwise(y)


def rolled_date(year: Column, month: Column, day: Column) -> Column:
    """January 1 of ``year`` plus ``month - 1`` months plus ``day - 1`` days."""
    start = F.make_date(year, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(start, month - 1), day - 1)


def parse_mdy(
    c: Column | str,
    century_start: int = DEFAULT_CENTURY_START,
    on_error: str = "fail",
    what: str = "date_text",
) -> Column:
    """Lenient calendar date from month/day/year text.

    The text is trimmed of spaces and tabs first. ``on_error='fail'`` raises on
    text of another shape, naming the text; ``on_error='null'`` gives null.
    """
    text = trim_pad(col_of(c))
    ok = text.rlike(MDY_PATTERN)
    year = two_digit_year_pivot(_part(text, 3), century_start)
    parsed = rolled_date(year, _part(text, 1).cast("int"), _part(text, 2).cast("int"))
    if on_error == "fail":
        return F.when(ok, parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), F.coalesce(text, F.lit("<null>")), F.lit("'")))
        )
    return F.when(ok, parsed)


def parse_mdy_relative(c: Column | str, reference_year: Column, fallback_base: int) -> Column:
    """Lenient date whose two-digit year is ``2000 + y`` unless that passes ``reference_year``.

    A two-digit year that would land after ``reference_year`` takes the base
    ``fallback_base`` (1900) instead. Unparseable text gives null.
    """
    text = trim_pad(col_of(c))
    ok = text.rlike(MDY_PATTERN)
    y_text = _part(text, 3)
    y = y_text.cast("int")
    year = F.when(
        F.length(y_text) == 2,
        F.when(F.lit(2000) + y <= reference_year, F.lit(2000) + y).otherwise(F.lit(fallback_base) + y),
    ).otherwise(y)
    return F.when(ok, rolled_date(year, _part(text, 1).cast("int"), _part(text, 2).cast("int")))


def text_month_key(c: Column | str) -> Column:
    """The month key as the sales reports print it: third '/' token, '-', first token, each trimmed.

    ``2/1/17`` gives ``17-2``, ``02/01/17`` gives ``17-02`` and ``2/1/2017``
    gives ``2017-2``: spellings are not merged.
    """
    text = col_of(c)
    return F.concat(
        trim_pad(F.split_part(text, F.lit("/"), F.lit(3))),
        F.lit("-"),
        trim_pad(F.split_part(text, F.lit("/"), F.lit(1))),
    )


def calendar_month(date_col: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(date_col, "yyyy-MM")


def text_day_key(c: Column | str) -> Column:
    """The trimmed date text up to its first '-': the whole text for slash dates."""
    return F.substring_index(trim_line(col_of(c)), "-", 1)


def time_of_day_seconds(c: Column | str, on_error: str = "fail") -> Column:
    """Seconds since midnight from hours:minutes[:seconds] text, trimmed first."""
    text = trim_pad(col_of(c))
    ok = text.rlike(HMS_PATTERN)
    h = F.regexp_extract(text, HMS_PATTERN, 1).cast("bigint")
    m = F.regexp_extract(text, HMS_PATTERN, 2).cast("bigint")
    s_text = F.regexp_extract(text, HMS_PATTERN, 3)
    s = F.when(s_text == "", F.lit(0)).otherwise(s_text.cast("bigint"))
    secs = h * 3600 + m * 60 + s
    if on_error == "fail":
        return F.when(ok, secs).otherwise(
            F.raise_error(F.concat(F.lit("unparseable time_text: '"), F.coalesce(text, F.lit("<null>")), F.lit("'")))
        )
    return F.when(ok, secs)


def sale_timestamp(date_col: Column, seconds_col: Column) -> Column:
    """Timestamp without time zone at ``seconds_col`` seconds after midnight of ``date_col``."""
    return F.timestamp_add("SECOND", seconds_col, date_col.cast("timestamp_ntz"))


def leading_hour(c: Column | str) -> Column:
    """The integer before the first ':' of the trimmed time text; fails if there is none."""
    text = trim_pad(col_of(c))
    digits = F.regexp_extract(text, "^([0-9]+)", 1)
    return F.when(digits != "", digits.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("time_text without an hour: '"), F.coalesce(text, F.lit("<null>")), F.lit("'")))
    )


def ntz_literal(value) -> Column:
    """A timestamp-without-time-zone literal holding exactly the wall-clock time of ``value``.

    Built from ISO text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

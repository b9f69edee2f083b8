"""Line- and column-level preparation: positional fields, trailing delimiters, random columns, dates, month keys.

All are projections built from Spark expressions, evaluated inside the scan's
tasks with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import DEFAULT_CENTURY_START, calendar_month, parse_mdy, text_month_key
from tillroll.functions.hashing import uniform_int
from tillroll.functions.text import (
    regex_quote,
    strip_trailing_commas,
    strip_trailing_whitespace,
    to_bigint_strict,
    to_int_strict,
    to_money_strict,
    trim_line,
)

_CASTS = {"bigint": to_bigint_strict, "int": to_int_strict, "money": to_money_strict}


def project_fields(lines: DataFrame, fields: Sequence[tuple[int, str, str]], sep: str = ",", col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns picked by position from delimited text, quotes treated as ordinary characters.

    ``fields`` lists ``(position, name, type)`` with positions from 0 and types
    ``string``, ``bigint``, ``int`` or ``money``. Each picked field is trimmed of
    spaces, tabs and carriage returns; a missing field or a malformed number is
    null. Unlisted fields are ignored. ``keep`` names input columns to carry over.
    """
    parts = F.split(F.col(col), regex_quote(sep))
    out = []
    for pos, name, kind in fields:
        text = trim_line(F.try_element_at(parts, F.lit(pos + 1)))
        out.append((_CASTS[kind](text) if kind in _CASTS else text).alias(name))
    return lines.select(*keep, F.size(parts).alias("field_count"), *out)


def strip_trailing_delimiters(lines: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """Remove the trailing whitespace run, then the trailing run of ``sep``, each once."""
    return lines.withColumn(col, strip_trailing_commas(strip_trailing_whitespace(F.col(col)), sep))


def append_random_columns(df: DataFrame, key: str, seed: int, ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """One reproducible uniform integer column per ``name: (low, high)`` range, bounds inclusive.

    Each value is ``low + N mod (high - low + 1)`` where N is the first 8 hex
    digits of MD5('<seed>:<name>:<key>'), so it depends on the row key only.
    """
    ranges = ranges or {"random_1": (1, 100), "random_2": (1, 1000)}
    return df.withColumns({name: uniform_int(seed, name, F.col(key), lo, hi) for name, (lo, hi) in ranges.items()})


def normalize_dates(df: DataFrame, col: str = "date_text", century_start: int = DEFAULT_CENTURY_START, out: str = "sale_date") -> DataFrame:
    """Adds a lenient calendar date parsed from month/day/year text; other shapes fail the job."""
    return df.withColumn(out, parse_mdy(col, century_start))


def bucket_by_month(df: DataFrame, col: str = "date_text", month_key: str = "text", out: str = "year_month") -> DataFrame:
    """Adds the month key: ``'text'`` as written (``17-2``) or ``'calendar'`` (``2017-02``)."""
    if month_key == "text":
        return df.withColumn(out, text_month_key(col))
    if month_key == "calendar":
        return df.withColumn(out, calendar_month(parse_mdy(col)))
    raise ValueError("month_key must be 'text' or 'calendar'")

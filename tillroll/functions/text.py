"""Text column expressions used across the sales tables.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_pad``: space and tab, the padding the exports carry.
PAD_CHARS = " \t"
# Characters removed by ``trim_line``: padding plus a carriage return left by CRLF files.
LINE_PAD_CHARS = " \t\r"
# The whitespace class of ``strip_trailing_whitespace``: space, tab, CR, LF, VT, FF.
TRAILING_WHITESPACE = "[ \\t\\r\\n\\x0B\\f]+\\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_pad(c: Column | str) -> Column:
    """Trim spaces and tabs at both ends; null stays null."""
    return F.btrim(col_of(c), F.lit(PAD_CHARS))


def trim_line(c: Column | str) -> Column:
    """Trim spaces, tabs and carriage returns at both ends."""
    return F.btrim(col_of(c), F.lit(LINE_PAD_CHARS))


def squeeze_spaces(c: Column | str) -> Column:
    """Trim all whitespace at both ends and collapse inner whitespace runs to one space."""
    return F.regexp_replace(F.regexp_replace(col_of(c), "\\s+", " "), "^ | $", "")


def squeeze_inner_spaces(c: Column | str) -> Column:
    """Trim spaces and tabs at both ends and make every inner whitespace run one space."""
    return F.regexp_replace(trim_pad(c), "(?<=\\S)\\s+(?=\\S)", " ")


def strip_trailing_whitespace(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), TRAILING_WHITESPACE, "")


def strip_trailing_commas(c: Column | str, sep: str = ",") -> Column:
    return F.regexp_replace(col_of(c), "(?:" + regex_quote(sep) + ")+\\z", "")


def regex_quote(s: str) -> str:
    """``s`` as a regular expression matching it literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def is_signed_integer(c: Column | str) -> Column:
    """True when the text is an optionally signed run of decimal digits."""
    return col_of(c).rlike("^[+-]?[0-9]+$")


def to_bigint_strict(c: Column | str) -> Column:
    """Signed digits that fit a 64-bit integer, else null."""
    c = col_of(c)
    return F.when(is_signed_integer(c), c.try_cast("bigint"))


def to_int_strict(c: Column | str) -> Column:
    """Signed digits that fit a 32-bit integer, else null."""
    c = col_of(c)
    return F.when(is_signed_integer(c), c.try_cast("int"))


def to_money_strict(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A plain decimal number rounded half up to ``scale`` places, else null.

    Accepts an optional sign, digits and at most one decimal point; exponents,
    thousands separators and other text make the value null.
    """
    c = col_of(c)
    rounded = c.try_cast(f"decimal({precision},{scale})")
    return F.when(c.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$"), rounded)

"""Raw comma-separated export lines: splitting, validation, typing and quarantine.

Lines are parsed with Spark expressions only. One regular expression splits
a line into fields at commas outside double quotes; each field is trimmed,
unquoted and typed; a line that breaks its layout gets a rejection reason and
goes to a quarantine instead of the typed table. All of it runs inside the
scan's tasks, so loading scales with the number of lines and never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import to_bigint_strict, to_int_strict, to_money_strict

# One field followed by its comma: either a quoted field (doubled quotes inside,
# optional padding around) or any run of non-commas. The quantifiers are
# possessive: a quoted run can never step over a lone quote, so giving
# characters back would not change the match, and without backtracking the
# regex engine needs no stack per character of a long field.
FIELD_PATTERN = '([ \\t]*+"(?:[^"]++|"")*+"[ \\t]*+|[^,]*+),'


@dataclass(frozen=True)
class Layout:
    """Field names and types of one export file layout, in file order."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.fields)


LAYOUTS: dict[str, Layout] = {
    "receipts": Layout(
        "receipts",
        (("sale_id", "bigint"), ("date_text", "string"), ("time_text", "string"), ("store_id", "bigint"), ("customer_id", "bigint")),
    ),
    "line_items": Layout(
        "line_items", (("item_id", "bigint"), ("sale_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"))
    ),
    "products": Layout("products", (("product_id", "bigint"), ("description", "string"), ("price", "money"))),
    "stores": Layout(
        "stores",
        (
            ("store_id", "bigint"),
            ("store_name", "string"),
            ("address", "string"),
            ("city", "string"),
            ("zip", "string"),
            ("state", "string"),
            ("phone", "string"),
        ),
    ),
    "customers": Layout(
        "customers",
        (
            ("customer_id", "bigint"),
            ("name", "string"),
            ("birthday_text", "string"),
            ("address", "string"),
            ("city", "string"),
            ("zip", "string"),
            ("state", "string"),
            ("phone", "string"),
        ),
    ),
}


def drop_final_cr(value: Column) -> Column:
    return F.regexp_replace(value, "\\r\\z", "")


def _clean_field(raw: Column) -> Column:
    """Trim, remove enclosing quotes (a doubled quote inside becomes one), trim again; '' -> null."""
    t = F.btrim(raw, F.lit(" \t"))
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    v = F.when(quoted, F.btrim(inner, F.lit(" \t"))).otherwise(t)
    return F.when(v != "", v)


def split_fields(value: Column) -> Column:
    """The cleaned fields of a CSV line as ARRAY<STRING>; empty fields are null."""
    line = drop_final_cr(value)
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _clean_field)


def typed_value(text: Column, kind: str) -> Column:
    if kind == "bigint":
        return to_bigint_strict(text)
    if kind == "int":
        return to_int_strict(text)
    if kind == "money":
        return to_money_strict(text)
    return text


def rejection_reason(value: Column, fields: Column, layout: Layout, typed: dict[str, Column] | None = None) -> Column:
    """Why a line breaks ``layout`` (the first rule it breaks), or null if it loads.

    ``typed`` may give the already typed value of each numeric field, so that
    no field is parsed twice.
    """
    n = layout.width
    reason = F.when(F.btrim(drop_final_cr(value), F.lit(" \t")) == "", F.lit("blank line"))
    reason = reason.when(F.size(fields) < n, F.concat(F.lit(f"too few fields: "), F.size(fields).cast("string"), F.lit(f" of {n}")))
    extra = F.exists(F.slice(fields, n + 1, F.greatest(F.size(fields) - n, F.lit(1))), lambda x: x.isNotNull())
    reason = reason.when((F.size(fields) > n) & extra, F.lit(f"non-empty field after field {n}"))
    for i, (name, kind) in enumerate(layout.fields):
        if kind == "string":
            continue
        text = F.get(fields, F.lit(i))
        reason = reason.when(text.isNull(), F.lit(f"empty {name}"))
        value_of = typed[name] if typed is not None else typed_value(text, kind)
        reason = reason.when(value_of.isNull(), F.concat(F.lit(f"malformed {name}: '"), text, F.lit("'")))
    return reason


def with_fields(value: Column, result_of: Callable[[Column], Column]) -> Column:
    """``result_of(fields)`` for a line's fields, splitting the line once.

    Spark copies an expression to every place that refers to it, also into filters.
    As the variable of a function over a one-element array the fields are bound once.
    """
    return F.transform(F.array(split_fields(value)), result_of)[0]


def parse_layout(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every line with ``reason`` (null when it loads) and its typed fields.

    The output keeps ``line_id, file_name, line_no, value`` for the quarantine.
    """

    def parsed(fields: Column) -> Column:
        typed = {name: typed_value(F.get(fields, F.lit(i)), kind) for i, (name, kind) in enumerate(layout.fields)}
        reason = rejection_reason(F.col("value"), fields, layout, typed)
        return F.struct(reason.alias("reason"), *[c.alias(name) for name, c in typed.items()])

    kept = ["line_id", "file_name", "line_no", "value"]
    return lines.select(*kept, with_fields(F.col("value"), parsed).alias("_p")).select(*kept, "_p.*")


def layout_of(file_name: Column) -> Column:
    """The layout named by a file's prefix before its first '-'."""
    return F.substring_index(file_name, "-", 1)


def lines_of_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Export lines of the files whose name starts with ``<layout>-``."""
    return lines.where(F.col("file_name").startswith(f"{layout}-"))


def accepted_rows(parsed: DataFrame, layout: Layout) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("line_id", *[n for n, _ in layout.fields])


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "value", "reason")


def load_export(lines: DataFrame, layout: str) -> tuple[DataFrame, DataFrame]:
    """(typed accepted rows, quarantined lines with a reason) for one layout's files."""
    spec = LAYOUTS[layout]
    parsed = parse_layout(lines_of_layout(lines, layout), spec)
    return accepted_rows(parsed, spec), quarantined_rows(parsed)


def loads(value: Column, layout_name: Column) -> Column:
    """Whether a line loads under the layout its file names; false for an unknown layout."""

    def accepted(fields: Column) -> Column:
        known = F.when(F.lit(False), F.lit(False))
        for name, spec in LAYOUTS.items():
            extra = F.exists(F.slice(fields, spec.width + 1, F.greatest(F.size(fields), F.lit(1))), lambda x: x.isNotNull())
            ok = (F.size(fields) >= spec.width) & ~extra
            for i, (_, kind) in enumerate(spec.fields):
                if kind != "string":
                    ok = ok & typed_value(F.get(fields, F.lit(i)), kind).isNotNull()
            known = known.when(layout_name == name, ok)
        return known.otherwise(F.lit(False))

    return with_fields(value, accepted)


def write_loaded(accepted: DataFrame, quarantine: DataFrame, table_dir: str, quarantine_dir: str, mode: str = "errorifexists") -> None:
    """Write the typed rows and the quarantine as Parquet tables."""
    accepted.write.mode(mode).parquet(table_dir)
    quarantine.write.mode(mode).parquet(quarantine_dir)

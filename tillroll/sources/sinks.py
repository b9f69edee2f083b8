"""Text outputs: keyed part files and the fixed report layouts.

Every writer sorts first and writes with ``write.text``: the sort range-
partitions the rows, so part files read in name order give the whole result
in order, and no row travels through the driver. Writers refuse an output
folder that already exists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def write_keyed_text(df: DataFrame, path: str, value: str, key: str | None = None, order_by: list | None = None) -> None:
    """Part files of ``key<TAB>value`` lines (or the value alone), in ``order_by`` order."""
    ordered = df.orderBy(*(order_by or ([key] if key else [value])))
    cols = [_text(F.col(key)), _text(F.col(value))] if key else [_text(F.col(value))]
    ordered.select(F.concat_ws("\t", *cols).alias("value")).write.mode("errorifexists").text(path)


@dataclass(frozen=True)
class ReportLayout:
    order: Callable[[], list]
    line: Callable[[], Column]


def _timeline_line() -> Column:
    entries = F.transform("sales", lambda e: F.concat(e["time_text"], F.lit(" "), e["sale_id"].cast("string"), F.lit(", ")))
    return F.concat(F.col("day"), F.lit("\t"), F.array_join(entries, ""))


def _leaderboard_line() -> Column:
    entries = F.transform(
        "stores",
        lambda s: F.concat(
            F.lit("("), _text(s["revenue"]), F.lit(",("),
            _text(s["store_name"]), F.lit(","), _text(s["state"]), F.lit("))"),
        ),
    )
    return F.concat(F.lit("("), F.col("year_month"), F.lit(",List("), F.array_join(entries, ", "), F.lit("))"))


# The report layouts: sort order and line text of each.
LAYOUTS: dict[str, ReportLayout] = {
    "daily_count": ReportLayout(lambda: ["date_text"], lambda: F.concat_ws("\t", "date_text", _text(F.col("sale_count")))),
    "calendar_count": ReportLayout(
        lambda: ["sale_date"],
        lambda: F.concat(F.lit("Date: "), _text(F.col("sale_date")), F.lit(", Total Sales: "), _text(F.col("sale_count"))),
    ),
    "timeline": ReportLayout(lambda: ["day"], _timeline_line),
    "products": ReportLayout(
        lambda: [F.desc("price"), "product_id"],
        lambda: F.concat_ws(",", _text(F.col("product_id")), _text(F.col("description")), _text(F.col("price"))),
    ),
    "products_spaced": ReportLayout(
        lambda: [F.desc("price"), "product_id"],
        lambda: F.concat_ws(", ", _text(F.col("product_id")), _text(F.col("description")), _text(F.col("price"))),
    ),
    "revenue": ReportLayout(
        lambda: ["state", "store_id"],
        lambda: F.concat_ws(", ", _text(F.col("state")), _text(F.col("store_id")), _text(F.col("revenue"))),
    ),
    "revenue_lenient": ReportLayout(
        lambda: [F.concat(F.col("state"), F.lit(", "), F.col("store_id").cast("string"))],
        lambda: F.concat(_text(F.col("state")), F.lit(", "), _text(F.col("store_id")), F.lit(","), _text(F.col("revenue"))),
    ),
    "leaderboard": ReportLayout(lambda: ["year_month"], _leaderboard_line),
    "appended": ReportLayout(
        lambda: ["line_id"],
        lambda: F.concat_ws(", ", _text(F.col("value")), _text(F.col("random_1")), _text(F.col("random_2"))),
    ),
}


def render_report(df: DataFrame, layout: str) -> DataFrame:
    """The report lines of ``df`` in order, as one ``value`` column."""
    spec = LAYOUTS[layout]
    return df.orderBy(*spec.order()).select(spec.line().alias("value"))


def write_report(df: DataFrame, path: str, layout: str) -> None:
    """Sort ``df`` for ``layout``, render its lines and write them as text part files."""
    render_report(df, layout).write.mode("errorifexists").text(path)


def write_lines_per_file(df: DataFrame, path: str, file_col: str = "file_name", order_col: str = "line_no", value: str = "value") -> None:
    """One folder per source file (``<path>/<file_col>=<name>/``) holding its lines in order.

    The rows are range-partitioned on (file, line), so a large file is spread
    over several tasks; its part files read in name order give its lines in
    order.
    """
    ordered = df.repartitionByRange(file_col, order_col).sortWithinPartitions(file_col, order_col)
    ordered.select(file_col, F.col(value).alias("value")).write.mode("errorifexists").partitionBy(file_col).text(path)

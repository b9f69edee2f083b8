"""Readers for headerless comma-separated export files (a file, a folder or a glob).

Files are read as lines and parsed with the same rules as the export-line
loaders (``tillroll.sources.exports``): commas inside double quotes do not
split, enclosing quotes are removed, fields are trimmed, trailing empty
fields are allowed. The readers are strict by default: a line that breaks its
layout fails the job, naming the file and the line. ``on_error='drop'`` skips
such lines instead (use ``load_export`` to keep them in a quarantine).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.exports import LAYOUTS, parse_layout


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines with ``line_id``, ``file_name``, ``line_no`` and ``value``.

    ``line_no`` counts from 1 through the file; several files are numbered on in
    the order of their paths, so the highest number is always the last line.
    Spark reads a file in blocks at once. A first pass counts the lines of each
    block, and a line's number is its place in its block after those of the blocks
    before. Only those counts, one row for each block, are ordered in one task, and
    Spark drops that pass where nothing uses ``line_no``.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
        "value",
    )
    blocks = raw.groupBy("_file", "_block").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return raw.join(blocks, ["_file", "_block"], "left").select(
        "line_id",
        F.regexp_extract("_file", "[^/]*$", 0).alias("file_name"),
        (F.col("line_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
        "value",
    )


def read_layout(spark: SparkSession, path: str, layout: str, on_error: str = "fail", keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one layout from delimited files; ``keep`` adds columns of ``read_lines``."""
    spec = LAYOUTS[layout]
    parsed = parse_layout(read_lines(spark, path), spec)
    if on_error == "fail":
        error = F.raise_error(
            F.concat(F.lit(f"malformed {layout} line in "), F.col("file_name"), F.lit(": "), F.col("reason"), F.lit(" in '"), F.col("value"), F.lit("'"))
        )
        checked = parsed.where(F.when(F.col("reason").isNotNull(), error).isNull())
    elif on_error == "drop":
        checked = parsed.where(F.col("reason").isNull())
    else:
        raise ValueError("on_error must be 'fail' or 'drop'")
    return checked.select(*[n for n, _ in spec.fields], *keep)


def read_sales(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Sale headers: sale_id, date_text, time_text, store_id, customer_id; date and time stay text."""
    return read_layout(spark, path, "receipts", on_error)


def read_line_items(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Line items: item_id, sale_id, product_id, quantity; repeated lines are all kept."""
    return read_layout(spark, path, "line_items", on_error)


def read_products(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Catalogue: product_id, description, price as DECIMAL(12,2) rounded half up."""
    return read_layout(spark, path, "products", on_error)


def read_stores(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Stores: store_id, store_name, address, city, zip, state, phone (all trimmed text but the id)."""
    return read_layout(spark, path, "stores", on_error)


def read_customers(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Customers: customer_id, name, birthday_text, address, city, zip, state, phone."""
    return read_layout(spark, path, "customers", on_error)


@dataclass(frozen=True)
class ExportFiles:
    """A folder of headerless exports, ``<table>.csv`` each, that jobs take in place of a table folder.

    The line number stands in for what the exports do not say. Of a repeated product
    or store the last line counts. Sales carry no time of receipt, so theirs is set to
    one microsecond a line, and the last line counts there too; jobs that report how
    late a sale came in need the real times and so the tables.
    """

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{table}.csv"
        if table == "export_lines":
            return read_lines(spark, f"{self.folder.rstrip('/')}/*.csv")
        if table == "receipts":
            since = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, line_no * 0.000001BD)")
            return read_layout(spark, path, table, keep=["line_no"]).withColumn("received_at", since).drop("line_no")
        return read_layout(spark, path, table, keep=["line_no"] if table in ("products", "stores") else [])

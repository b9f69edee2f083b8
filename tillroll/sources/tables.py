"""Typed access to the sales tables stored as Parquet.

A table folder holds one ``<name>.parquet`` per table. Reads are lazy: Spark
prunes columns and pushes filters into the Parquet scan, so a query that needs
two columns reads only those two.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECEIPTS = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LINE_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("line_no", T.LongType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthday_text", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

LINE_PRICES = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("unit_price", T.DecimalType(12, 2))])

STORE_OPENINGS = T.StructType([T.StructField("store_id", T.LongType()), T.StructField("opened_on", T.DateType())])

SCHEMAS: dict[str, T.StructType] = {
    "receipts": RECEIPTS,
    "line_items": LINE_ITEMS,
    "products": PRODUCTS,
    "stores": STORES,
    "customers": CUSTOMERS,
    "export_lines": EXPORT_LINES,
    "till_exports": EXPORT_LINES,
    "line_prices": LINE_PRICES,
    "store_openings": STORE_OPENINGS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class TableSource(Protocol):
    """Anything that can stand in for a table folder, such as a folder of export files."""

    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


def read_table(spark: SparkSession, folder: str | TableSource, name: str) -> DataFrame:
    """One sales table from ``folder``, with its declared column types.

    The columns are selected and cast by name, so a file with extra columns or
    a wider physical type still yields the documented schema.
    """
    if not isinstance(folder, str):
        return folder.read(spark, name)
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class SalesTables:
    """The five sales tables and the raw export lines of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str | TableSource):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def with_row_identity(self, name: str) -> DataFrame:
        """The table plus ``row_file`` and ``row_index``: where each row sits in storage.

        Both come from the Parquet scan's metadata, so they do not depend on how
        the scan is split into tasks and stay the same when a task is re-run.
        """
        raw = self.spark.read.parquet(table_path(self.folder, name))
        schema = SCHEMAS[name]
        return raw.select(
            *[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields],
            F.regexp_extract(F.col("_metadata.file_path"), "[^/]*$", 0).alias("row_file"),
            F.col("_metadata.row_index").alias("row_index"),
        )

"""Small hand-built sales tables for the tests, written as Parquet folders.

All rows are invented for the tests. ``clean_tables`` follows a five-product,
four-store shop; ``dirty_tables`` adds a revised product, unknown keys and a
sale of an unknown store.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from tillroll.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2017, 3, 1, 12, 0, 0)

CLEAN = {
    "products": [
        (1, "Hammer", Decimal("10.00"), 1),
        (2, 'Saw 7" blade', Decimal("25.50"), 2),
        (3, "Drill", Decimal("25.50"), 3),
        (4, "Glue", Decimal("0.25"), 4),
        (5, "Compressor", Decimal("100.00"), 5),
    ],
    "stores": [
        (1, "Acme", "1 Main", "Austin", "78701", "Texas", "512 555 0101", 1),
        (2, "Acme", "2 Main", "Dallas", "75201", "Texas", "214 555 0102", 2),
        (3, "Bolt ", "3 Elm", "Boston", "2108", "Massachusetts", "617 555 0103", 3),
        (10, "Zenith", "10 Oak", "Waco", "76701", "Texas", "254 555 0110", 4),
    ],
    "receipts": [
        (1, "2/1/17", "09:30:00", 1, 1, T0),
        (10, "2/1/17", "14:00:00", 10, 1, T0),
        (2, "2/1/17", "14:00:00", 2, 2, T0),
        (4, "02/01/17", "08:00:00", 3, 2, T0),
        (5, "10/5/17", "12:00:00", 10, 1, T0),
        (6, "12/31/16", "23:59:59", 1, 2, T0),
    ],
    "line_items": [
        (1, 1, 1, 2),
        (2, 2, 2, 2),
        (3, 10, 3, 2),
        (4, 10, 1, 2),
        (5, 4, 4, 4),
        (6, 5, 5, 1),
    ],
    "customers": [
        (1, "Customer One", "3/4/80", "5 Pine", "Austin", "78702", "Texas", "512 555 0150"),
        (2, "Customer Two", "11/30/95", "6 Ash", "Boston", "02109", "Massachusetts", "617 555 0151"),
    ],
    "export_lines": [
        (1, "products-000.csv", 1, "1,Hammer,10.00"),
    ],
}

DIRTY_EXTRA = {
    "products": [(1, "Hammer v2", Decimal("12.00"), 6)],
    "line_items": [(7, 1, 99, 3), (8, 77, 1, 1), (9, 7, 4, 8)],
    "receipts": [(7, "3/3/17", "10:00:00", 42, 1, T0)],
}


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("errorifexists").parquet(table_path(folder, name))
    return folder


def clean_tables(spark: SparkSession, folder: str) -> str:
    return write_tables(spark, folder, CLEAN)


def dirty_tables(spark: SparkSession, folder: str, only: tuple[str, ...] | None = None) -> str:
    tables = {k: list(v) for k, v in CLEAN.items()}
    for name, rows in DIRTY_EXTRA.items():
        if only is None or name in only:
            tables[name] = tables[name] + rows
    return write_tables(spark, folder, tables)

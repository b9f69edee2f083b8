"""Catalogue lines whose commas were not quoted, put together again.

An export writes ``7,Saw, 7" blade,1,299.00`` for the product ``Saw, 7" blade`` at 1,299.00. Read
from both ends, such a line is clear: the first field is the id, the last one the price, a single
digit before a price below 1000 its thousands, and all between the description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import to_bigint_strict, to_money_strict
from tillroll.plans.exports import _FIELDS, _typed_sql
from tillroll.sources.exports import LAYOUTS, accepted_rows, lines_of_layout, parse_layout, quarantined_rows, with_fields
from tillroll.sources.tables import read_table

MONEY = "decimal(12,2)"


def _read_from_both_ends(fields: Column) -> Column:
    """The product in a line with too many fields: ``product_id, description, price``, null where it can't be read."""
    filled = F.array_max(F.transform(fields, lambda x, i: F.when(x.isNotNull(), i + 1)))
    price, digit = to_money_strict(F.get(fields, filled - 1)), F.get(fields, filled - 2)
    split = F.coalesce(digit.rlike("^[1-9]\\z") & (price >= 0) & (price < 1000), F.lit(False))
    between = F.array_compact(F.slice(fields, F.lit(2), F.greatest(filled - 2 - split.cast("int"), F.lit(0))))
    parts = F.struct(
        to_bigint_strict(F.get(fields, F.lit(0))).alias("product_id"),
        F.when(F.size(between) > 0, F.array_join(between, ", ")).alias("description"),
        F.when(split, price + digit.cast(MONEY) * 1000).otherwise(price).cast(MONEY).alias("price"),
    )
    return F.when(filled > LAYOUTS["products"].width, parts)


def repaired_products(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rejected catalogue lines as ``line_id, product_id, description, price``, and those that stay rejected.

    Takes quarantined lines (``line_id, file_name, line_no, value, reason``). A line stays, with its
    reason, unless it has a value after the third field, a valid id first and a valid price last.
    """
    read = lines.withColumn("read", with_fields(F.col("value"), _read_from_both_ends))
    whole = F.coalesce(F.col("read.product_id").isNotNull() & F.col("read.price").isNotNull(), F.lit(False))
    return read.where(whole).select("line_id", "read.*"), read.where(~whole).drop("read")


def load_whole_catalogue(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed products of all catalogue lines that load or can be repaired, and the quarantine of the others."""
    layout = LAYOUTS["products"]
    parsed = parse_layout(lines_of_layout(lines, "products"), layout)
    repaired, left = repaired_products(quarantined_rows(parsed))
    return accepted_rows(parsed, layout).unionByName(repaired), left


def repair_catalogue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Products recovered from rejected catalogue lines with unquoted commas."""
    parsed = parse_layout(lines_of_layout(read_table(spark, folder, "export_lines"), "products"), LAYOUTS["products"])
    return repaired_products(quarantined_rows(parsed))[0]


_LAST = _typed_sql("f[n]", "money")

REPAIR_CATALOGUE_LINES_SQL = f"""
WITH l AS (
    SELECT line_id, f, list_max(list_transform(range(1, len(f) + 1), lambda i: CASE WHEN f[i] IS NOT NULL THEN i END)) AS n
    FROM (SELECT *, {_FIELDS} AS f FROM export_lines WHERE starts_with(file_name, 'products-'))),
p AS (
    SELECT line_id, n, f, {_typed_sql('f[1]', 'bigint')} AS product_id, {_LAST} AS price,
        coalesce(regexp_matches(f[n - 1], '^[1-9]$') AND {_LAST} >= 0 AND {_LAST} < 1000, false) AS split
    FROM l WHERE n > 3)
SELECT line_id, product_id, nullif(array_to_string(list_filter(f[2:(CASE WHEN split THEN n - 2 ELSE n - 1 END)], lambda x: x IS NOT NULL), ', '), '') AS description,
    CAST(CASE WHEN split THEN price + 1000 * CAST(f[n - 1] AS INT) ELSE price END AS DECIMAL(12,2)) AS price
FROM p WHERE product_id IS NOT NULL AND price IS NOT NULL"""

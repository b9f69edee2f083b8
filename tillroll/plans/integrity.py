"""Data quality of the sales tables: repeats, orphans, deduplication and enrichment.

Orphan checks join a fact table with the distinct keys of the referenced
table (reduced by partial aggregation before any shuffle), so a check never
multiplies rows and never moves a whole dimension row across the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import MDY_PATTERN, rolled_date, two_digit_year_pivot
from tillroll.functions.text import squeeze_inner_spaces, trim_pad
from tillroll.operators.joins import attach_sales, check_references, join_dimension, line_amount, orphan_error
from tillroll.operators.keys import latest_receipts
from tillroll.operators.revenue import lenient_line_items
from tillroll.plans.sql_common import LATEST_RECEIPTS, pad_trim
from tillroll.sources.tables import SalesTables, read_table

RECEIPT_COLUMNS = ["sale_id", "date_text", "time_text", "store_id", "customer_id", "received_at"]
LINE_COLUMNS = ["item_id", "sale_id", "product_id", "quantity"]


def repeated_keys(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys on two or more rows: ``copies`` rows, ``variants`` distinct rows (nulls equal).

    Identical rows are first counted together, so the second aggregation sees
    one row per distinct variant; both aggregations combine partially before
    their shuffle.
    """
    per_variant = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_variant.groupBy(key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("copies") >= 2)


def repeated_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids on more than one sales row and how many distinct versions they have."""
    return repeated_keys(read_table(spark, folder, "receipts"), "sale_id", RECEIPT_COLUMNS)


def repeated_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids on more than one line row and whether the copies are identical."""
    rep = repeated_keys(read_table(spark, folder, "line_items"), "item_id", LINE_COLUMNS)
    return rep.select("item_id", "copies", (F.col("variants") == 1).alias("identical"))


def dedupe_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """One sales row per sale id, the one received last."""
    return latest_receipts(read_table(spark, folder, "receipts")).select(*RECEIPT_COLUMNS)


def _orphans(t: SalesTables) -> list[tuple[str, DataFrame, str, DataFrame, str, str]]:
    """(relation, referring rows, key column, referenced table, referenced key, row id column)."""
    items = t.line_items
    receipts = t.receipts
    return [
        ("line_items.sale_id", items, "sale_id", t.receipts, "sale_id", "item_id"),
        ("line_items.product_id", items, "product_id", t.products, "product_id", "item_id"),
        ("receipts.store_id", receipts, "store_id", t.stores, "store_id", "sale_id"),
        ("receipts.customer_id", receipts.where(F.col("customer_id").isNotNull()), "customer_id", t.customers, "customer_id", "sale_id"),
    ]


TARGETS = {
    "line_items.sale_id": "receipts",
    "line_items.product_id": "products",
    "receipts.store_id": "stores",
    "receipts.customer_id": "customers",
}


def orphan_references_of(t: SalesTables, strict: bool = False) -> DataFrame:
    """Every row whose reference has no match: relation, referring row id, missing value.

    A null store_id is an orphan; a null customer_id is an anonymous sale and
    is not. With ``strict=True`` the job instead fails on the first orphan,
    naming the relation and the key.
    """
    parts = []
    for relation, df, key, dim, dim_key, row_id in _orphans(t):
        rows = df.select(F.col(row_id).alias("row_id"), F.col(key))
        missing = check_references(rows, dim, key, dim_key, "report")
        if strict:
            # Every reported row is an orphan, so the first one evaluated fails the job.
            missing = missing.where(orphan_error(relation, TARGETS[relation], F.col(key)).isNull())
        parts.append(missing.select(F.lit(relation).alias("relation"), "row_id", F.col(key).alias("ref_value")))
    return reduce(DataFrame.unionAll, parts)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report every unmatched reference across the sales tables."""
    return orphan_references_of(SalesTables(spark, folder))


def referential_integrity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per relation: referring rows checked, orphan rows and distinct missing values."""
    t = SalesTables(spark, folder)
    parts = []
    for relation, df, key, dim, dim_key, _ in _orphans(t):
        keys = dim.select(F.col(dim_key).alias(key)).distinct().withColumn("_hit", F.lit(True))
        # Count per referring key value first, so the join sees each value once.
        per_value = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        joined = per_value.join(keys, key, "left")
        miss = F.col("_hit").isNull()
        parts.append(
            joined.agg(
                F.sum("_n").alias("checked"),
                F.coalesce(F.sum(F.when(miss, F.col("_n"))), F.lit(0)).alias("orphans"),
                F.count(F.when(miss & F.col(key).isNotNull(), F.lit(1))).alias("missing_values"),
            ).select(F.lit(relation).alias("relation"), F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
                     F.col("orphans").cast("bigint").alias("orphans"), F.col("missing_values").cast("bigint").alias("missing_values"))
        )
    return reduce(DataFrame.unionAll, parts)


def receipts_with_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with its store's trimmed name and state; unknown stores keep the sale."""
    t = SalesTables(spark, folder)
    stores = t.stores.select("store_id", trim_pad("store_name").alias("store_name"), trim_pad("state").alias("state"))
    return join_dimension(t.receipts.select("sale_id", "date_text", "store_id"), stores, "store_id", "keep").select(
        "sale_id", "date_text", "store_id", "store_name", "state"
    )


def priced_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with each matching product's price and the amount; unknown products keep the line."""
    t = SalesTables(spark, folder)
    priced = join_dimension(t.line_items, t.products.select("product_id", "price"), "product_id", "keep")
    return priced.select(*LINE_COLUMNS, "price", line_amount(F.col("quantity"), F.col("price")).alias("amount"))


def line_items_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with each matching sale's store and date text; unknown sales keep the line."""
    t = SalesTables(spark, folder)
    joined = attach_sales(t.line_items, t.receipts, "keep")
    return joined.select(*LINE_COLUMNS, "store_id", "date_text", "time_text")


def line_items_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with price, store and state, defaults for unknown keys, last row for repeated keys."""
    t = SalesTables(spark, folder)
    return lenient_line_items(t.line_items, t.receipts, t.stores, t.products)


# Two-digit birthday years: 2000 + y up to 2018, else 1900 + y.
BIRTHDAY_CENTURY_START = 1919


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with squeezed names, parsed birthdays, trimmed states and digit-only phones."""
    c = read_table(spark, folder, "customers")
    text = trim_pad("birthday_text")
    ok = text.rlike(MDY_PATTERN)
    parts = F.split(text, "/")
    part = [F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3)]
    year = two_digit_year_pivot(part[2], BIRTHDAY_CENTURY_START)
    birthday = F.when(ok, rolled_date(year, part[0].cast("int"), part[1].cast("int")))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return c.select(
        "customer_id",
        squeeze_inner_spaces("name").alias("name"),
        birthday.alias("birthday"),
        "city",
        "zip",
        trim_pad("state").alias("state"),
        F.when(digits != "", digits).alias("phone_digits"),
    )


REPEATED_RECEIPTS_SQL = """
SELECT sale_id, sum(n) AS copies, count(*) AS variants FROM (
    SELECT sale_id, date_text, time_text, store_id, customer_id, received_at, count(*) AS n
    FROM receipts GROUP BY ALL) GROUP BY sale_id HAVING sum(n) >= 2"""

REPEATED_LINE_ITEMS_SQL = """
SELECT item_id, sum(n) AS copies, count(*) = 1 AS identical FROM (
    SELECT item_id, sale_id, product_id, quantity, count(*) AS n FROM line_items GROUP BY ALL)
GROUP BY item_id HAVING sum(n) >= 2"""

DEDUPE_RECEIPTS_SQL = f"SELECT sale_id, date_text, time_text, store_id, customer_id, received_at FROM ({LATEST_RECEIPTS})"

ORPHAN_REFERENCES_SQL = """
SELECT 'line_items.sale_id' AS relation, item_id AS row_id, sale_id AS ref_value FROM line_items
    WHERE sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM receipts WHERE sale_id IS NOT NULL)
UNION ALL
SELECT 'line_items.product_id', item_id, product_id FROM line_items
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'receipts.store_id', sale_id, store_id FROM receipts
    WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'receipts.customer_id', sale_id, customer_id FROM receipts
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)"""

REFERENTIAL_INTEGRITY_SUMMARY_SQL = """
WITH o AS (""" + ORPHAN_REFERENCES_SQL + """),
c AS (
    SELECT 'line_items.sale_id' AS relation, count(*) AS checked FROM line_items
    UNION ALL SELECT 'line_items.product_id', count(*) FROM line_items
    UNION ALL SELECT 'receipts.store_id', count(*) FROM receipts
    UNION ALL SELECT 'receipts.customer_id', count(customer_id) FROM receipts)
SELECT c.relation, c.checked, count(o.relation) AS orphans, count(DISTINCT o.ref_value) AS missing_values
FROM c LEFT JOIN o ON c.relation = o.relation GROUP BY c.relation, c.checked"""

RECEIPTS_WITH_STORES_SQL = f"""
SELECT r.sale_id, r.date_text, r.store_id, {pad_trim('s.store_name')} AS store_name, {pad_trim('s.state')} AS state
FROM receipts r LEFT JOIN stores s ON r.store_id = s.store_id"""

PRICED_LINE_ITEMS_SQL = """
SELECT li.item_id, li.sale_id, li.product_id, li.quantity, p.price, li.quantity * p.price AS amount
FROM line_items li LEFT JOIN products p ON li.product_id = p.product_id"""

LINE_ITEMS_WITH_SALES_SQL = """
SELECT li.item_id, li.sale_id, li.product_id, li.quantity, r.store_id, r.date_text, r.time_text
FROM line_items li LEFT JOIN receipts r ON li.sale_id = r.sale_id"""

LINE_ITEMS_WITH_DEFAULTS_SQL = f"""
WITH p AS (SELECT product_id, price FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) rn FROM products) WHERE rn = 1),
s AS (SELECT sale_id, store_id FROM ({LATEST_RECEIPTS})),
st AS (SELECT store_id, {pad_trim('state')} AS state FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY line_no DESC) rn FROM stores) WHERE rn = 1)
SELECT li.item_id, li.sale_id, li.product_id, COALESCE(p.price, 0) AS price, COALESCE(s.store_id, 0) AS store_id,
    COALESCE(st.state, '') AS state, COALESCE(li.quantity * COALESCE(p.price, 0), 0) AS amount
FROM line_items li LEFT JOIN p ON li.product_id = p.product_id LEFT JOIN s ON li.sale_id = s.sale_id
LEFT JOIN st ON COALESCE(s.store_id, 0) = st.store_id"""

_BDAY = pad_trim("birthday_text")
_BYEAR = f"split_part({_BDAY}, '/', 3)"

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, trim(regexp_replace(name, '\\s+', ' ', 'g')) AS name,
    CASE WHEN regexp_matches({_BDAY}, '^[0-9]+/[0-9]+/[0-9]+$') THEN CAST(
        make_date(CASE WHEN length({_BYEAR}) = 2 THEN (CASE WHEN CAST({_BYEAR} AS INT) <= 18 THEN 2000 ELSE 1900 END) + CAST({_BYEAR} AS INT)
                  ELSE CAST({_BYEAR} AS INT) END, 1, 1)
        + to_months(CAST(split_part({_BDAY}, '/', 1) AS INT) - 1) + to_days(CAST(split_part({_BDAY}, '/', 2) AS INT) - 1) AS DATE) END AS birthday,
    city, zip, {pad_trim('state')} AS state, NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits
FROM customers"""

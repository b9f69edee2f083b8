"""Product catalogue and store list: top prices, revisions, duplicates and unused entries.

Both tables are dimensions whose size follows the catalogue, not the sales;
where a query also touches line items or sales, those are reduced to their
distinct keys (a partial aggregation inside each map task) before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import squeeze_spaces, trim_pad
from tillroll.operators.keys import latest_products, latest_stores
from tillroll.operators.rankings import top_n
from tillroll.plans.sql_common import LATEST_PRODUCTS, LATEST_STORES, pad_trim
from tillroll.sources.tables import read_table

TOP_PRODUCTS = 10


def top_priced_products_of(products: DataFrame, n: int = TOP_PRODUCTS, ties: str = "collapse") -> DataFrame:
    """The ``n`` most expensive products.

    ``ties='collapse'`` keeps one product per distinct price – the lowest
    product_id, then the lowest line_no – so equal prices count once.
    ``ties='keep'`` is the ordinary top ``n`` rows by price, product_id, line_no.
    """
    rows = products.select("product_id", "line_no", trim_pad("description").alias("description"), "price")
    if ties == "keep":
        return top_n(rows, [F.desc("price"), F.asc("product_id"), F.asc("line_no")], n)
    if ties != "collapse":
        raise ValueError("ties must be 'collapse' or 'keep'")
    # The n highest distinct prices: a bounded list of at most n values.
    prices = top_n(rows.select("price").distinct(), [F.desc("price")], n)
    candidates = rows.join(F.broadcast(prices), "price", "left_semi")
    best = candidates.groupBy("price").agg(F.min(F.struct("product_id", "line_no", "description")).alias("p"))
    return best.select("p.product_id", "p.description", "price").orderBy(F.desc("price"))


def top_priced_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most expensive products, one per distinct price."""
    return top_priced_products_of(read_table(spark, folder, "products"))


def top_products_keep_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most expensive product rows, equal prices kept apart."""
    top = top_priced_products_of(read_table(spark, folder, "products"), ties="keep")
    return top.select("product_id", "line_no", "description", "price")


def latest_products_table(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue cut to its last row per product."""
    return latest_products(read_table(spark, folder, "products")).select("product_id", "description", "price", "line_no")


def latest_stores_table(spark: SparkSession, folder: str) -> DataFrame:
    """The store list cut to its last row per store."""
    return latest_stores(read_table(spark, folder, "stores")).select("store_id", "store_name", "city", "state", "line_no")


def product_price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Products with two or more catalogue rows, their first and last price and the change."""
    p = read_table(spark, folder, "products")
    g = p.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("price", "line_no").alias("first_price"),
        F.max_by("price", "line_no").alias("last_price"),
    )
    return g.where(F.col("rows") >= 2).withColumn(
        "change", (F.col("last_price") - F.col("first_price")).cast("decimal(13,2)")
    )


def description_key(c: str = "description"):
    """Description for duplicate detection: trimmed, inner whitespace squeezed, lower-cased."""
    return F.lower(squeeze_spaces(c))


def product_description_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions shared by several products, ignoring case and spacing."""
    p = latest_products(read_table(spark, folder, "products")).where(F.col("description").isNotNull())
    g = p.groupBy(description_key().alias("description_key")).agg(
        F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("product_id")).alias("product_ids")
    )
    return g.where(F.col("products") >= 2)


def merged_store_names(spark: SparkSession, folder: str) -> DataFrame:
    """(store_name, state) pairs held by several stores, which monthly rankings merge."""
    s = latest_stores(read_table(spark, folder, "stores"))
    g = s.groupBy("store_name", "state").agg(
        F.count(F.lit(1)).alias("stores"), F.sort_array(F.collect_list("store_id")).alias("store_ids")
    )
    return g.where(F.col("stores") >= 2)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products that no line item names."""
    p = latest_products(read_table(spark, folder, "products"))
    sold = read_table(spark, folder, "line_items").select("product_id").distinct()
    return p.join(sold, "product_id", "left_anti").select("product_id", "description", "price")


def stores_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stores that no sales row names."""
    s = latest_stores(read_table(spark, folder, "stores"))
    used = read_table(spark, folder, "receipts").select("store_id").distinct()
    return s.join(used, "store_id", "left_anti").select("store_id", "store_name", "state")


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row of a product as a price revision, with the export lines it held for.

    ``valid_to_line`` is the line before the product's next row (null for the
    last one); ``change`` is the difference to the previous row's price (null
    for the first). The window is per product, so it holds one product's
    revisions at a time.
    """
    p = read_table(spark, folder, "products")
    w = Window.partitionBy("product_id").orderBy("line_no")
    return p.select(
        "product_id",
        F.row_number().over(w).cast("bigint").alias("revision"),
        "price",
        F.col("line_no").alias("valid_from_line"),
        (F.lead("line_no").over(w) - 1).alias("valid_to_line"),
        (F.col("price") - F.lag("price").over(w)).cast("decimal(13,2)").alias("change"),
    )


TOP_PRICED_PRODUCTS_SQL = f"""
SELECT product_id, description, price FROM (
    SELECT product_id, {pad_trim('description')} AS description, price,
        row_number() OVER (PARTITION BY price ORDER BY product_id, line_no) AS rn
    FROM products) WHERE rn = 1 ORDER BY price DESC LIMIT 10"""

TOP_PRODUCTS_KEEP_TIES_SQL = f"""
SELECT product_id, line_no, {pad_trim('description')} AS description, price
FROM products ORDER BY price DESC, product_id, line_no LIMIT 10"""

LATEST_PRODUCTS_SQL = f"SELECT product_id, description, price, line_no FROM ({LATEST_PRODUCTS})"

LATEST_STORES_SQL = f"SELECT store_id, store_name, city, state, line_no FROM ({LATEST_STORES})"

PRODUCT_PRICE_REVISIONS_SQL = """
SELECT product_id, count(*) AS rows, arg_min(price, line_no) AS first_price, arg_max(price, line_no) AS last_price,
    CAST(arg_max(price, line_no) - arg_min(price, line_no) AS DECIMAL(13,2)) AS change
FROM products GROUP BY product_id HAVING count(*) >= 2"""

PRODUCT_DESCRIPTION_DUPLICATES_SQL = f"""
SELECT lower(trim(regexp_replace(description, '\\s+', ' ', 'g'))) AS description_key, count(*) AS products,
    list(product_id ORDER BY product_id) AS product_ids
FROM ({LATEST_PRODUCTS}) WHERE description IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

MERGED_STORE_NAMES_SQL = f"""
SELECT store_name, state, count(*) AS stores, list(store_id ORDER BY store_id) AS store_ids
FROM ({LATEST_STORES}) GROUP BY store_name, state HAVING count(*) >= 2"""

UNSOLD_PRODUCTS_SQL = f"""
SELECT product_id, description, price FROM ({LATEST_PRODUCTS})
WHERE product_id NOT IN (SELECT product_id FROM line_items WHERE product_id IS NOT NULL)"""

STORES_WITHOUT_SALES_SQL = f"""
SELECT store_id, store_name, state FROM ({LATEST_STORES})
WHERE store_id NOT IN (SELECT store_id FROM receipts WHERE store_id IS NOT NULL)"""


PRODUCT_PRICE_HISTORY_SQL = """
SELECT product_id, CAST(row_number() OVER w AS BIGINT) AS revision, price, line_no AS valid_from_line,
    lead(line_no) OVER w - 1 AS valid_to_line, CAST(price - lag(price) OVER w AS DECIMAL(13,2)) AS change
FROM products WINDOW w AS (PARTITION BY product_id ORDER BY line_no)"""

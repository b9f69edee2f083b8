"""Running the stores: returns, staffing hours, markdowns, growth and the ranking straight from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_month, leading_hour, parse_mdy, text_month_key
from tillroll.operators.joins import counted_amount
from tillroll.operators.keys import keep_last_by_key, last_dimension_row, latest_products, latest_receipts
from tillroll.operators.rankings import top_n_per_group
from tillroll.operators.revenue import money_sum, revenue_by, sale_amounts
from tillroll.plans.exports import load_sql
from tillroll.plans.sql_common import LATEST_PRODUCTS, LATEST_RECEIPTS, mdy_date, text_month
from tillroll.sources.exports import LAYOUTS, lines_of_layout, parse_layout
from tillroll.sources.tables import SalesTables, read_table


def _dated_sales(t: SalesTables) -> DataFrame:
    """The latest copy of every sale with its calendar date."""
    return latest_receipts(t.receipts).withColumn("sale_date", parse_mdy("date_text"))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's lines that are returns, and the units returned, per month."""
    t = SalesTables(spark, folder)
    months = _dated_sales(t).select("sale_id", calendar_month(F.col("sale_date")).alias("month"))
    returned = F.when(F.col("quantity") < 0, -F.col("quantity").cast("bigint")).otherwise(0)
    per_month = t.line_items.join(months, "sale_id").groupBy("month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("quantity") <= 0, 1)).alias("return_lines"),
        F.sum(returned).alias("units_returned"),
    )
    # The catalogue is asked once for each month and product, not for each line.
    known = per_month.join(t.products.select("product_id"), "product_id", "left_semi")
    return known.select("month", "product_id", "lines", "return_lines", (F.col("return_lines") / F.col("lines")).alias("return_rate"), "units_returned")


def store_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store and hour of day over the last twelve months, to plan staffing."""
    sales = _dated_sales(SalesTables(spark, folder)).select("store_id", "sale_date", "time_text")
    latest = sales.agg(F.max("sale_date")).scalar()
    recent = sales.where(F.col("store_id").isNotNull() & (F.col("sale_date") > F.add_months(latest, -12)))
    return recent.groupBy("store_id", leading_hour("time_text").alias("hour")).agg(F.count(F.lit(1)).alias("sales"))


def store_markdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue at the prices charged, and what was given away against the catalogue, per store and month."""
    t = SalesTables(spark, folder)
    lines = t.line_items.join(t.line_prices, "item_id", "left").join(latest_products(t.products).select("product_id", "price"), "product_id")
    priced = F.col("unit_price").isNotNull()
    per_sale = lines.groupBy("sale_id").agg(
        F.sum(F.when(priced, counted_amount(F.col("quantity"), F.col("unit_price")))).alias("charged"),
        F.sum(F.when(priced, counted_amount(F.col("quantity"), F.col("price")))).alias("catalogue"),
        F.count(F.when(~priced, 1)).alias("unpriced"),
    )
    sales = _dated_sales(t).where(F.col("store_id").isNotNull()).select("sale_id", "store_id", calendar_month(F.col("sale_date")).alias("month"))
    sums = per_sale.join(sales, "sale_id").groupBy("store_id", "month").agg(
        F.coalesce(money_sum("charged"), F.lit(0).cast("decimal(38,2)")).alias("charged_revenue"),
        F.coalesce(money_sum("catalogue"), F.lit(0).cast("decimal(38,2)")).alias("catalogue_revenue"),
        F.sum("unpriced").alias("unpriced_lines"),
    )
    markdown = (F.col("catalogue_revenue") - F.col("charged_revenue")).cast("decimal(38,2)")
    return sums.select("store_id", "month", "charged_revenue", "catalogue_revenue", markdown.alias("markdown"), "unpriced_lines")


def comparable_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year revenue growth per month over stores that were open in both months."""
    t = SalesTables(spark, folder)
    sales = _dated_sales(t).select("sale_id", "store_id", F.trunc("sale_date", "month").alias("sold_in"))
    per_store = (
        sale_amounts(t.line_items, latest_products(t.products))
        .join(sales, "sale_id")
        .groupBy("store_id", "sold_in")
        .agg(F.sum("amount").alias("amount"))
        .join(t.store_openings, "store_id")
    )
    # A store's month is compared twice: with the year before, and by the year after.
    years = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    compared = per_store.select("*", years).withColumn("m", F.add_months("sold_in", F.col("later") * 12))
    compared = compared.where(F.col("opened_on") <= F.add_months("m", -12))
    now, before = F.col("later") == 0, F.col("later") == 1
    by_store = compared.groupBy("m", "store_id").agg(F.sum(F.when(now, F.col("amount"))).alias("now"), F.sum(F.when(before, F.col("amount"))).alias("before"))
    months = by_store.groupBy("m").agg(F.count(F.lit(1)).alias("stores"), money_sum("now").alias("revenue"), money_sum("before").alias("prior_revenue"))
    growth = F.when(F.col("prior_revenue") != 0, F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1)
    both = months.where(F.col("revenue").isNotNull() & F.col("prior_revenue").isNotNull())
    return both.select(calendar_month(F.col("m")).alias("month"), "stores", "revenue", "prior_revenue", growth.alias("growth"))


def _tables_of_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Line items, sales, stores and products of raw export lines.

    Of a repeated sale, product or store the last accepted line counts, by file name and
    then line number. A sale whose date names no month and year counts as missing.
    """

    def accepted(layout: str) -> DataFrame:
        return parse_layout(lines_of_layout(lines, layout), LAYOUTS[layout]).where(F.col("reason").isNull())

    last = [F.desc("file_name"), F.desc("line_no")]
    sales = keep_last_by_key(accepted("receipts"), "sale_id", last).where(F.size(F.split("date_text", "/")) >= 3)
    return accepted("line_items"), sales, last_dimension_row(accepted("stores"), "store_id", last), last_dimension_row(accepted("products"), "product_id", last)


def unmatched_lines(lines: DataFrame) -> DataFrame:
    """Line items that no ranking counts, with ``missing``: the first of sale, store and product that is unknown."""
    items, sales, stores, products = _tables_of_lines(lines)
    known = items.join(sales.select(F.col("sale_id").alias("sale"), F.col("store_id").alias("sold_at")), F.col("sale_id") == F.col("sale"), "left")
    known = known.join(stores.select(F.col("store_id").alias("store")), F.col("sold_at") == F.col("store"), "left")
    known = known.join(products.select(F.col("product_id").alias("product")), F.col("product_id") == F.col("product"), "left")
    missing = F.when(F.col("sale").isNull(), "sale").when(F.col("store").isNull(), "store").when(F.col("product").isNull(), "product")
    return known.select("line_id", "file_name", "line_no", "item_id", "sale_id", "product_id", "quantity", missing.alias("missing")).where("missing is not null")


def leaderboard_of_lines(lines: DataFrame) -> DataFrame:
    """The ten best stores of each month from raw export lines of sales, line items, products and stores.

    Lines that break their layout add nothing (``load_export`` returns them with a
    reason), nor do line items without a sale, store or product (``unmatched_lines``).
    """
    items, sales, stores, products = _tables_of_lines(lines)
    monthly = revenue_by(
        items,
        sales,
        stores,
        products,
        {"year_month": text_month_key("date_text")},
        ("store_name", "state"),
    )
    order = [F.desc("revenue"), F.desc_nulls_last("store_name"), F.desc_nulls_last("state")]
    top = top_n_per_group(monthly.where(F.col("year_month").isNotNull()), "year_month", order, 10)
    return top.select("year_month", F.col("rank").cast("bigint").alias("rank"), "store_name", "state", "revenue")


def leaderboard_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's ten best stores straight from the raw lines of the tills' export files."""
    return leaderboard_of_lines(read_table(spark, folder, "till_exports"))


# --- SQL restatements ------------------------------------------------------------------------

_SALES_SQL = f"WITH r AS (SELECT *, {mdy_date('date_text')} AS d FROM ({LATEST_RECEIPTS})), p AS ({LATEST_PRODUCTS})"

RETURN_RATE_BY_PRODUCT_SQL = _SALES_SQL + """
SELECT strftime(d, '%Y-%m') AS month, li.product_id, count(*) AS lines, count(*) FILTER (quantity <= 0) AS return_lines,
    count(*) FILTER (quantity <= 0) / count(*) AS return_rate,
    CAST(coalesce(sum(-quantity) FILTER (quantity < 0), 0) AS BIGINT) AS units_returned
FROM line_items li JOIN r USING (sale_id) JOIN p ON li.product_id = p.product_id GROUP BY 1, 2"""

STORE_HOURLY_LOAD_SQL = _SALES_SQL + """
SELECT store_id, CAST(split_part(trim(time_text, ' ' || chr(9)), ':', 1) AS INT) AS hour, count(*) AS sales
FROM r WHERE store_id IS NOT NULL AND d > (SELECT max(d) FROM r) - INTERVAL 12 MONTH GROUP BY 1, 2"""

STORE_MARKDOWNS_SQL = _SALES_SQL + """,
l AS (
    SELECT store_id, strftime(d, '%Y-%m') AS month, unit_price, coalesce(quantity, 0) * unit_price AS charged,
        CASE WHEN unit_price IS NOT NULL THEN coalesce(coalesce(quantity, 0) * price, 0) END AS listed
    FROM line_items li JOIN r USING (sale_id) JOIN p ON li.product_id = p.product_id LEFT JOIN line_prices lp ON li.item_id = lp.item_id
    WHERE store_id IS NOT NULL)
SELECT store_id, month, CAST(coalesce(sum(charged), 0) AS DECIMAL(38,2)) AS charged_revenue,
    CAST(coalesce(sum(listed), 0) AS DECIMAL(38,2)) AS catalogue_revenue,
    CAST(coalesce(sum(listed), 0) - coalesce(sum(charged), 0) AS DECIMAL(38,2)) AS markdown,
    count(*) FILTER (unit_price IS NULL) AS unpriced_lines
FROM l GROUP BY 1, 2"""

COMPARABLE_STORE_GROWTH_SQL = _SALES_SQL + """,
l AS (
    SELECT store_id, date_trunc('month', d) AS m, opened_on, coalesce(quantity * price, 0) AS amount
    FROM line_items li JOIN r USING (sale_id) JOIN p ON li.product_id = p.product_id JOIN store_openings o USING (store_id)),
months AS (SELECT DISTINCT m FROM l),
c AS (
    SELECT months.m, store_id, amount, l.m = months.m AS now FROM months JOIN l
    ON (l.m = months.m OR l.m = months.m - INTERVAL 12 MONTH) AND opened_on <= months.m - INTERVAL 12 MONTH)
SELECT strftime(m, '%Y-%m') AS month, count(DISTINCT store_id) AS stores, CAST(sum(amount) FILTER (now) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(amount) FILTER (NOT now) AS DECIMAL(38,2)) AS prior_revenue,
    CASE WHEN sum(amount) FILTER (NOT now) <> 0
        THEN CAST(sum(amount) FILTER (now) AS DOUBLE) / CAST(sum(amount) FILTER (NOT now) AS DOUBLE) - 1 END AS growth
FROM c GROUP BY m HAVING count(*) FILTER (now) > 0 AND count(*) FILTER (NOT now) > 0"""


def _last_loaded_sql(layout: str, key: str) -> str:
    """The last accepted line of each key of one layout's files."""
    rows = load_sql(layout, ("file_name", "line_no")).replace("export_lines", "till_exports")
    return f"SELECT * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) = 1"


LEADERBOARD_FROM_EXPORTS_SQL = f"""
WITH r AS ({_last_loaded_sql('receipts', 'sale_id')}), p AS ({_last_loaded_sql('products', 'product_id')}),
s AS ({_last_loaded_sql('stores', 'store_id')}), li AS ({load_sql('line_items').replace('export_lines', 'till_exports')}),
m AS (
    SELECT {text_month('date_text')} AS year_month, store_name, state, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue
    FROM li JOIN r USING (sale_id) JOIN p USING (product_id) JOIN s USING (store_id)
    WHERE len(string_split(date_text, '/')) >= 3 GROUP BY ALL)
SELECT year_month, row_number() OVER (PARTITION BY year_month ORDER BY revenue DESC, store_name DESC NULLS LAST, state DESC NULLS LAST) AS rank,
    store_name, state, revenue
FROM m QUALIFY rank <= 10"""

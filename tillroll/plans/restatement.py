"""Revenue as it was known when a month closed, against revenue as it is known now.

A sale can arrive, or be corrected, after its month has closed. Every receipt row knows when it
was received, so both views come from one pass over the copies of each sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_month, parse_mdy
from tillroll.operators.keys import latest_products, receipt_tie_break
from tillroll.operators.revenue import MONEY, sale_amounts
from tillroll.plans.sql_common import LATEST_PRODUCTS, mdy_date
from tillroll.sources.tables import SalesTables


def standing_receipts(receipts: DataFrame) -> DataFrame:
    """The rows that count now (``now``) or counted when the month of their sale closed (``at_close``).

    Of the rows received before a month closed, the last one counted. A row was that one if it
    came in time and the row that replaced it did not.
    """
    dated = receipts.withColumn("sale_date", parse_mdy("date_text"))
    closed = F.add_months(F.trunc("sale_date", "month"), 1).cast("timestamp_ntz")
    newest_first = Window.partitionBy("sale_id").orderBy(F.desc_nulls_last("received_at"), *receipt_tie_break())
    placed = dated.withColumns({"place": F.row_number().over(newest_first), "replaced_at": F.lag("received_at").over(newest_first)})
    in_time = (F.col("received_at") < closed) & ((F.col("place") == 1) | (F.col("replaced_at") >= closed))
    standing = placed.withColumns({"now": F.col("place") == 1, "at_close": F.coalesce(in_time, F.lit(False))})
    return standing.where("now or at_close").drop("place", "replaced_at")


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far sales and corrections received later changed each store's monthly revenue."""
    t = SalesTables(spark, folder)
    rows = standing_receipts(t.receipts).where(F.col("store_id").isNotNull())
    rows = rows.select("sale_id", "store_id", calendar_month(F.col("sale_date")).alias("month"), "now", "at_close")
    amounts = sale_amounts(t.line_items, latest_products(t.products)).select("sale_id", "amount")
    view = lambda name: F.sum(F.when(F.col(name), F.col("amount")).otherwise(0)).cast(MONEY)
    both = rows.join(amounts, "sale_id").groupBy("store_id", "month").agg(view("at_close").alias("revenue_at_close"), view("now").alias("revenue_now"))
    return both.withColumn("restated", (F.col("revenue_now") - F.col("revenue_at_close")).cast(MONEY))


# Each month is cut anew from the rows received before it closed.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH r AS (SELECT *, strftime({mdy_date('date_text')}, '%Y-%m') AS month, date_trunc('month', {mdy_date('date_text')}) + INTERVAL 1 MONTH AS own_close FROM receipts),
closes AS (SELECT DISTINCT month, own_close AS closed FROM r UNION ALL SELECT NULL, TIMESTAMP '9999-12-31'),
picked AS (
    SELECT r.*, c.month AS view FROM r JOIN closes c ON r.received_at < c.closed
    QUALIFY row_number() OVER (PARTITION BY c.month, sale_id ORDER BY received_at DESC, date_text NULLS FIRST, time_text NULLS FIRST, store_id NULLS FIRST, customer_id NULLS FIRST) = 1),
a AS (
    SELECT store_id, picked.month, view, coalesce(quantity * price, 0) AS amount
    FROM picked JOIN line_items USING (sale_id) JOIN ({LATEST_PRODUCTS}) p USING (product_id)
    WHERE store_id IS NOT NULL AND (view IS NULL OR view = picked.month))
SELECT store_id, month, CAST(coalesce(sum(amount) FILTER (view IS NOT NULL), 0) AS DECIMAL(38,2)) AS revenue_at_close,
    CAST(coalesce(sum(amount) FILTER (view IS NULL), 0) AS DECIMAL(38,2)) AS revenue_now,
    CAST(coalesce(sum(amount) FILTER (view IS NULL), 0) - coalesce(sum(amount) FILTER (view IS NOT NULL), 0) AS DECIMAL(38,2)) AS restated
FROM a GROUP BY 1, 2"""

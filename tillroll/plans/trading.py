"""How stores trade and customers shop: shopping trips, days without sales, and products that carry the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.operators.keys import latest_products, latest_receipts
from tillroll.operators.revenue import MONEY
from tillroll.plans.daily import _SALE_TIME_SQL, sale_times
from tillroll.plans.sql_common import COUNTED_LINES, LATEST_RECEIPTS, mdy_date
from tillroll.sources.tables import SalesTables, read_table

TRIP_GAP = "2 hours"


def trips_of(sales: DataFrame, gap: str = TRIP_GAP) -> DataFrame:
    """Trips of ``customer_id, store_id, sale_time``: a sale more than ``gap`` after the customer's last one begins a new trip."""
    line = Window.partitionBy("customer_id").orderBy("sale_time")
    begins = F.coalesce(F.col("sale_time") > F.lag("sale_time").over(line) + F.expr(f"interval {gap}"), F.lit(True))
    numbered = sales.withColumn("begins", begins).withColumn("trip", F.sum(F.col("begins").cast("bigint")).over(line))
    # Stores are counted among a trip's distinct ones; a trip's sales at one store are summed first.
    per_store = numbered.groupBy("customer_id", "trip", "store_id").agg(F.min("sale_time").alias("first"), F.max("sale_time").alias("last"), F.count(F.lit(1)).alias("n"))
    trips = per_store.groupBy("customer_id", "trip").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("sales"), F.count("store_id").alias("stores"))
    return trips.drop("trip")


def shopping_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's sales that follow one another within two hours, joined into trips across stores."""
    sales = sale_times(latest_receipts(read_table(spark, folder, "receipts")))
    return trips_of(sales.where(F.col("customer_id").isNotNull()).select("customer_id", "store_id", "sale_time"))


def store_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a store that was trading before and after reported no sales."""
    sales = latest_receipts(read_table(spark, folder, "receipts")).where(F.col("store_id").isNotNull())
    days = sales.select("store_id", parse_mdy("date_text").alias("day")).distinct()
    later = days.withColumn("next", F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))).withColumn("days", F.datediff("next", "day") - 1)
    return later.where("days > 0").select("store_id", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"), F.col("days").cast("bigint").alias("days"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products in classes A, B and C by their part in total revenue.

    The running total goes over revenues, not products, in two steps: within each thousandth of
    the highest revenue, and over these thousandths, of which there are never more than a thousand.
    """
    t = SalesTables(spark, folder)
    lines = t.line_items.join(t.receipts.select("sale_id"), "sale_id", "left_semi")
    units = lines.groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    priced = units.join(latest_products(t.products).select("product_id", "price"), "product_id")
    earned = priced.select("product_id", (F.col("units").cast("decimal(19,0)") * F.col("price")).cast(MONEY).alias("revenue"))
    highest, total = earned.where("revenue > 0").agg(F.max("revenue"), F.sum("revenue")).first()
    band = F.floor(F.col("revenue").cast("double") * F.lit(1000.0) / F.lit(float(highest or 1)))
    good = earned.where("revenue > 0").withColumn("band", band)
    bands = good.groupBy("band").agg(F.sum("revenue").alias("sum"))
    above = F.sum("sum").over(Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1))
    starts = bands.select(F.col("band").alias("of"), F.coalesce(above, F.lit(0)).alias("above"))
    within = Window.partitionBy("band").orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    before = (F.col("above") + F.coalesce(F.sum("revenue").over(within), F.lit(0))).cast(MONEY)
    placed = good.join(starts, F.col("band") == F.col("of")).withColumn("before", before)
    whole = F.lit(total or 0).cast(MONEY)
    share = lambda percent: F.col("before") * 100 < whole * percent
    classed = placed.select("product_id", "revenue", F.when(share(80), "A").when(share(95), "B").otherwise("C").alias("class"))
    return classed.unionByName(earned.where("revenue <= 0").withColumn("class", F.lit("C")))


SHOPPING_TRIPS_SQL = f"""
WITH s AS (SELECT customer_id, store_id, {_SALE_TIME_SQL} AS sale_time, sale_id FROM ({LATEST_RECEIPTS}) WHERE customer_id IS NOT NULL),
b AS (SELECT *, coalesce(sale_time - lag(sale_time) OVER w > INTERVAL 2 HOURS, true) AS begins FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY sale_time, sale_id)),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY sale_time, sale_id) AS trip FROM b)
SELECT customer_id, min(sale_time) AS started_at, max(sale_time) AS ended_at, count(*) AS sales, count(DISTINCT store_id) AS stores
FROM n GROUP BY customer_id, trip"""

STORE_REPORTING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT store_id, {mdy_date('date_text')} AS day FROM ({LATEST_RECEIPTS}) WHERE store_id IS NOT NULL),
n AS (SELECT *, lead(day) OVER (PARTITION BY store_id ORDER BY day) AS next FROM d)
SELECT store_id, day + 1 AS first_day, next - 1 AS last_day, next - day - 1 AS days FROM n WHERE next - day > 1"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH r AS (SELECT product_id, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM ({COUNTED_LINES}) GROUP BY 1),
c AS (
    SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before, sum(revenue) OVER () AS total
    FROM r WHERE revenue > 0)
SELECT product_id, revenue, CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS class FROM c
UNION ALL SELECT product_id, revenue, 'C' FROM r WHERE revenue <= 0"""

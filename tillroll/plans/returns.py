"""Returned units traced to the purchases they came from, first in, first out.

Units of one product that one customer bought form a queue; a return takes the oldest units still
there. Running totals replace the queue. With ``P`` units bought before a return and ``R`` returned
up to and with it, the units taken so far are ``R + min(0, the least P - R up to now)``: returns that
found too little stay without a purchase. The n-th unit bought is then the n-th unit taken, so
purchases and returns meet where their running totals overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import latest_receipts
from tillroll.plans.daily import sale_times
from tillroll.sources.tables import SalesTables


def match_returns(items: DataFrame, sales: DataFrame) -> DataFrame:
    """``return_sale_id, product_id, purchase_sale_id, units`` from line items and ``sale_id, customer_id, sale_time``.

    Units that no earlier purchase explains, and returns of unknown customers, have a null purchase.
    """
    q = F.col("quantity").cast("bigint")
    # Dealt by sale, lines can be summed and joined with their sale where they are.
    lines = items.select("sale_id", "product_id", "quantity").where("quantity != 0").repartition("sale_id")
    sold = lines.groupBy("sale_id", "product_id").agg(F.sum(F.greatest(q, F.lit(0))).alias("bought"), F.sum(F.greatest(-q, F.lit(0))).alias("returned"))
    moved = sold.join(sales, "sale_id").where("if(customer_id is null, returned > 0, product_id is not null)")

    # Returns of unknown customers have no queue: each stands alone.
    keys = ["customer_id", "product_id", "alone"]
    moved = moved.withColumn("alone", F.when(F.col("customer_id").isNull(), F.col("sale_id")))
    queue = Window.partitionBy(*keys).orderBy("sale_time", "sale_id")
    before, until = queue.rowsBetween(Window.unboundedPreceding, -1), queue.rowsBetween(Window.unboundedPreceding, 0)
    whole = queue.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Only what a customer ever returned needs a queue.
    run = moved.withColumns(
        {"bought_before": F.coalesce(F.sum("bought").over(before), F.lit(0)), "returned_until": F.sum("returned").over(until), "returned_ever": F.sum("returned").over(whole)}
    ).where("returned_ever > 0")
    # Short by so many units; purchases alone never make a return short.
    short = F.least(F.lit(0), F.min(F.when(F.col("returned") > 0, F.col("bought_before") - F.col("returned_until"))).over(until))
    run = run.withColumn("taken_until", F.col("returned_until") + F.coalesce(short, F.lit(0)))
    run = run.withColumn("taken", F.col("taken_until") - F.coalesce(F.lag("taken_until").over(queue), F.lit(0)))

    # Every running total ends a stretch of units that were bought in one sale and taken by one return.
    # Units that a return did not find are a stretch of their own.
    ends = run.select(
        *keys, "sale_id", F.when(F.col("bought") > 0, F.col("bought_before") + F.col("bought")).alias("purchase"),
        F.when(F.col("taken") > 0, F.col("taken_until")).alias("return"), F.when(F.col("returned") > F.col("taken"), F.col("returned") - F.col("taken")).alias("left"),
    ).unpivot([*keys, "sale_id"], ["purchase", "return", "left"], "end", "unit").where("unit is not null")
    left, sale = F.col("end") == "left", F.col("sale_id")
    order = Window.partitionBy(*keys, left).orderBy("unit")
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    stretches = ends.select(
        F.first(F.when(F.col("end") != "purchase", sale), ignorenulls=True).over(onwards).alias("return_sale_id"), "product_id",
        F.first(F.when(F.col("end") == "purchase", sale), ignorenulls=True).over(onwards).alias("purchase_sale_id"),
        F.when(left, F.col("unit")).otherwise(F.col("unit") - F.coalesce(F.lag("unit").over(order), F.lit(0))).alias("units"),
    )
    # Where a purchase and a return end at the same unit, the second of them ends nothing.
    return stretches.where("return_sale_id is not null and units > 0")


def match_returns_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned unit with the earlier purchase it came from, and returns that no purchase explains."""
    t = SalesTables(spark, folder)
    return match_returns(t.line_items, sale_times(latest_receipts(t.receipts)).select("sale_id", "customer_id", "sale_time"))

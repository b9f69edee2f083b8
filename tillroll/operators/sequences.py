"""Frequent purchase sequences, grown one product at a time.

A customer follows a pattern if its products were bought in that order in sales at different
times. What matters for growing a pattern is only when the customer first completed it: all
later purchases can continue it. So each round joins these first times with the later purchases
of frequent products, and keeps the patterns that enough customers follow. A continuation is
frequent only if the shorter pattern is, so no round tries more than the frequent patterns allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.keys import spread_by_key
from tillroll.session import StepTables


def frequent_sequences(purchases: DataFrame, min_customers: int) -> DataFrame:
    """``pattern, customers`` of all patterns of two or more products from ``customer_id, product_id, sale_time``."""
    steps = StepTables(purchases.sparkSession)
    purchases = steps.write(purchases)
    bought = spread_by_key(purchases, "customer_id", purchases.count()).distinct()
    buyers = bought.select("customer_id", "product_id").distinct()
    often = buyers.groupBy("product_id").agg(F.count("customer_id").alias("n")).where(F.col("n") >= min_customers)
    bought = steps.write(bought.join(often.select("product_id"), "product_id", "left_semi"))
    first = bought.groupBy("customer_id", F.array("product_id").alias("pattern")).agg(F.min("sale_time").alias("done_at"))
    found = []
    while True:
        later = bought.select("customer_id", F.col("product_id").alias("next"), "sale_time")
        longer = first.join(later, "customer_id").where(F.col("sale_time") > F.col("done_at"))
        longer = steps.write(longer.groupBy("customer_id", F.array_append("pattern", F.col("next")).alias("pattern")).agg(F.min("sale_time").alias("done_at")))
        kept = steps.write(longer.groupBy("pattern").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_customers))
        found.append(kept)
        if kept.isEmpty():
            break
        first = longer.join(kept.select("pattern"), "pattern", "left_semi")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result

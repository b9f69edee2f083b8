"""Estimates within stated error bounds, and a reproducible stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keys import latest_stores
from tillroll.operators.revenue import sale_facts
from tillroll.operators.sampling import bernoulli_sample
from tillroll.operators.sketches import distinct_estimate, heavy_hitters, quantiles
from tillroll.sources.tables import SCHEMAS, SalesTables

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20170201


def approx_distinct_customers_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store id of the sales rows (exact when small)."""
    r = SalesTables(spark, folder).receipts.where(F.col("store_id").isNotNull())
    est = distinct_estimate(r, "store_id", "customer_id")
    return est.select("store_id", F.col("estimate").alias("customers_estimate"))


def approx_sale_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of sale amounts per existing store."""
    t = SalesTables(spark, folder)
    sales = sale_facts(t.line_items, t.receipts, t.products).where(F.col("lines") > 0)
    sales = sales.join(latest_stores(t.stores).select("store_id"), "store_id", "left_semi")
    q = quantiles(sales, "store_id", F.col("amount"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("store_id", F.col("n").alias("sales"), "p50", "p90", "p99")


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products on the most line rows, unknown products included."""
    hh = heavy_hitters(SalesTables(spark, folder).line_items, "product_id", 10)
    return hh.select("rank", "product_id", F.col("count").alias("line_count_estimate"))


def sample_receipts_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% Bernoulli sample of sales rows drawn within every store, reproducible by seed."""
    rows = SalesTables(spark, folder).with_row_identity("receipts")
    kept = bernoulli_sample(rows, SAMPLE_FRACTION, SAMPLE_SEED, ["row_file", "row_index"], stratum="store_id")
    return kept.select(*SCHEMAS["receipts"].fieldNames())


APPROX_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c DESC, product_id) AS BIGINT) AS rank, product_id, c AS line_count_estimate
FROM (SELECT product_id, count(*) AS c FROM line_items GROUP BY 1) ORDER BY c DESC, product_id LIMIT 10"""

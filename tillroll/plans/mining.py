"""Products bought together: frequent pairs, association rules, itemsets and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.baskets import (
    basket_count,
    baskets_of,
    frequent_itemsets,
    frequent_pairs,
    grouped_pair_rules,
    item_counts,
    pair_rules,
    support_threshold,
)
from tillroll.operators.graphs import connected_components
from tillroll.operators.keys import hashed_if_many, latest_receipts, latest_stores, spread_by_key
from tillroll.operators.sequences import frequent_sequences
from tillroll.plans.daily import sale_times
from tillroll.session import ensure_checkpoint_dir
from tillroll.plans.sql_common import LATEST_RECEIPTS, LATEST_STORES
from tillroll.sources.tables import SalesTables

PAIR_SHARE = 0.001
ITEMSET_SHARE = 0.005
SEQUENCE_SHARE = 0.05
MIN_CONFIDENCE = 0.1


def _baskets(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The baskets, kept as a reliable checkpoint (they are read several times), and their number."""
    ensure_checkpoint_dir(spark)
    t = SalesTables(spark, folder)
    b = baskets_of(t.line_items, t.receipts, t.products).checkpoint()
    return b, basket_count(b)


def product_pairs_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs in at least max(2, 0.1% of baskets) baskets, with their support."""
    b, n = _baskets(spark, folder)
    pairs = frequent_pairs(b, support_threshold(n, PAIR_SHARE))
    return pairs.withColumn("support", F.col("sales").cast("double") / F.lit(float(max(n, 1))))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules a -> b over frequent pairs with confidence at least 0.1, with support and lift."""
    b, n = _baskets(spark, folder)
    pairs = frequent_pairs(b, support_threshold(n, PAIR_SHARE))
    return pair_rules(pairs, item_counts(b), max(n, 1), MIN_CONFIDENCE)


def basket_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every product set in at least max(2, 0.5% of baskets) baskets."""
    b, n = _baskets(spark, folder)
    return frequent_itemsets(b, support_threshold(n, ITEMSET_SHARE))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least 5% of customers bought one after another in separate sales."""
    b, _ = _baskets(spark, folder)
    sales = sale_times(latest_receipts(SalesTables(spark, folder).receipts)).where(F.col("customer_id").isNotNull())
    purchases = b.join(sales.select("sale_id", "customer_id", "sale_time"), "sale_id").select("customer_id", "product_id", "sale_time")
    customers = purchases.select("customer_id").distinct().count()
    return frequent_sequences(purchases, support_threshold(customers, SEQUENCE_SHARE))


def basket_lift_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules between two products within each store state, with that state's own threshold.

    A basket belongs to the state of its sale's store (latest copies of sales
    and stores; a sale of an unknown store takes no part, a null state is a
    group of its own).
    """
    t = SalesTables(spark, folder)
    n = t.receipts.count()
    sales = latest_receipts(spread_by_key(t.receipts, "sale_id", n)).select("sale_id", "store_id")
    states = latest_stores(t.stores).select("store_id", "state")
    located = sales.join(hashed_if_many(states, n), "store_id").select("sale_id", "state")
    ensure_checkpoint_dir(spark)
    b = baskets_of(t.line_items, t.receipts, t.products).join(located, "sale_id").checkpoint()
    return grouped_pair_rules(b, "state", PAIR_SHARE, MIN_CONFIDENCE)


def product_bundle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the graph linking products bought together often."""
    b, n = _baskets(spark, folder)
    pairs = frequent_pairs(b, support_threshold(n, PAIR_SHARE))
    comps = connected_components(pairs, "product_a", "product_b")
    return comps.select(F.col("node").alias("product_id"), "component", "size")


_BASKETS_SQL = """
WITH b AS (
    SELECT DISTINCT sale_id, product_id FROM line_items
    WHERE product_id IN (SELECT product_id FROM products) AND sale_id IN (SELECT sale_id FROM receipts)),
n AS (SELECT count(DISTINCT sale_id) AS n FROM b),
ic AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pc AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sales
    FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY 1, 2)"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = _BASKETS_SQL + """
SELECT product_a, product_b, sales, sales / n.n AS support FROM pc, n
WHERE sales >= greatest(2, 0.001 * n.n)"""

ASSOCIATION_RULES_SQL = _BASKETS_SQL + """,
fp AS (SELECT * FROM pc, n WHERE sales >= greatest(2, 0.001 * n.n)),
r AS (SELECT product_a AS a, product_b AS b, sales, n FROM fp UNION ALL SELECT product_b, product_a, sales, n FROM fp)
SELECT r.a AS antecedent, r.b AS consequent, r.sales / r.n AS support, r.sales / ia.c AS confidence,
    (r.sales / ia.c) / (ib.c / r.n) AS lift
FROM r JOIN ic ia ON r.a = ia.product_id JOIN ic ib ON r.b = ib.product_id
WHERE r.sales / ia.c >= 0.1"""

BASKET_LIFT_BY_STATE_SQL = f"""
WITH r AS ({LATEST_RECEIPTS}), st AS ({LATEST_STORES}),
b AS (
    SELECT DISTINCT li.sale_id, li.product_id, st.state FROM line_items li
    JOIN r ON li.sale_id = r.sale_id JOIN st ON r.store_id = st.store_id
    WHERE li.product_id IN (SELECT product_id FROM products)),
n AS (SELECT state, count(DISTINCT sale_id) AS n FROM b GROUP BY state),
ic AS (SELECT state, product_id, count(*) AS c FROM b GROUP BY ALL),
pc AS (
    SELECT x.state, x.product_id AS a, y.product_id AS b, count(*) AS sales
    FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY ALL),
fp AS (SELECT pc.*, n.n FROM pc JOIN n ON pc.state IS NOT DISTINCT FROM n.state WHERE pc.sales >= greatest(2, ceil(0.001 * n.n))),
rr AS (SELECT state, a, b, sales, n FROM fp UNION ALL SELECT state, b, a, sales, n FROM fp)
SELECT rr.state, rr.a AS antecedent, rr.b AS consequent, rr.sales, rr.sales / rr.n AS support, rr.sales / ia.c AS confidence,
    (rr.sales / ia.c) / (ib.c / rr.n) AS lift
FROM rr JOIN ic ia ON rr.state IS NOT DISTINCT FROM ia.state AND rr.a = ia.product_id
JOIN ic ib ON rr.state IS NOT DISTINCT FROM ib.state AND rr.b = ib.product_id
WHERE rr.sales / ia.c >= 0.1"""

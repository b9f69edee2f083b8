"""Revenue from line items: per sale, per store, per month and with defaults.

The plans share one shape, chosen for a fact table far larger than the rest:

1. line items join their product (a dimension) and get an amount per line;
2. amounts are summed per ``sale_id``; Spark sums partially inside each map
   task before the shuffle, so what crosses the network is one partial sum per
   sale and task instead of every line;
3. the per-sale sums join the sales rows on ``sale_id``; the aggregation
   already hash-partitioned its output on that key, so only the sales side is
   shuffled;
4. the result is summed per (group, store_id) before the stores join, so the
   stores join sees one row per store and group instead of one per sale; a
   parsed calendar month is computed after a first sum per (date text,
   store_id), once per distinct spelling.

Because a sum distributes over the join, every repeated key still multiplies
exactly as a line-level join would: each product row, sale row and store row
that matches contributes the full amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import trim_pad
from tillroll.operators.joins import counted_amount, join_dimension, lookup_with_defaults
from tillroll.operators.keys import latest_products, latest_receipts, latest_stores

MONEY = "decimal(38,2)"


def money_sum(c: Column | str) -> Column:
    """Exact sum of a decimal column, as DECIMAL(38,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def sale_amounts(items: DataFrame, products: DataFrame, on_missing: str = "drop") -> DataFrame:
    """Per ``sale_id``: ``amount`` (exact sum), ``lines`` (counted rows) and ``units``.

    A line counts when its product exists (``on_missing`` decides otherwise);
    every products row of the id pairs with the line. A null quantity counts as
    a line but adds nothing to amount or units.
    """
    priced = join_dimension(
        items.select("sale_id", "product_id", "quantity"),
        products.select("product_id", "price"),
        "product_id",
        on_missing,
        "line_items.product_id",
        "products",
    )
    return priced.groupBy("sale_id").agg(
        money_sum(counted_amount(F.col("quantity"), F.col("price"))).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def revenue_by(
    items: DataFrame,
    receipts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    group: dict[str, Column],
    store_cols: Sequence[str] = ("state", "store_id"),
    on_missing: str = "drop",
    key_per_text: bool = False,
) -> DataFrame:
    """Revenue per the sale-side ``group`` columns and the store-side ``store_cols``.

    ``group`` maps output names to expressions over the sales row's
    ``date_text`` (for example a month key); ``store_cols`` picks from
    ``store_id``, ``store_name`` and ``state`` (both trimmed). ``on_missing``
    applies to all three references: the line's sale, the sale's store and the
    line's product.

    With ``key_per_text`` amounts are first summed per (date text, store), so
    an expensive key such as a parsed calendar month is evaluated once per
    distinct spelling and store instead of once per sale, at the price of one
    more (small) shuffle; a cheap key is better computed per sale.
    """
    per_sale = sale_amounts(items, products, on_missing)
    keys = list(group)
    if keys and key_per_text:
        sales = receipts.select("sale_id", "store_id", "date_text")
        with_sale = join_dimension(per_sale, sales, "sale_id", on_missing, "line_items.sale_id", "receipts")
        per_text = with_sale.groupBy("date_text", "store_id").agg(F.sum("amount").alias("amount"))
        keyed = per_text.select(*[e.alias(n) for n, e in group.items()], "store_id", "amount")
    else:
        sales = receipts.select("sale_id", "store_id", *[e.alias(n) for n, e in group.items()])
        keyed = join_dimension(per_sale, sales, "sale_id", on_missing, "line_items.sale_id", "receipts")
    by_store = keyed.groupBy(*keys, "store_id").agg(F.sum("amount").alias("amount"))
    dim = stores.select(
        "store_id", trim_pad("store_name").alias("store_name"), trim_pad("state").alias("state")
    )
    with_store = join_dimension(by_store, dim, "store_id", on_missing, "receipts.store_id", "stores")
    return with_store.groupBy(*keys, *store_cols).agg(money_sum("amount").alias("revenue"))


def lenient_line_items(items: DataFrame, receipts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with price, store and state, defaults standing in for unknown keys.

    Repeated dimension keys take their last row (highest line_no; latest
    received_at for sales), so nothing multiplies. price defaults to 0.00,
    store_id to 0 (unknown sale or null store), state to ''.
    """
    prices = latest_products(products).select("product_id", "price")
    sales = latest_receipts(receipts).select("sale_id", "store_id")
    states = latest_stores(stores).select("store_id", "state")
    priced = lookup_with_defaults(items, prices, "product_id", {"price": "0.00"})
    with_store = lookup_with_defaults(priced, sales, "sale_id", {"store_id": 0})
    with_state = lookup_with_defaults(with_store, states, "store_id", {"state": ""})
    return with_state.select(
        "item_id",
        "sale_id",
        "product_id",
        "price",
        "store_id",
        "state",
        counted_amount(F.col("quantity"), F.col("price")).alias("amount"),
    )


def lenient_store_revenue(items: DataFrame, receipts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (state, store_id) with the defaults of ``lenient_line_items``.

    Sums per sale first and per store second, so the two lookups after the
    product lookup see one row per sale and one row per store.
    """
    prices = latest_products(products).select("product_id", "price")
    sales = latest_receipts(receipts).select("sale_id", "store_id")
    states = latest_stores(stores).select("store_id", "state")
    priced = lookup_with_defaults(items.select("sale_id", "product_id", "quantity"), prices, "product_id", {"price": "0.00"})
    per_sale = priced.groupBy("sale_id").agg(F.sum(counted_amount(F.col("quantity"), F.col("price"))).alias("amount"))
    with_store = lookup_with_defaults(per_sale, sales, "sale_id", {"store_id": 0})
    per_store = with_store.groupBy("store_id").agg(F.sum("amount").alias("amount"))
    with_state = lookup_with_defaults(per_store, states, "store_id", {"state": ""})
    return with_state.groupBy("state", "store_id").agg(money_sum("amount").alias("revenue"))


def sale_facts(items: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct sale_id (its latest copy) with its counted lines summed.

    ``lines``, ``units`` and ``amount`` are 0, 0 and 0.00 for a sale without
    counted lines; a line counts when its product exists (latest revision).
    """
    sales = latest_receipts(receipts)
    per_sale = sale_amounts(items, latest_products(products), "drop")
    joined = sales.join(per_sale, "sale_id", "left")
    return joined.withColumns(
        {
            "lines": F.coalesce(F.col("lines"), F.lit(0)).cast("bigint"),
            "units": F.coalesce(F.col("units"), F.lit(0)).cast("bigint"),
            "amount": F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)),
        }
    )

"""Equi-joins between the sales tables, with an explicit policy for missing keys.

Every join here is a single-column equi-join on an integer key. What happens
to a row whose key has no match is the caller's choice:

* ``'error'`` – fail the job, naming the relation and the key value. The check
  runs inside the executors as part of the join's own pipeline, so it costs
  no extra pass over the data and no rows are returned when it fires.
* ``'drop'``  – inner join: the row is left out.
* ``'keep'``  – left outer join: the row stays, with nulls from the other side.

Dimension sides (products, stores) are small compared with the facts. The
planner broadcasts them when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks that
with the real sizes at run time; above it the join is a sort-merge join whose
skewed partitions adaptive execution splits. No side is forced into a
broadcast here, because receipts and line items grow with the sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import trim_pad

ON_MISSING = ("error", "drop", "keep")


def _marker(relation: str) -> str:
    return "_m_" + "".join(ch if ch.isalnum() else "_" for ch in relation)


def orphan_error(relation: str, target: str, key: Column) -> Column:
    """An error naming the relation, the missing key value and the table it should be in."""
    return F.raise_error(
        F.concat(
            F.lit(f"orphan reference: {relation} = "),
            F.coalesce(key.cast("string"), F.lit("NULL")),
            F.lit(f" has no match in {target}"),
        )
    )


def require_match(df: DataFrame, marker: str, relation: str, target: str, key: str) -> DataFrame:
    """Fail on the first row whose ``marker`` column is null, i.e. whose key found no match.

    The check sits in a filter, so it runs on every row before anything
    downstream and cannot be pruned away as an unused column could.
    """
    check = F.when(F.col(marker).isNull(), orphan_error(relation, target, F.col(key)))
    return df.where(check.isNull()).drop(marker)


def join_dimension(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    on_missing: str = "error",
    relation: str | None = None,
    target: str = "dimension",
) -> DataFrame:
    """Join ``dim`` on ``key`` with the given missing-key policy.

    Every matching row of ``dim`` pairs with the row, so a repeated key in
    ``dim`` multiplies rows, as an ordinary join does.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}, not {on_missing!r}")
    if on_missing == "drop":
        return df.join(dim, key, "inner")
    if on_missing == "keep":
        return df.join(dim, key, "left")
    relation = relation or key
    marker = _marker(relation)
    joined = df.join(dim.withColumn(marker, F.lit(True)), key, "left")
    return require_match(joined, marker, relation, target, key)


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price exactly (DECIMAL(23,2) for an INT quantity); null if either is null."""
    return quantity * price


def counted_amount(quantity: Column, price: Column) -> Column:
    """quantity x price where a null quantity adds nothing (0.00)."""
    return F.coalesce(quantity * price, F.lit(0).cast("decimal(23,2)"))


def price_line_items(items: DataFrame, products: DataFrame, on_missing: str = "error") -> DataFrame:
    """Add the product's ``price`` and ``amount = quantity x price`` to every line."""
    priced = join_dimension(
        items, products.select("product_id", "price"), "product_id", on_missing, "line_items.product_id", "products"
    )
    return priced.withColumn("amount", line_amount(F.col("quantity"), F.col("price")))


def attach_sales(items: DataFrame, sales: DataFrame, on_missing: str = "error") -> DataFrame:
    """Add the sale's ``store_id``, ``date_text`` and ``time_text`` to every line."""
    return join_dimension(
        items,
        sales.select("sale_id", "store_id", "date_text", "time_text"),
        "sale_id",
        on_missing,
        "line_items.sale_id",
        "receipts",
    )


def attach_stores(df: DataFrame, stores: DataFrame, on_missing: str = "error") -> DataFrame:
    """Add the store's ``store_name`` and ``state``, both trimmed of spaces and tabs."""
    dim = stores.select("store_id", trim_pad("store_name").alias("store_name"), trim_pad("state").alias("state"))
    return join_dimension(df, dim, "store_id", on_missing, "receipts.store_id", "stores")


def lookup_with_defaults(df: DataFrame, dim: DataFrame, key: str, defaults: dict[str, object]) -> DataFrame:
    """Enrich from a key-unique ``dim``; a miss takes ``defaults`` and the row survives.

    ``dim`` must hold each key once (see ``keep_last_by_key``); the row count of
    ``df`` is then unchanged. A null key never matches and takes the defaults.
    """
    cols = list(defaults)
    joined = df.join(dim.select(key, *cols), key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(dim.schema[c].dataType)) for c, v in defaults.items()})


def check_references(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str | None = None,
    action: str = "error",
    relation: str | None = None,
    target: str = "dimension",
) -> DataFrame:
    """Referential integrity of ``df.key`` against ``dim.dim_key``.

    ``action='error'`` returns ``df`` unchanged but fails on the first orphan;
    ``action='report'`` returns only the orphan rows (a null key is an orphan).
    Repeated dimension keys never multiply rows.
    """
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias(key))
    if action == "report":
        return df.join(keys, key, "left_anti")
    if action != "error":
        raise ValueError("action must be 'error' or 'report'")
    relation = relation or key
    marker = _marker(relation)
    joined = df.join(keys.distinct().withColumn(marker, F.lit(True)), key, "left")
    return require_match(joined, marker, relation, target, key)

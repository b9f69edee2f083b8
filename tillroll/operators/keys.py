"""One row per key: the last revision of a dimension row or the latest copy of a sale.

Exports revise rows by appending them again later, and the sales feed delivers
some sales twice. These operators pick one row per key with ``row_number`` over
a window partitioned by the key. For sales, Spark shuffles once on the key, and a
later join or aggregation on the same key reuses that partitioning instead of
shuffling again. Products and stores give that up, so that a join can split a
key that is on very many rows (``last_dimension_row``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import trim_pad


#: Rows that one task groups; a million small groups take some hundred MB.
ROWS_PER_TASK = 1_000_000


def spread_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` dealt by ``key`` over more tasks the more ``rows`` there are.

    Groupings that hardly merge any rows, such as the distinct products of each sale,
    hold nearly all rows of a task in memory. Spark deals rows over a set number of
    tasks, so without this the memory of a task would grow with the table. A table joined
    with ``df`` on ``key`` is dealt alike, so it is enough to spread one side of a join.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, rows // ROWS_PER_TASK + 1), key)


def hashed_if_many(known: DataFrame, rows: int) -> DataFrame:
    """``known``, a shorter table that ``rows`` rows are to be joined with, marked to be hashed if they are many.

    Spark sorts both sides of a join whose shorter side is too large to send to every task,
    and does so over a set number of tasks, so their memory would grow with the longer side.
    Hashing holds the shorter side only, and Spark still splits a key that is on many rows.
    """
    least = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return known.hint("shuffle_hash") if rows > least * ROWS_PER_TASK else known


def keep_last_by_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row in ``order_by`` order within the key.

    ``order_by`` must put the wanted row first (e.g. ``F.desc('line_no')`` to
    keep the last line of an export). Ties should be broken by further columns
    so that the pick never depends on partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


# Tie-break among copies of one sale received at the same moment: the first in
# order of date_text, time_text (binary), store_id, customer_id (numeric), nulls first.
def receipt_tie_break() -> list[Column]:
    return [
        F.asc_nulls_first("date_text"),
        F.asc_nulls_first("time_text"),
        F.asc_nulls_first("store_id"),
        F.asc_nulls_first("customer_id"),
    ]


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """One row per sale_id: the copy with the latest received_at."""
    return keep_last_by_key(receipts, "sale_id", [F.desc_nulls_last("received_at"), *receipt_tie_break()])


def earliest_receipts(receipts: DataFrame) -> DataFrame:
    """One row per sale_id: the copy with the earliest received_at."""
    return keep_last_by_key(receipts, "sale_id", [F.asc_nulls_last("received_at"), *receipt_tie_break()])


def last_dimension_row(df: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """``keep_last_by_key`` for a table that far larger ones are joined with.

    Sales crowd on a few products and stores. Adaptive execution splits such a key
    only where the join shuffles both sides itself, not where one side arrives
    partitioned by the key. So the rows are grouped by the key together with its
    hash: the same groups, but a partitioning that the join does not take over.
    """
    spread = df.withColumn("_spread", F.xxhash64(key))
    return keep_last_by_key(spread, [key, "_spread"], order_by).drop("_spread")


def latest_products(products: DataFrame) -> DataFrame:
    """One row per product_id, the highest line_no, description trimmed of spaces and tabs."""
    last = last_dimension_row(products, "product_id", [F.desc("line_no"), F.asc("price")])
    return last.withColumn("description", trim_pad("description"))


def latest_stores(stores: DataFrame) -> DataFrame:
    """One row per store_id, the highest line_no, store_name and state trimmed of spaces and tabs."""
    last = last_dimension_row(stores, "store_id", [F.desc("line_no"), F.asc_nulls_first("store_name")])
    return last.withColumns({"store_name": trim_pad("store_name"), "state": trim_pad("state")})

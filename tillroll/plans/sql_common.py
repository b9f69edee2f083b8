"""SQL fragments shared by the SQL restatements that test the plans.

The SQL restatements are plain DuckDB SQL over views named like the tables
(``receipts``, ``line_items``, ``products``, ``stores``, ``customers``,
``export_lines``). They restate each result the slow, obvious way – line-level
joins, no pre-aggregation – so that a test comparing them with the Spark plan
checks the plan's shortcuts too.
"""

from __future__ import annotations

# Spaces and tabs, the padding the exports carry.
PAD = "' ' || chr(9)"


def pad_trim(expr: str) -> str:
    return f"trim({expr}, {PAD})"


def text_month(expr: str) -> str:
    """Third '/' token, '-', first token, each trimmed."""
    third = pad_trim(f"split_part({expr}, '/', 3)")
    first = pad_trim(f"split_part({expr}, '/', 1)")
    return f"({third} || '-' || {first})"


def mdy_date(expr: str) -> str:
    """Lenient month/day/year date: Jan 1 of the year + (month-1) months + (day-1) days."""
    t = pad_trim(expr)
    y = f"split_part({t}, '/', 3)"
    year = (
        f"(CASE WHEN length({y}) = 2 THEN (CASE WHEN CAST({y} AS INT) >= 50 THEN 1900 ELSE 2000 END) + CAST({y} AS INT) "
        f"ELSE CAST({y} AS INT) END)"
    )
    month = f"CAST(split_part({t}, '/', 1) AS INT)"
    day = f"CAST(split_part({t}, '/', 2) AS INT)"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]+/[0-9]+/[0-9]+$') THEN "
        f"CAST(make_date({year}, 1, 1) + to_months({month} - 1) + to_days({day} - 1) AS DATE) END)"
    )


def calendar_month(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y-%m')"


# One row per sale_id, the latest copy; ties by date_text, time_text, store_id, customer_id.
LATEST_RECEIPTS = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC NULLS LAST,
            date_text ASC NULLS FIRST, time_text ASC NULLS FIRST, store_id ASC NULLS FIRST,
            customer_id ASC NULLS FIRST) AS rn
        FROM receipts) WHERE rn = 1"""

# One row per product_id, the highest line_no, description trimmed.
LATEST_PRODUCTS = f"""
    SELECT product_id, {pad_trim('description')} AS description, price, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC, price) AS rn
        FROM products) WHERE rn = 1"""

# One row per store_id, the highest line_no, name and state trimmed.
LATEST_STORES = f"""
    SELECT store_id, {pad_trim('store_name')} AS store_name, address, city, zip,
        {pad_trim('state')} AS state, phone, line_no FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY line_no DESC, store_name NULLS FIRST) AS rn
        FROM stores) WHERE rn = 1"""

# Line rows whose sale and product exist (latest cuts), with price and counted amount.
COUNTED_LINES = f"""
    SELECT li.item_id, li.sale_id, li.product_id, li.quantity, p.price,
        COALESCE(li.quantity * p.price, 0) AS amount
    FROM line_items li
    JOIN ({LATEST_PRODUCTS}) p ON li.product_id = p.product_id
    WHERE li.sale_id IN (SELECT sale_id FROM receipts)"""

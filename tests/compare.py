"""Compare a Spark result with DuckDB SQL over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("receipts", "line_items", "products", "stores", "customers", "export_lines", "line_prices", "store_openings", "till_exports")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def as_bag(rows) -> list:
    return sorted((norm(tuple(r)) for r in rows), key=lambda r: repr(_coarse(r)))


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = as_bag(spark_rows), as_bag(duck_rows)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return True, ""
    sa, sb = set(map(_coarse, a)), set(map(_coarse, b))
    return False, f"{len(a)} vs {len(b)} rows; spark only {list(sa - sb)[:3]}; sql only {list(sb - sa)[:3]}"

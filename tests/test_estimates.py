"""Estimates stay within their stated bounds; the sample is reproducible and within its band."""

from __future__ import annotations

import math
from collections import Counter


from compare import duck
from tillroll.plans import estimates
from tillroll.plans.analytics import SALE_TOTALS_SQL


def test_distinct_customers_within_five_percent_and_exact_when_small(spark, sf001):
    exact = dict(
        duck(sf001)
        .execute("SELECT store_id, count(DISTINCT customer_id) FROM receipts WHERE store_id IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    got = {r.store_id: r.customers_estimate for r in estimates.approx_distinct_customers_per_store(spark, sf001).collect()}
    assert set(got) == set(exact)
    for store, n in exact.items():
        if n <= 100:
            assert got[store] == n
        else:
            assert abs(got[store] - n) <= 0.05 * n


def test_quantiles_are_store_amounts_within_rank_error(spark, sf001):
    sql = f"""
        SELECT f.store_id, list(CAST(f.amount AS DOUBLE) ORDER BY f.amount) FROM ({SALE_TOTALS_SQL}) f
        WHERE f.lines > 0 AND f.store_id IN (SELECT store_id FROM stores) GROUP BY 1"""
    amounts = dict(duck(sf001).execute(sql).fetchall())
    rows = estimates.approx_sale_amount_quantiles(spark, sf001).collect()
    assert {r.store_id for r in rows} == set(amounts)
    for r in rows:
        values = amounts[r.store_id]
        n = len(values)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v)]
            assert ranks, f"{v} is not an amount of store {r.store_id}"
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_top_products_within_count_error(spark, sf001):
    counts = dict(duck(sf001).execute("SELECT product_id, count(*) FROM line_items GROUP BY 1").fetchall())
    n = sum(counts.values())
    rows = estimates.approx_top_products(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    for r in rows:
        assert abs(r.line_count_estimate - counts[r.product_id]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[9]
    returned = {r.product_id for r in rows}
    assert all(p in returned for p, c in counts.items() if c > tenth + 0.002 * n)


def test_sample_is_reproducible_and_within_band(spark, sf001):
    first = estimates.sample_receipts_by_store(spark, sf001).collect()
    again = estimates.sample_receipts_by_store(spark, sf001).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    sizes = Counter(s for (s,) in duck(sf001).execute("SELECT store_id FROM receipts").fetchall())
    kept = Counter(r.store_id for r in first)
    for store, n in sizes.items():
        expected = 0.01 * n
        assert abs(kept.get(store, 0) - expected) <= 4 * math.sqrt(expected) + 1
    source = Counter(map(tuple, duck(sf001).execute("SELECT * FROM receipts").fetchall()))
    for row, c in Counter(tuple(r) for r in first).items():
        assert c <= source[tuple(row)]

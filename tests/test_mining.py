"""Basket mining and components against brute-force counts computed outside Spark."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from compare import duck
from tillroll.operators.baskets import frequent_itemsets, support_threshold
from tillroll.operators.graphs import connected_components
from tillroll.plans import mining

BASKETS_SQL = """
SELECT sale_id, list(DISTINCT product_id) AS items FROM line_items
WHERE product_id IN (SELECT product_id FROM products) AND sale_id IN (SELECT sale_id FROM receipts)
GROUP BY sale_id"""


@pytest.fixture(scope="module")
def baskets(sf001):
    return [sorted(items) for _, items in duck(sf001).execute(BASKETS_SQL).fetchall()]


def brute_itemsets(baskets, min_count):
    counts = Counter(i for b in baskets for i in b)
    frequent = {i for i, c in counts.items() if c >= min_count}
    found = {}
    k = 1
    while True:
        level = Counter()
        for b in baskets:
            kept = [i for i in b if i in frequent]
            level.update(itertools.combinations(kept, k))
        level = {s: c for s, c in level.items() if c >= min_count}
        if not level:
            return found
        found.update(level)
        k += 1


def test_itemsets_match_brute_force(spark, sf001, baskets):
    got = {tuple(r["items"]): r["sales"] for r in mining.basket_frequent_itemsets(spark, sf001).collect()}
    assert got == brute_itemsets(baskets, support_threshold(len(baskets), 0.005))
    assert any(len(s) >= 2 for s in got)


def test_itemsets_are_downward_closed(spark, sf001):
    got = {tuple(r["items"]) for r in mining.basket_frequent_itemsets(spark, sf001).collect()}
    for s in got:
        for sub in itertools.combinations(s, len(s) - 1):
            assert not sub or sub in got


def test_itemsets_on_made_up_baskets(spark):
    # Made-up baskets: three sales share products 1-3, one holds product 9 alone.
    rows = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (4, 9)]
    df = spark.createDataFrame(rows, "sale_id long, product_id long")
    got = {tuple(r["items"]): r["sales"] for r in frequent_itemsets(df, 2).collect()}
    assert got == {(1,): 3, (2,): 3, (3,): 2, (1, 2): 3, (1, 3): 2, (2, 3): 2, (1, 2, 3): 2}


def union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark, sf001):
    pairs = [(r.product_a, r.product_b) for r in mining.product_pairs_bought_together(spark, sf001).collect()]
    got = {r.product_id: (r.component, r.size) for r in mining.product_bundle_components(spark, sf001).collect()}
    assert got == union_find_components(pairs)


def test_components_of_made_up_chains(spark):
    # A made-up graph: a chain of four, and two separate pairs.
    edges = spark.createDataFrame([(5, 6), (6, 7), (7, 8), (1, 3), (10, 2)], "src long, dst long")
    got = {r.node: (r.component, r.size) for r in connected_components(edges).collect()}
    assert got == {5: (5, 4), 6: (5, 4), 7: (5, 4), 8: (5, 4), 1: (1, 2), 3: (1, 2), 2: (2, 2), 10: (2, 2)}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(2000).selectExpr("(id * 7919) % 2003 AS src", "((id + 1) * 7919) % 2003 AS dst")
    rows = connected_components(chain).collect()
    assert len(rows) == 2001
    assert {(r.component, r["size"]) for r in rows} == {(min(r.node for r in rows), 2001)}

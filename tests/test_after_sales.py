"""Repairs, restatements, returns, sequences, recommendations and reconciliation on small invented rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import numpy as np

from tables import write_tables
from tillroll.operators.reconcile import reconcile
from tillroll.operators.sequences import frequent_sequences
from tillroll.plans.repairs import load_whole_catalogue
from tillroll.plans.restatement import month_close_restatement
from tillroll.plans.returns import match_returns
from tillroll.plans.stores import leaderboard_of_lines, unmatched_lines
from tillroll.sources.tables import EXPORT_LINES

DAY = dt.datetime(2017, 3, 1)


def export_lines(spark, name, values):
    return spark.createDataFrame([(k, name, k, v) for k, v in enumerate(values, 1)], EXPORT_LINES)


def test_catalogue_lines_are_read_from_both_ends(spark):
    lines = export_lines(spark, "products-1.csv", [
        "1,Hammer,10.00", "2,Saw, 7 inch,8,618.72,,,", "3,Glue,,0,41.02", "4,,7,41.02\r", "x,Nail, long,1.00", "6,Nail, long,dear", "7,1,999.995", ' 8 ,"Rope, red", 5 m ,1,1000.00', "", "9,12",
    ])
    typed, quarantine = load_whole_catalogue(lines)
    assert sorted((r.product_id, r.description, r.price) for r in typed.collect()) == [
        (1, "Hammer", Decimal("10.00")), (2, "Saw, 7 inch", Decimal("8618.72")), (3, "Glue, 0", Decimal("41.02")), (4, None, Decimal("7041.02")), (7, "1", Decimal("1000.00")), (8, "Rope, red, 5 m, 1", Decimal("1000.00")),
    ]
    assert {r.line_no: r.reason is not None for r in quarantine.collect()} == {5: True, 6: True, 9: True, 10: True}


def test_a_late_correction_moves_a_sale_to_another_store_and_month(spark, scratch_dir):
    at = lambda month, day: dt.datetime(2017, month, day)
    folder = write_tables(spark, f"{scratch_dir}/late", {
        "products": [(1, "Hammer", Decimal("10.00"), 1)],
        "receipts": [(1, "2/3/17", "9:00", 1, 1, at(2, 3)), (1, "3/1/17", "9:00", 2, 1, at(4, 9)), (2, "2/5/17", "9:00", 1, 1, at(3, 1)), (3, "2/5/17", "9:00", 1, 1, at(2, 5)), (3, "2/5/17", "9:00", 2, 1, at(2, 6))],
        "line_items": [(1, 1, 1, 2), (2, 2, 1, 1), (3, 3, 1, None)],
    })
    found = {(r.store_id, r.month): (int(r.revenue_at_close), int(r.revenue_now), int(r.restated)) for r in month_close_restatement(spark, folder).collect()}
    assert found == {(1, "2017-02"): (20, 10, -10), (2, "2017-03"): (0, 20, 20), (2, "2017-02"): (0, 0, 0)}


def queued(rows: list[tuple]) -> Counter:
    """Returns served from an actual queue of units."""
    found, stock = Counter(), {}
    for sale, customer, product, bought, returned in rows:
        units = stock.setdefault((customer, product), [])
        for _ in range(returned):
            found[sale, product, units.pop(0) if customer is not None and units else None] += 1
        units += [sale] * bought
    return found


def test_returns_take_the_oldest_units(spark):
    draw = np.random.default_rng(3)
    rows = [(k, [None, 1, 2][draw.integers(0, 3)], int(draw.integers(1, 4)), int(draw.integers(0, 4)), int(draw.integers(0, 5) * (draw.random() < 0.5))) for k in range(300)]
    items = [(s, p, q) for s, _, p, b, r in rows for q in (b, -r, None)]
    sales = spark.createDataFrame([(s, c, DAY + dt.timedelta(hours=s // 2)) for s, c, *_ in rows], "sale_id bigint, customer_id bigint, sale_time timestamp_ntz")
    found = match_returns(spark.createDataFrame(items, "sale_id bigint, product_id bigint, quantity int"), sales).collect()
    assert {(r.return_sale_id, r.product_id, r.purchase_sale_id): r.units for r in found} == queued(rows)
    assert len(found) == len(queued(rows))


def test_returns_without_a_product_or_customer(spark):
    items = spark.createDataFrame([(1, 7, 2), (2, 7, -1), (2, 7, -1), (2, 8, -1), (2, None, -1), (3, None, -3), (3, 7, 5), (3, 7, -2), (4, 7, -1), (None, 7, -1), (9, 7, -1)], "sale_id bigint, product_id bigint, quantity int")
    sales = spark.createDataFrame([(1, 1, DAY), (2, 1, None), (3, None, DAY), (4, 1, DAY + dt.timedelta(days=1))], "sale_id bigint, customer_id bigint, sale_time timestamp_ntz")
    found = match_returns(items, sales)
    # Lines and sales move once to meet, once to their queue, and once more where something was returned.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4
    # A sale without a time comes first.
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 7, None, 2), (2, 8, None, 1), (3, 7, None, 2), (3, None, None, 3), (4, 7, 1, 1)]


def test_sequences_equal_a_full_search(spark):
    draw = np.random.default_rng(5)
    rows = [(int(c), int(draw.integers(0, 4)), int(draw.integers(0, 5))) for c in range(12) for _ in range(9)]
    followed = Counter()
    for c in range(12):
        own, patterns = [(t, p) for x, p, t in rows if x == c], {(p,): {t} for x, p, t in rows if x == c}
        patterns, ends = set(), {(): -1}
        while ends:
            longer = {}
            for pattern, done in ends.items():
                for t, p in own:
                    if t > done:
                        longer[*pattern, p] = min(t, longer.get((*pattern, p), t))
            patterns |= set(longer)
            ends = longer
        followed.update(p for p in patterns if len(p) > 1)
    bought = spark.createDataFrame([(c, p, DAY + dt.timedelta(days=t)) for c, p, t in rows], "customer_id bigint, product_id bigint, sale_time timestamp_ntz")
    found = {tuple(r.pattern): r.customers for r in frequent_sequences(bought, 5).collect()}
    assert found == {p: n for p, n in followed.items() if n >= 5}


def test_copies_are_compared_as_bags(spark):
    left = [(1, "a"), (1, "a"), (2, None), (3, " a"), (4, "b"), (None, "n"), (None, None)] + [(k, "same") for k in range(10, 60)]
    right = [(1, "a"), (2, None), (2, None), (3, "a"), (4, "b"), (None, "n")] + [(k, "same") for k in range(10, 60)]
    frame = lambda rows: spark.createDataFrame(rows, "id bigint, name string")
    a, b = Counter(left), Counter(right)
    found = {(r.id, r.name): (r.in_table, r.in_export) for r in reconcile(frame(left), frame(right), "id").collect()}
    assert found == {k: (a[k], b[k]) for k in a | b if a[k] != b[k]}


def test_rankings_set_aside_what_they_cannot_place(spark):
    lines = export_lines(spark, "receipts-1.csv", ["1,2/1/17,9:00,1,1", "2,2017-02-01,9:00,1,1", "3,2/1/17,9:00,9,1"])
    lines = lines.unionByName(export_lines(spark, "line_items-1.csv", ["1,1,1,2", "2,2,1,5", "3,3,1,5", "4,1,9,5", "5,8,1,5"]))
    lines = lines.unionByName(export_lines(spark, "products-1.csv", ["1,Hammer,10.00"])).unionByName(export_lines(spark, "stores-1.csv", ["1,Acme,1 Main,Austin,78701,Texas,512 555 0101"]))
    assert [(r.year_month, r.store_name, r.revenue) for r in leaderboard_of_lines(lines).collect()] == [("17-2", "Acme", Decimal("20.00"))]
    assert {r.item_id: r.missing for r in unmatched_lines(lines).collect()} == {2: "sale", 3: "store", 4: "product", 5: "sale"}

"""The missing-key policies of the keyed joins, on the hand-built shop with its dirty rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tables import dirty_tables
from tillroll.operators.joins import attach_sales, attach_stores, check_references, lookup_with_defaults, price_line_items
from tillroll.sources.tables import SalesTables


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    return SalesTables(spark, dirty_tables(spark, str(tmp_path_factory.mktemp("dirty_joins"))))


def test_price_line_items_policies(t):
    kept = price_line_items(t.line_items, t.products, "keep")
    # Item 1 sells product 1, which has two catalogue rows: the line doubles.
    assert sorted(r.amount for r in kept.where("item_id = 1").collect()) == [Decimal("20.00"), Decimal("24.00")]
    assert kept.where("item_id = 7").first().price is None
    dropped = price_line_items(t.line_items, t.products, "drop")
    assert dropped.where("item_id = 7").count() == 0
    with pytest.raises(Exception, match="line_items.product_id = 99 has no match in products"):
        price_line_items(t.line_items, t.products).collect()


def test_attach_sales_and_stores(t):
    with_sales = attach_sales(t.line_items, t.receipts, "keep")
    assert with_sales.where("item_id = 8").first().store_id is None
    with_stores = attach_stores(with_sales.where("store_id IS NOT NULL"), t.stores, "keep")
    assert {r.store_name for r in with_stores.where("store_id = 3").collect()} == {"Bolt"}
    with pytest.raises(Exception, match="receipts.store_id = 42 has no match in stores"):
        attach_stores(with_sales.where("store_id = 42"), t.stores).collect()


def test_lookup_with_defaults_keeps_every_row(t, spark):
    prices = t.products.where("line_no <> 1").select("product_id", "price")
    out = lookup_with_defaults(t.line_items, prices, "product_id", {"price": "0.00"})
    assert out.count() == t.line_items.count()
    assert out.where("product_id = 99").first().price == Decimal("0.00")


def test_check_references_reports_or_fails(t):
    report = check_references(t.line_items, t.receipts, "sale_id", action="report")
    assert [r.item_id for r in report.collect()] == [8]
    with pytest.raises(Exception, match="orphan reference"):
        check_references(t.line_items, t.receipts, "sale_id").collect()

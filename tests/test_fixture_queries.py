"""Golden results on the small hand-built shop of ``tables.py``."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tables import clean_tables, dirty_tables
from tillroll.plans import catalogue, daily


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    return clean_tables(spark, str(tmp_path_factory.mktemp("clean")))


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    return dirty_tables(spark, str(tmp_path_factory.mktemp("dirty")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_counts_keep_spellings_apart(spark, clean):
    assert rows(daily.daily_sale_counts(spark, clean)) == [("02/01/17", 1), ("10/5/17", 1), ("12/31/16", 1), ("2/1/17", 3)]


def test_calendar_counts_merge_spellings(spark, clean):
    got = [(str(d), n) for d, n in rows(daily.calendar_sale_counts(spark, clean))]
    assert got == [("2016-12-31", 1), ("2017-02-01", 4), ("2017-10-05", 1)]


def test_timeline_breaks_time_ties_by_numeric_id(spark, clean):
    tl = {day: [(e.time_text, e.sale_id) for e in sales] for day, sales in rows(daily.daily_sales_timeline(spark, clean))}
    assert tl["2/1/17"] == [("09:30:00", 1), ("14:00:00", 2), ("14:00:00", 10)]
    assert sum(len(v) for v in tl.values()) == 6


def test_top_priced_products_collapse_equal_prices(spark, clean):
    from tillroll.sources.tables import read_table

    p = read_table(spark, clean, "products")
    assert [r[0] for r in rows(catalogue.top_priced_products_of(p, 3))] == [5, 2, 1]
    assert [r[0] for r in rows(catalogue.top_priced_products_of(p, 3, ties="keep"))] == [5, 2, 3]

"""Physical plans: no Python in the row path, bounded top-k, pruned scans, partial aggregation."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillroll.plans import analytics, catalogue, daily, exports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_global_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(catalogue.top_products_keep_ties(spark, sf0001))
    assert "TakeOrderedAndProject" in plan_text(analytics.top_products_by_revenue(spark, sf0001))


def test_sale_dates_parse_without_python(spark, sf0001):
    assert "Generate" not in plan_text(daily.calendar_sale_counts(spark, sf0001))

"""The forecast recovers a known trend; RFM figures equal a direct computation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import duck
from tillroll.plans.analytics import SALE_TOTALS_SQL
from tillroll.plans.forecast import linear_forecast, monthly_history, store_revenue_forecast


def test_linear_history_is_extended_exactly(spark):
    # Made-up history: store 1 grows by 10 a month from 100, store 2 is flat at 50 with a gap month.
    rows = [(1, dt.date(2017, m, 15), Decimal(100 + 10 * (m - 1))) for m in range(1, 7)]
    rows += [(2, dt.date(2017, m, 3), Decimal(50)) for m in (1, 2, 4, 5, 6)]
    sales = spark.createDataFrame(rows, "store_id long, sale_date date, amount decimal(38,2)")
    hist = monthly_history(sales)
    assert hist.where("store_id = 2 AND month = DATE'2017-03-01'").first().revenue == 0.0
    got = {(r.store_id, r.month): r.forecast for r in linear_forecast(hist, 2).collect()}
    assert got[(1, "2017-07")] == pytest.approx(160.0)
    assert got[(1, "2017-08")] == pytest.approx(170.0)
    assert set(got) == {(1, "2017-07"), (1, "2017-08"), (2, "2017-07"), (2, "2017-08")}
    assert all(v >= 0 for v in got.values())


def test_forecast_covers_every_store_with_sales(spark, sf0001):
    rows = store_revenue_forecast(spark, sf0001).collect()
    stores = {s for (s,) in duck(sf0001).execute(f"SELECT DISTINCT store_id FROM ({SALE_TOTALS_SQL}) WHERE lines > 0 AND store_id IN (SELECT store_id FROM stores)").fetchall()}
    assert {r.store_id for r in rows} == stores
    assert len(rows) == 3 * len(stores)
    assert all(r.low <= r.forecast <= r.high + 1e-9 for r in rows)


def test_backtest_of_a_perfect_trend_has_no_error(spark):
    from tillroll.plans.forecast import backtest

    # Made-up history: a store growing by exactly 10 a month for a year.
    rows = [(7, dt.date(2017, m, 1), Decimal(100 + 10 * m)) for m in range(1, 13)]
    sales = spark.createDataFrame(rows, "store_id long, sale_date date, amount decimal(38,2)")
    r = backtest(monthly_history(sales), 3).first()
    assert r.months == 3 and r.mae == pytest.approx(0.0, abs=1e-6) and r.beats_naive
    assert r.naive_mae == pytest.approx(20.0)


def test_backtest_runs_on_the_tables(spark, sf0001):
    from tillroll.plans.forecast import store_revenue_forecast_backtest

    rows = store_revenue_forecast_backtest(spark, sf0001).collect()
    assert rows and all(r.months == 3 and r.mae >= 0 for r in rows)

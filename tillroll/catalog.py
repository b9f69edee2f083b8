"""The batch jobs of the library by name, with the text report each one can write."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    analytics,
    catalogue,
    customers,
    daily,
    estimates,
    exports,
    forecast,
    incremental,
    integrity,
    mining,
    recommendations,
    repairs,
    restatement,
    returns,
    revenue,
    stores,
    trading,
)


@dataclass(frozen=True)
class Job:
    run: Callable[[SparkSession, str], DataFrame]
    report: str | None = None

    @property
    def summary(self) -> str:
        doc = (self.run.__doc__ or "").strip().splitlines()
        return doc[0] if doc else ""


_REPORTS = {
    "daily_sale_counts": "daily_count",
    "calendar_sale_counts": "calendar_count",
    "daily_sales_timeline": "timeline",
    "top_priced_products": "products",
    "store_revenue_by_state": "revenue",
    "store_revenue_matched": "revenue",
    "store_revenue_lenient": "revenue_lenient",
    "monthly_leaderboard": "leaderboard",
    "append_random_columns": "appended",
}

_MODULES = (analytics, catalogue, customers, daily, estimates, exports, forecast, incremental, integrity, mining, recommendations, repairs, restatement, returns, revenue, stores, trading)


def _jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__annotations__", {}))
            if params[:2] == ["spark", "folder"]:
                jobs[name.removesuffix("_table")] = Job(fn, _REPORTS.get(name))
    return jobs


JOBS: dict[str, Job] = _jobs()

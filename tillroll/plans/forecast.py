"""Store revenue forecast for the next calendar months.

Per store, the monthly revenue history runs from the store's first month
with sales to the last month in the data, months without sales counting as
zero. A least-squares line through that history – fitted from five sums per
store, so it is one aggregation – is extended over the next ``HORIZON``
months; a forecast never goes below zero. The residual standard deviation
gives a band of plus or minus two deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_mdy
from tillroll.operators.keys import latest_stores
from tillroll.operators.revenue import sale_facts
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import SalesTables

HORIZON = 3


def monthly_history(sales: DataFrame) -> DataFrame:
    """``store_id, month (first day), t, revenue`` with zero months filled in, t counted from 0."""
    ensure_checkpoint_dir(sales.sparkSession)
    # One row per store and month: small, and read several times below, so it
    # is computed once and kept as a reliable checkpoint.
    per_month = (
        sales.groupBy("store_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum("amount").cast("double").alias("revenue"))
        .checkpoint()
    )
    # The last month of the data: one value.
    last = per_month.agg(F.max("month")).first()[0]
    spans = per_month.groupBy("store_id").agg(F.min("month").alias("first_month"))
    grid = spans.select(
        "store_id",
        "first_month",
        F.explode(F.sequence("first_month", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    filled = grid.join(per_month, ["store_id", "month"], "left").fillna(0.0, ["revenue"])
    return filled.select(
        "store_id", "month", F.months_between("month", "first_month").cast("int").alias("t"), "revenue"
    )


def linear_forecast(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Extend a per-store least-squares line over ``horizon`` months after the last one."""
    fit = history.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").cast("double").alias("sx"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("revenue")).alias("sxy"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("sxx"),
        F.max("t").alias("last_t"),
        F.max("month").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    resid = history.join(fit.select("store_id", "slope", "intercept"), "store_id").select(
        "store_id", (F.col("revenue") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("e")
    )
    spread = resid.groupBy("store_id").agg(F.coalesce(F.stddev_samp("e"), F.lit(0.0)).alias("sigma"))
    steps = fit.join(spread, "store_id").withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    point = F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step"))
    return steps.select(
        "store_id",
        F.date_format(F.add_months("last_month", F.col("step")), "yyyy-MM").alias("month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.greatest(point, F.lit(0.0)).alias("forecast"),
        F.greatest(point - 2 * F.col("sigma"), F.lit(0.0)).alias("low"),
        (point + 2 * F.col("sigma")).alias("high"),
        F.col("n").cast("int").alias("history_months"),
    )


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast per existing store for the next three calendar months."""
    return linear_forecast(monthly_history(_store_sales(spark, folder)))


def backtest(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast error per store when the last ``horizon`` months are held out.

    The line is fitted on the months before the held-out ones and compared
    with what each store really took in those months (zero for a month without
    sales). ``naive_mae`` is the error of repeating the last fitted month, a
    baseline the trend should beat.
    """
    last = history.agg(F.max("month")).first()[0]
    if last is None:
        empty = "store_id bigint, months int, mae double, mape double, naive_mae double, beats_naive boolean"
        return history.sparkSession.createDataFrame([], empty)
    cutoff = F.add_months(F.lit(last), -(horizon - 1))
    train = history.where(F.col("month") < cutoff)
    held = history.where(F.col("month") >= cutoff).select(
        "store_id", F.date_format("month", "yyyy-MM").alias("month"), F.col("revenue").alias("actual")
    )
    predicted = linear_forecast(train, horizon).select("store_id", "month", "forecast")
    naive = train.groupBy("store_id").agg(F.max_by("revenue", "month").alias("naive"))
    j = held.join(predicted, ["store_id", "month"]).join(naive, "store_id")
    err = F.abs(F.col("forecast") - F.col("actual"))
    out = j.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, err / F.abs(F.col("actual")))).alias("mape"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
    )
    return out.withColumn("beats_naive", F.col("mae") <= F.col("naive_mae"))


def _store_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = SalesTables(spark, folder)
    sales = sale_facts(t.line_items, t.receipts, t.products).where(F.col("lines") > 0)
    sales = sales.join(latest_stores(t.stores).select("store_id"), "store_id", "left_semi")
    return sales.withColumn("sale_date", parse_mdy("date_text"))


def store_revenue_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, the error of the revenue forecast on the last three months held out."""
    return backtest(monthly_history(_store_sales(spark, folder)))

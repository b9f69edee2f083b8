"""Results kept current while later rows correct sales already counted.

``StandingSales`` turns each batch of sales rows into changes: the row that stands for a
sale so far is taken back, and the one that replaces it is added. The changes are kept as
a log of tables, so the rows that stand are found again by a join with the batch's sales
and take no memory between batches. Jobs apply the changes to a stored result, once per
batch.

A sale's row is replaced by one received later; among rows received at the same moment
the order of ``latest_receipts`` decides, so the outcome does not depend on how rows are
cut into batches. Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import parse_mdy
from tillroll.operators.keys import latest_products, latest_receipts, receipt_tie_break, spread_by_key
from tillroll.operators.revenue import MONEY, sale_amounts
from tillroll.plans.daily import sale_times
from tillroll.plans.trading import trips_of
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.stored import BatchLog, StoredTable
from tillroll.streaming.jobs import AVAILABLE_NOW, Trigger, start_batches
from tillroll.streaming.sinks import BATCH_SCHEMA, last_batch

CHANGES = "sale_id bigint, date_text string, time_text string, store_id bigint, customer_id bigint, received_at timestamp_ntz, change int"


class StandingSales:
    """The sales rows that stand, as a log of changes: 1 for a row that now stands for its sale, -1 for the one it replaces."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.log = BatchLog(spark, f"{state_dir}/standing")

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The changes that a batch of sales rows makes; a batch delivered again makes the same ones."""
        if not self.log.is_committed(batch_id):
            new = latest_receipts(batch)
            touched = batch.select(F.col("sale_id").alias("touched"))
            # Of the rows that ever stood for a sale, the latest still does.
            stood = self.log.read("changes", CHANGES).where("change = 1").drop("change")
            stood = latest_receipts(stood.join(touched, F.col("sale_id").eqNullSafe(F.col("touched")), "left_semi"))
            both = stood.withColumn("stood", F.lit(True)).unionByName(new.withColumn("stood", F.lit(False)))
            latest = Window.partitionBy("sale_id").orderBy(F.desc_nulls_last("received_at"), *receipt_tie_break(), F.desc("stood"))
            stands = F.row_number().over(latest) == 1
            change = F.when(stands & ~F.col("stood"), 1).when(~stands & F.col("stood"), -1)
            self.log.commit(batch_id, {"changes": both.withColumn("change", change).where("change is not null").drop("stood")})
        return self.log.read_batch(batch_id, "changes", CHANGES)


# --- revenue per store and day ------------------------------------------------------------------

TOTALS = "store_id bigint, sale_date date, revenue decimal(38,2), lines bigint"


class _RevenueSink:
    """Adds the changes each batch makes to the totals per store and day; a batch delivered again is ignored."""

    def __init__(self, spark: SparkSession, state_dir: str, amounts: DataFrame | None = None):
        self.spark, self.amounts = spark, amounts
        self.standing = StandingSales(spark, state_dir)
        self.totals = StoredTable(spark, f"{state_dir}/totals")

    def current(self) -> DataFrame:
        return self.spark.createDataFrame([], TOTALS) if self.totals.version() is None else self.totals.read("data")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = last_batch(self.totals)
        if done is not None and batch_id <= done:
            return
        changes = self.standing.changes(batch, batch_id).where(F.col("store_id").isNotNull()).join(self.amounts, "sale_id")
        signed = changes.select("store_id", parse_mdy("date_text").alias("sale_date"), (F.col("amount") * F.col("change")).cast(MONEY).alias("revenue"), (F.col("lines") * F.col("change")).alias("lines"))
        summed = self.current().unionByName(signed).groupBy("store_id", "sale_date").agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines"))
        self.totals.commit({"data": summed.where("lines > 0"), "batch": self.spark.createDataFrame([(batch_id,)], BATCH_SCHEMA)})


def start_corrected_revenue(
    spark: SparkSession, receipts: DataFrame, items: DataFrame, products: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Revenue per store and day from streaming sales; a corrected sale leaves its old store and day.

    ``items`` and ``products`` are fixed; each sale's amount is summed once, at start.
    """
    ensure_checkpoint_dir(spark)
    amounts = sale_amounts(items, latest_products(products)).select("sale_id", "amount", "lines").checkpoint()
    return start_batches(receipts, state_dir, "corrected_revenue", _RevenueSink(spark, state_dir, amounts), trigger, "append")


def corrected_revenue_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _RevenueSink(spark, state_dir).current().drop("lines")


# --- shopping trips -----------------------------------------------------------------------------

TRIPS = "customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, sales bigint, stores bigint"
VISITS = "customer_id bigint, store_id bigint, sale_time timestamp_ntz, sale_id bigint, change int"


class _TripSink:
    """Joins the sales of the customers in each batch anew into trips; all other trips stay.

    Changes of sales are only ever appended. A sale that was taken back sums to zero.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.standing = StandingSales(spark, state_dir)
        self.visits = BatchLog(spark, f"{state_dir}/visits")
        self.trips = StoredTable(spark, f"{state_dir}/trips")

    def current(self) -> DataFrame:
        return self.spark.createDataFrame([], TRIPS) if self.trips.version() is None else self.trips.read("data")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = last_batch(self.trips)
        if done is not None and batch_id <= done:
            return
        known = sale_times(self.standing.changes(batch, batch_id).where(F.col("customer_id").isNotNull()))
        self.visits.commit(batch_id, {"visits": known.select("customer_id", "store_id", "sale_time", "sale_id", "change")})
        visits = self.visits.read("visits", VISITS)
        # Visits only grow, so they are dealt over more and more tasks; trips are built where a customer's visits are.
        n = visits.count()
        changed = spread_by_key(self.visits.read_batch(batch_id, "visits", VISITS).select("customer_id"), "customer_id", n).distinct()
        visits = spread_by_key(visits.join(changed, "customer_id", "left_semi"), "customer_id", n)
        standing = visits.groupBy("customer_id", "store_id", "sale_time", "sale_id").agg(F.sum("change").alias("stands")).where("stands > 0")
        trips = trips_of(standing.select("customer_id", "store_id", "sale_time"))
        others = self.current().join(changed, "customer_id", "left_anti")
        self.trips.commit({"data": others.unionByName(trips), "batch": self.spark.createDataFrame([(batch_id,)], BATCH_SCHEMA)})


def start_shopping_trips(spark: SparkSession, receipts: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Shopping trips (``trips_of``) from streaming sales; a late row may extend a trip or join two into one."""
    return start_batches(receipts, state_dir, "shopping_trips", _TripSink(spark, state_dir), trigger, "append")


def shopping_trips_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _TripSink(spark, state_dir).current()

"""Streaming versions of the daily counts, deduplication, store revenue, leaderboard and loading.

Each ``start_*`` function takes a streaming DataFrame (``spark.readStream``
over the files that keep arriving), a state folder and a trigger, and starts
a query whose source offsets and operator state are checkpointed under that
folder. Each ``*_result`` function reads the job's current output as a batch
DataFrame. A stopped query started again with the same folder resumes after
the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import ntz_literal, parse_mdy, sale_timestamp, text_month_key, time_of_day_seconds
from tillroll.functions.text import trim_pad
from tillroll.operators.keys import ROWS_PER_TASK, earliest_receipts, latest_products, latest_receipts, latest_stores
from tillroll.operators.joins import counted_amount
from tillroll.operators.rankings import ranked_list, top_n_per_group
from tillroll.session import StepTables, ensure_checkpoint_dir
from tillroll.sources.exports import LAYOUTS, accepted_rows, layout_of, lines_of_layout, parse_layout, quarantined_rows
from tillroll.sources.stored import BatchLog, StoredTable
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.sinks import BATCH_SCHEMA, UpsertSink, last_batch

Trigger = dict[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def start_batches(stream: DataFrame, state_dir: str, name: str, sink: Callable, trigger: Trigger, mode: str = "update") -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``sink``, with progress kept in ``state_dir``."""
    return (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(sink)
        .trigger(**trigger)
        .start()
    )


# --- daily sale counts --------------------------------------------------------------------

COUNTS = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("sale_count", T.LongType())])


def start_daily_sale_counts(spark: SparkSession, receipts: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Running count of sales rows per leniently parsed sale date, late rows however late.

    The count per date lives in the query's state store; each micro-batch
    emits the dates it changed and the sink replaces those rows.
    """
    counts = receipts.groupBy(parse_mdy("date_text").alias("sale_date")).agg(F.count(F.lit(1)).alias("sale_count"))
    sink = UpsertSink(spark, f"{state_dir}/table", ["sale_date"], COUNTS)
    return start_batches(counts, state_dir, "daily_sale_counts", sink, trigger)


def daily_sale_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return UpsertSink(spark, f"{state_dir}/table", ["sale_date"], COUNTS).current()


# --- daily counts with a cutoff --------------------------------------------------------------

CUTOFF = T.StructType(
    [T.StructField("sale_date", T.DateType()), T.StructField("on_time", T.LongType()), T.StructField("late", T.LongType())]
)
CUTOFF_DAYS = 2


class _CutoffSink:
    """Adds each batch's on-time and late counts per sale date; emits days as they close.

    A day closes once the stream has delivered a row received at or after
    midnight ``CUTOFF_DAYS`` days after it; its on-time count is final then.
    Late rows and closed days are appended per batch (``BatchLog``); the
    counts and the latest receipt time are replaced per batch
    (``StoredTable``). Both skip a batch they already hold.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.counts = StoredTable(spark, f"{state_dir}/counts")
        self.log = BatchLog(spark, f"{state_dir}/log")

    def current(self) -> DataFrame:
        if self.counts.version() is None:
            return self.spark.createDataFrame([], CUTOFF)
        return self.counts.read("data")

    def seen_until(self):
        if self.counts.version() is None:
            return None
        return self.counts.read("clock").first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = last_batch(self.counts)
        if done is not None and batch_id <= done:
            return
        batch = batch.persist()
        try:
            rows = batch.withColumn("sale_date", parse_mdy("date_text"))
            close_at = F.timestamp_add("DAY", F.lit(CUTOFF_DAYS), F.col("sale_date").cast("timestamp_ntz"))
            rows = rows.withColumn("on_time", F.col("received_at") < close_at)
            added = rows.groupBy("sale_date").agg(
                F.count(F.when(F.col("on_time"), 1)).alias("on_time"), F.count(F.when(~F.col("on_time"), 1)).alias("late")
            )
            merged = (
                self.current()
                .unionByName(added)
                .groupBy("sale_date")
                .agg(F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late"))
            )
            before = self.seen_until()
            batch_max = rows.agg(F.max("received_at")).first()[0]
            seen = [x for x in (before, batch_max) if x is not None]
            after = max(seen) if seen else None
            closing = F.timestamp_add("DAY", F.lit(CUTOFF_DAYS), F.col("sale_date").cast("timestamp_ntz"))
            newly = F.lit(True) if before is None else closing > ntz_literal(before)
            closed = merged.where(newly & (closing <= ntz_literal(after))) if after is not None else merged.where(F.lit(False))
            self.log.commit(
                batch_id,
                {
                    "late_rows": rows.where(~F.col("on_time")).select(*SCHEMAS["receipts"].fieldNames()),
                    "closed_days": closed.select("sale_date", "on_time"),
                },
            )
            clock = self.spark.createDataFrame([(after,)], "received_until timestamp_ntz")
            batches = self.spark.createDataFrame([(batch_id,)], BATCH_SCHEMA)
            self.counts.commit({"data": merged, "clock": clock, "batch": batches})
        finally:
            batch.unpersist()


def start_daily_counts_with_cutoff(spark: SparkSession, receipts: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """On-time and late sales rows per sale date; a row is late when received two days after its date began."""
    return start_batches(receipts, state_dir, "daily_counts_with_cutoff", _CutoffSink(spark, state_dir), trigger, "append")


def daily_counts_with_cutoff_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _CutoffSink(spark, state_dir).current()


def late_rows_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The side table of late sales rows."""
    return BatchLog(spark, f"{state_dir}/log").read("late_rows", SCHEMAS["receipts"])


# --- hourly windows -------------------------------------------------------------------------

WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("sales", T.LongType()),
    ]
)
ACCEPT_HOURS = 3


class _HourlySink:
    """Counts rows per clock hour of sale time, accepting a row until 3 hours after its hour began."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.counts = StoredTable(spark, f"{state_dir}/counts")
        self.log = BatchLog(spark, f"{state_dir}/log")

    def current(self) -> DataFrame:
        if self.counts.version() is None:
            return self.spark.createDataFrame([], WINDOWS)
        return self.counts.read("data")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = last_batch(self.counts)
        if done is not None and batch_id <= done:
            return
        batch = batch.persist()
        try:
            # The clock hour holding the sale time, built from the date and whole
            # hours so that no time zone is involved.
            secs = time_of_day_seconds("time_text")
            hour_start = sale_timestamp(parse_mdy("date_text"), F.floor(secs / 3600) * 3600)
            rows = batch.withColumn("window_start", hour_start)
            limit = F.timestamp_add("HOUR", F.lit(ACCEPT_HOURS), F.col("window_start"))
            counted = rows.where(F.col("received_at") < limit)
            added = counted.groupBy("window_start").agg(F.count(F.lit(1)).alias("sales"))
            merged = (
                self.current()
                .select("window_start", "sales")
                .unionByName(added)
                .groupBy("window_start")
                .agg(F.sum("sales").cast("bigint").alias("sales"))
                .withColumn("window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
                .select("window_start", "window_end", "sales")
            )
            before = self.counts.read("clock").first()[0] if self.counts.version() is not None else None
            batch_max = batch.agg(F.max("received_at")).first()[0]
            seen = [x for x in (before, batch_max) if x is not None]
            until = max(seen) if seen else None
            # Windows that closed with this batch: accepted rows are final once the
            # stream has passed three hours after the window's start.
            ends = F.timestamp_add("HOUR", F.lit(ACCEPT_HOURS), F.col("window_start"))
            newly = F.lit(True) if before is None else ends > ntz_literal(before)
            closed = merged.where(newly & (ends <= ntz_literal(until))) if until is not None else merged.where(F.lit(False))
            self.log.commit(batch_id, {"closed_windows": closed})
            clock = self.spark.createDataFrame([(until,)], "received_until timestamp_ntz")
            batches = self.spark.createDataFrame([(batch_id,)], BATCH_SCHEMA)
            self.counts.commit({"data": merged, "clock": clock, "batch": batches})
        finally:
            batch.unpersist()


def start_hourly_windows(spark: SparkSession, receipts: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    return start_batches(receipts, state_dir, "hourly_windows", _HourlySink(spark, state_dir), trigger, "append")


def hourly_windows_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _HourlySink(spark, state_dir).current()


def closed_windows_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Windows in the order they closed, each emitted once with its final count."""
    return BatchLog(spark, f"{state_dir}/log").read("closed_windows", WINDOWS)


def closed_days_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Days in the order they closed, each emitted once with its final on-time count."""
    schema = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("on_time", T.LongType())])
    return BatchLog(spark, f"{state_dir}/log").read("closed_days", schema)


# --- deduplication ----------------------------------------------------------------------------


class _FirstCopySink:
    """Appends the first copy of every sale id not seen in an earlier batch."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.log = BatchLog(spark, f"{state_dir}/rows")

    def current(self) -> DataFrame:
        return self.log.read("rows", SCHEMAS["receipts"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            first = earliest_receipts(batch)
            # Keys of this batch already passed on. Spark broadcasts the batch's keys where
            # they are few, and then never shuffles the earlier output.
            seen = self.current().select("sale_id").join(batch.select("sale_id"), "sale_id", "left_semi")
            new = first.join(seen, "sale_id", "left_anti").select(*SCHEMAS["receipts"].fieldNames())
            self.log.commit(batch_id, {"rows": new})
        finally:
            batch.unpersist()


def start_dedupe_receipts(spark: SparkSession, receipts: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Pass on the first copy of each sale; the stream must arrive in received_at order."""
    return start_batches(receipts, state_dir, "dedupe_receipts", _FirstCopySink(spark, state_dir), trigger, "append")


def dedupe_receipts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _FirstCopySink(spark, state_dir).current()


# --- store revenue and the monthly leaderboard -------------------------------------------------

STORE_REVENUE = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("state", T.StringType()), T.StructField("revenue", T.DecimalType(38, 2))]
)


def start_store_revenue(
    spark: SparkSession, items: DataFrame, receipts: DataFrame, products: DataFrame, stores: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Revenue per store from streaming line items joined with the latest sales, products and stores.

    The fixed tables are cut to one row per key once, at start, and kept as a
    reliable checkpoint, so micro-batches join against that snapshot instead
    of recomputing the cut each time.
    """
    ensure_checkpoint_dir(spark)
    sales = latest_receipts(receipts).select("sale_id", "store_id").checkpoint()
    prices = latest_products(products).select("product_id", "price").checkpoint()
    states = latest_stores(stores).select("store_id", "state").checkpoint()
    lines = items.join(prices, "product_id").join(sales, "sale_id").join(states, "store_id")
    revenue = lines.groupBy("store_id", "state").agg(
        F.sum(counted_amount(F.col("quantity"), F.col("price"))).cast("decimal(38,2)").alias("revenue")
    )
    sink = UpsertSink(spark, f"{state_dir}/table", ["store_id", "state"], STORE_REVENUE)
    return start_batches(revenue, state_dir, "store_revenue", sink, trigger)


def store_revenue_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return UpsertSink(spark, f"{state_dir}/table", ["store_id", "state"], STORE_REVENUE).current()


def stored_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` written in buckets by ``key``, more of them the more ``rows`` it has; joins by ``key`` read them where they are."""
    buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK + 1)
    return StepTables(df.sparkSession).write_buckets(df.repartition(buckets, key), key, buckets)


MONTHLY = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def _leaderboard(monthly: DataFrame) -> dict[str, DataFrame]:
    order = [F.desc("revenue"), F.desc("store_name"), F.desc_nulls_last("state")]
    top = top_n_per_group(monthly, "year_month", order, 10)
    return {"leaderboard": ranked_list(top, "year_month", "rank", ["revenue", "store_name", "state"], "stores")}


def start_monthly_leaderboard(
    spark: SparkSession, items: DataFrame, receipts: DataFrame, products: DataFrame, stores: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Monthly revenue per store name and state from streaming lines; the top-ten lists are rewritten per batch.

    The sales are dealt by ``sale_id`` once, at start, and stored that way, so a micro-batch
    moves only its own lines to them, however many sales there are.
    """
    ensure_checkpoint_dir(spark)
    sales = stored_by_key(receipts.select("sale_id", "store_id", text_month_key("date_text").alias("year_month")), "sale_id", receipts.count())
    dim = stores.select("store_id", trim_pad("store_name").alias("store_name"), trim_pad("state").alias("state")).checkpoint()
    lines = items.join(products.select("product_id", "price"), "product_id").join(sales, "sale_id").join(dim, "store_id")
    monthly = lines.groupBy("year_month", "store_name", "state").agg(
        F.sum(counted_amount(F.col("quantity"), F.col("price"))).cast("decimal(38,2)").alias("revenue")
    )
    sink = UpsertSink(spark, f"{state_dir}/table", ["year_month", "store_name", "state"], MONTHLY, _leaderboard)
    return start_batches(monthly, state_dir, "monthly_leaderboard", sink, trigger)


def monthly_leaderboard_result(spark: SparkSession, state_dir: str) -> DataFrame:
    table = StoredTable(spark, f"{state_dir}/table")
    if table.version() is None:
        empty = UpsertSink(spark, f"{state_dir}/table", ["year_month"], MONTHLY).current()
        return _leaderboard(empty)["leaderboard"]
    return table.read("leaderboard")


# --- export loading ----------------------------------------------------------------------------

VERDICTS = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("layout", T.StringType()), T.StructField("accepted", T.BooleanType())]
)


class _LoadSink:
    """Routes each batch of export lines: typed rows per layout, quarantine, and a verdict per line."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.log = BatchLog(spark, f"{state_dir}/tables")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        batch = batch.persist()
        try:
            parts: dict[str, DataFrame] = {}
            quarantine = []
            verdicts = []
            for name, spec in LAYOUTS.items():
                parsed = parse_layout(lines_of_layout(batch, name), spec)
                parts[name] = accepted_rows(parsed, spec)
                quarantine.append(quarantined_rows(parsed))
                verdicts.append(parsed.select("line_id", F.lit(name).alias("layout"), F.col("reason").isNull().alias("accepted")))
            known = F.col("file_name").startswith("")
            for name in LAYOUTS:
                known = known & ~F.col("file_name").startswith(f"{name}-")
            other = batch.where(known)
            quarantine.append(other.select("line_id", "file_name", "line_no", "value", F.lit("unknown layout").alias("reason")))
            verdicts.append(other.select("line_id", layout_of(F.col("file_name")).alias("layout"), F.lit(False).alias("accepted")))
            parts["quarantine"] = reduce(DataFrame.unionByName, quarantine)
            parts["verdicts"] = reduce(DataFrame.unionByName, verdicts)
            self.log.commit(batch_id, parts)
        finally:
            batch.unpersist()


def start_export_loading(spark: SparkSession, lines: DataFrame, state_dir: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    return start_batches(lines, state_dir, "export_loading", _LoadSink(spark, state_dir), trigger, "append")


def export_loading_result(spark: SparkSession, state_dir: str, part: str = "verdicts") -> DataFrame:
    """One of the loader's tables: ``verdicts``, ``quarantine`` or a layout's typed rows."""
    log = BatchLog(spark, f"{state_dir}/tables")
    if part == "verdicts":
        return log.read(part, VERDICTS)
    if part == "quarantine":
        schema = T.StructType(SCHEMAS["export_lines"].fields + [T.StructField("reason", T.StringType())])
        return log.read(part, schema)
    spec = LAYOUTS[part]
    kinds = {"bigint": T.LongType(), "int": T.IntegerType(), "money": T.DecimalType(12, 2), "string": T.StringType()}
    schema = T.StructType([T.StructField("line_id", T.LongType())] + [T.StructField(n, kinds[k]) for n, k in spec.fields])
    return log.read(part, schema)

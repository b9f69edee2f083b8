"""Streamed results under corrections equal the batch results after every batch."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from compare import as_bag
from tillroll.functions.dates import parse_mdy
from tillroll.operators import keys
from tillroll.operators.keys import latest_products, latest_receipts
from tillroll.operators.revenue import MONEY, sale_amounts
from tillroll.plans.daily import sale_times
from tillroll.plans.trading import trips_of
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming import corrections


def made_up_sales(draw, day, n):
    """Invented sales rows: few ids, so that most are corrected; nulls, repeats and equal times of receipt."""
    rows = []
    for _ in range(n):
        received = dt.datetime(2017, 2, day, draw.randrange(3))
        time = f"{draw.randrange(8, 20)}:{draw.randrange(60):02d}"
        rows.append((draw.choice([None, *range(25)]), f"2/{draw.randrange(1, 4)}/17", time, draw.choice([None, 1, 2, 3]), draw.choice([None, 2**53 + 1, 2**53 + 2]), received))
    return rows + rows[:3]


def test_streams_equal_batches(spark, scratch_dir):
    draw = random.Random(3)
    items = spark.createDataFrame([(k, draw.randrange(30), draw.randrange(1, 5), draw.choice([None, 1, 2, -1])) for k in range(60)], SCHEMAS["line_items"])
    products = spark.createDataFrame([(k, "Nail", Decimal(k) / 4, k) for k in range(1, 4)], SCHEMAS["products"])
    source, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    for day in (4, 5, 6):
        spark.createDataFrame(made_up_sales(draw, day, 30), SCHEMAS["receipts"]).coalesce(1).write.parquet(os.path.join(source, f"day{day}"))
        stream = spark.readStream.schema(SCHEMAS["receipts"]).option("recursiveFileLookup", "true").parquet(source)
        corrections.start_corrected_revenue(spark, stream, items, products, f"{state}/revenue").awaitTermination()
        corrections.start_shopping_trips(spark, stream, f"{state}/trips").awaitTermination()

        standing = latest_receipts(spark.read.option("recursiveFileLookup", "true").schema(SCHEMAS["receipts"]).parquet(source))
        sold = standing.where("store_id is not null").join(sale_amounts(items, latest_products(products)), "sale_id")
        revenue = sold.groupBy("store_id", parse_mdy("date_text")).agg(F.sum("amount").cast(MONEY))
        assert as_bag(corrections.corrected_revenue_result(spark, f"{state}/revenue").collect()) == as_bag(revenue.collect())
        trips = trips_of(sale_times(standing.where("customer_id is not null")).select("customer_id", "store_id", "sale_time"))
        assert as_bag(corrections.shopping_trips_result(spark, f"{state}/trips").collect()) == as_bag(trips.collect())

    # A batch delivered again after a failure changes nothing.
    before = as_bag(corrections.corrected_revenue_result(spark, f"{state}/revenue").collect())
    again = spark.createDataFrame([(1, "2/1/17", "9:00", 1, None, 1)], "sale_id long, date_text string, time_text string, store_id long, customer_id long, change int")
    corrections._RevenueSink(spark, f"{state}/revenue", sale_amounts(items, products))(again, 2)
    assert as_bag(corrections.corrected_revenue_result(spark, f"{state}/revenue").collect()) == before


def keeps_no_state(query):
    """Whether what stands is kept in tables and takes no memory of the running query."""
    query.awaitTermination()
    return query.lastProgress["stateOperators"] == []


def made_up_stream(spark, folder):
    spark.createDataFrame(made_up_sales(random.Random(5), 4, 20), SCHEMAS["receipts"]).write.parquet(f"{folder}/in")
    return spark.readStream.schema(SCHEMAS["receipts"]).parquet(f"{folder}/in")


def test_revenue_keeps_no_state_in_memory(spark, scratch_dir):
    items, products = (spark.createDataFrame([], SCHEMAS[name]) for name in ("line_items", "products"))
    assert keeps_no_state(corrections.start_corrected_revenue(spark, made_up_stream(spark, scratch_dir), items, products, f"{scratch_dir}/state"))


def test_trips_keep_no_state_in_memory(spark, scratch_dir):
    assert keeps_no_state(corrections.start_shopping_trips(spark, made_up_stream(spark, scratch_dir), f"{scratch_dir}/state"))


def test_more_visits_are_joined_into_trips_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10)
    # Made-up sales of 200 customers.
    sales = spark.range(400).selectExpr(
        "id AS sale_id", "'1/2/2020' AS date_text", "'10:00' AS time_text", "id % 10 AS store_id", "id % 200 AS customer_id", "timestamp_ntz'2020-01-02 10:00:00' AS received_at"
    )
    sales.write.parquet(f"{scratch_dir}/in")
    corrections.start_shopping_trips(spark, spark.readStream.schema(SCHEMAS["receipts"]).parquet(f"{scratch_dir}/in"), f"{scratch_dir}/state").awaitTermination()
    trips = corrections.shopping_trips_result(spark, f"{scratch_dir}/state")
    assert trips.count() == 200
    # Each task writes a file of its own: there are 41 tasks, and none of them has all customers.
    assert trips.select(F.input_file_name()).distinct().count() > 8

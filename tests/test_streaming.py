"""Streaming jobs over made-up sales files: results, restart after new files, replayed batches."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tillroll.sources.tables import SCHEMAS
from tillroll.streaming import jobs

T = dt.datetime


def receipts_file(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["receipts"]).coalesce(1).write.parquet(os.path.join(folder, name))


def stream(spark, folder, table="receipts"):
    return spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(folder)


def test_daily_counts_restart_without_double_counting(spark, scratch_dir):
    src, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    # Made-up sales rows; the second copy of sale 1 is a repeat and counts again.
    receipts_file(spark, src, "b1", [(1, "2/1/17", "9:00", 1, None, T(2017, 2, 1, 9, 5)), (1, "2/1/17", "9:00", 1, None, T(2017, 2, 1, 9, 5))])
    jobs.start_daily_sale_counts(spark, stream(spark, src), state).awaitTermination()
    assert [tuple(r) for r in jobs.daily_sale_counts_result(spark, state).collect()] == [(dt.date(2017, 2, 1), 2)]
    receipts_file(spark, src, "b2", [(2, "02/01/17", "10:00", 1, None, T(2017, 2, 3, 9, 0)), (3, "3/1/17", "10:00", 2, 5, T(2017, 3, 1, 11, 0))])
    jobs.start_daily_sale_counts(spark, stream(spark, src), state).awaitTermination()
    got = sorted(tuple(r) for r in jobs.daily_sale_counts_result(spark, state).collect())
    assert got == [(dt.date(2017, 2, 1), 3), (dt.date(2017, 3, 1), 1)]
    # Nothing new: a restart changes nothing.
    jobs.start_daily_sale_counts(spark, stream(spark, src), state).awaitTermination()
    assert sorted(tuple(r) for r in jobs.daily_sale_counts_result(spark, state).collect()) == got


def test_cutoff_counts_and_replayed_batch(spark, scratch_dir):
    src, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    rows = [
        (1, "2/1/17", "9:00", 1, None, T(2017, 2, 2, 23, 59)),
        (2, "2/1/17", "9:00", 1, None, T(2017, 2, 3, 0, 0)),
        (3, "2/2/17", "9:00", 1, None, T(2017, 2, 2, 10, 0)),
    ]
    receipts_file(spark, src, "b1", rows)
    jobs.start_daily_counts_with_cutoff(spark, stream(spark, src), state).awaitTermination()
    expected = [(dt.date(2017, 2, 1), 1, 1), (dt.date(2017, 2, 2), 1, 0)]
    assert sorted(tuple(r) for r in jobs.daily_counts_with_cutoff_result(spark, state).collect()) == expected
    assert [r.sale_id for r in jobs.late_rows_result(spark, state).collect()] == [2]
    # The same batch delivered again after a failure is ignored.
    sink = jobs._CutoffSink(spark, state)
    sink(spark.createDataFrame(rows, SCHEMAS["receipts"]), 0)
    assert sorted(tuple(r) for r in jobs.daily_counts_with_cutoff_result(spark, state).collect()) == expected


def test_hourly_windows_accept_rows_until_three_hours_after_start(spark, scratch_dir):
    src, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    receipts_file(
        spark,
        src,
        "b1",
        [
            (1, "2/1/17", "9:05", 1, None, T(2017, 2, 1, 11, 59)),
            (2, "2/1/17", "9:59:59", 1, None, T(2017, 2, 1, 12, 0)),
            (3, "2/1/17", "10:00", 1, None, T(2017, 2, 1, 10, 1)),
        ],
    )
    jobs.start_hourly_windows(spark, stream(spark, src), state).awaitTermination()
    got = sorted(tuple(r) for r in jobs.hourly_windows_result(spark, state).collect())
    assert got == [(T(2017, 2, 1, 9), T(2017, 2, 1, 10), 1), (T(2017, 2, 1, 10), T(2017, 2, 1, 11), 1)]


def test_dedupe_passes_each_sale_once_across_batches(spark, scratch_dir):
    src, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    receipts_file(spark, src, "b1", [(1, "2/1/17", "9:00", 2, None, T(2017, 2, 1, 9)), (1, "2/1/17", "9:00", 1, None, T(2017, 2, 1, 9))])
    jobs.start_dedupe_receipts(spark, stream(spark, src), state).awaitTermination()
    receipts_file(spark, src, "b2", [(1, "2/1/17", "9:00", 3, None, T(2017, 2, 5, 9)), (2, "2/2/17", "9:00", 1, 7, T(2017, 2, 5, 9))])
    jobs.start_dedupe_receipts(spark, stream(spark, src), state).awaitTermination()
    got = sorted((r.sale_id, r.store_id) for r in jobs.dedupe_receipts_result(spark, state).collect())
    assert got == [(1, 1), (2, 1)]


def test_store_revenue_and_leaderboard_from_streaming_lines(spark, scratch_dir):
    from tables import CLEAN

    src = os.path.join(scratch_dir, "lines")
    receipts = spark.createDataFrame(CLEAN["receipts"], SCHEMAS["receipts"])
    products = spark.createDataFrame(CLEAN["products"], SCHEMAS["products"])
    stores = spark.createDataFrame(CLEAN["stores"], SCHEMAS["stores"])
    items = CLEAN["line_items"]
    spark.createDataFrame(items[:3], SCHEMAS["line_items"]).coalesce(1).write.parquet(os.path.join(src, "b1"))
    spark.createDataFrame(items[3:], SCHEMAS["line_items"]).coalesce(1).write.parquet(os.path.join(src, "b2"))
    s1 = os.path.join(scratch_dir, "revenue")
    jobs.start_store_revenue(spark, stream(spark, src, "line_items"), receipts, products, stores, s1).awaitTermination()
    got = {r.store_id: r.revenue for r in jobs.store_revenue_result(spark, s1).collect()}
    assert got == {1: Decimal("20.00"), 2: Decimal("51.00"), 3: Decimal("1.00"), 10: Decimal("171.00")}
    s2 = os.path.join(scratch_dir, "board")
    jobs.start_monthly_leaderboard(spark, stream(spark, src, "line_items"), receipts, products, stores, s2).awaitTermination()
    board = {r.year_month: [(e.store_name, e.revenue) for e in r.stores] for r in jobs.monthly_leaderboard_result(spark, s2).collect()}
    assert board["17-2"] == [("Zenith", Decimal("71.00")), ("Acme", Decimal("71.00"))]


def test_stored_sales_stay_where_they_are(spark):
    rows = [(1, "17-2"), (1, "17-2"), (2, None), (None, "17-3")]
    kept = jobs.stored_by_key(spark.createDataFrame(rows, "sale_id bigint, year_month string"), "sale_id", len(rows))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)
    joined = spark.range(4).withColumnRenamed("id", "sale_id").join(kept.hint("merge"), "sale_id")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1  # only the other side moves
    assert sorted(map(tuple, joined.collect()), key=str) == [(1, "17-2"), (1, "17-2"), (2, None)]


def test_export_loading_routes_lines(spark, scratch_dir):
    src, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    # Made-up export lines: one good and one broken catalogue line, one line of an unknown file.
    rows = [(1, "products-a.csv", 1, "1,Hammer,10.00"), (2, "products-a.csv", 2, "2,Saw"), (3, "misc-a.csv", 1, "x")]
    spark.createDataFrame(rows, SCHEMAS["export_lines"]).coalesce(1).write.parquet(os.path.join(src, "b1"))
    jobs.start_export_loading(spark, stream(spark, src, "export_lines"), state).awaitTermination()
    verdicts = sorted(tuple(r) for r in jobs.export_loading_result(spark, state).collect())
    assert verdicts == [(1, "products", True), (2, "products", False), (3, "misc", False)]
    assert [r.product_id for r in jobs.export_loading_result(spark, state, "products").collect()] == [1]
    assert sorted(r.line_id for r in jobs.export_loading_result(spark, state, "quarantine").collect()) == [2, 3]


def test_closed_days_and_windows_are_emitted_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    days, hours = os.path.join(scratch_dir, "days"), os.path.join(scratch_dir, "hours")
    receipts_file(spark, src, "b1", [(1, "2/1/17", "9:00", 1, None, T(2017, 2, 1, 9, 30))])
    receipts_file(spark, src, "b2", [(2, "2/2/17", "9:00", 1, None, T(2017, 2, 3, 12, 0))])
    receipts_file(spark, src, "b3", [(3, "2/5/17", "9:00", 1, None, T(2017, 2, 6, 12, 0))])

    reader = spark.readStream.schema(SCHEMAS["receipts"]).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
    jobs.start_daily_counts_with_cutoff(spark, reader.parquet(src), days).awaitTermination()
    closed = [(r.sale_date, r.on_time) for r in jobs.closed_days_result(spark, days).collect()]
    # 2/1 closes when a row received on 2/3 arrives, 2/2 when one received on 2/6 arrives; 2/5 stays open.
    assert sorted(closed) == [(dt.date(2017, 2, 1), 1), (dt.date(2017, 2, 2), 1)]
    jobs.start_hourly_windows(spark, reader.parquet(src), hours).awaitTermination()
    # Only the 9:00 window of 2/1 has an accepted row; it closes once, at the second batch.
    assert [r.window_start for r in jobs.closed_windows_result(spark, hours).collect()] == [T(2017, 2, 1, 9)]


def test_runner_starts_jobs_by_name(spark, scratch_dir):
    from tillroll.streaming import runner

    src = os.path.join(scratch_dir, "incoming")
    # Made-up sales rows arriving in a folder.
    receipts_file(spark, src, "a", [(1, "2/1/17", "9:00", 1, None, T(2017, 2, 1, 9)), (2, "2/1/17", "9:30", 1, 3, T(2017, 2, 1, 10))])
    query, state = runner.start(spark, "daily_sale_counts", src, os.path.join(scratch_dir, "state"))
    query.awaitTermination()
    assert [tuple(r) for r in runner.STREAM_JOBS["daily_sale_counts"].result(spark, state).collect()] == [(dt.date(2017, 2, 1), 2)]
    try:
        runner.start(spark, "store_revenue", src, os.path.join(scratch_dir, "s2"))
    except ValueError as exc:
        assert "fixed tables" in str(exc)
    else:
        raise AssertionError("a job joining fixed tables needs their folder")

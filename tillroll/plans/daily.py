"""Daily sale counts, the daily timeline and per-sale date and time keys.

All of these read the sales rows only. Counting is a ``groupBy().count()``,
which Spark aggregates partially inside each map task, so a day holding a few
percent of all sales costs no more than any other day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    calendar_month,
    leading_hour,
    parse_mdy,
    sale_timestamp,
    text_day_key,
    text_month_key,
    time_of_day_seconds,
)
from tillroll.functions.text import trim_line
from tillroll.operators.keys import latest_receipts
from tillroll.plans.sql_common import LATEST_RECEIPTS, mdy_date, pad_trim, text_month
from tillroll.sources.tables import read_table

# Trimming of date text for the text-keyed counts: spaces, tabs and carriage returns.
LINE_PAD_SQL = "' ' || chr(9) || chr(13)"


def daily_sale_counts_of(receipts: DataFrame) -> DataFrame:
    """Rows per trimmed date text, unparsed: spellings of one date stay apart."""
    return (
        receipts.groupBy(trim_line("date_text").alias("date_text"))
        .agg(F.count(F.lit(1)).alias("sale_count"))
        .orderBy("date_text")
    )


def calendar_sale_counts_of(receipts: DataFrame) -> DataFrame:
    """Rows per leniently parsed calendar date; fails on a date that does not parse.

    Rows are first counted per distinct date text (combined inside the map
    tasks), so each spelling is parsed once rather than once per row.
    """
    per_text = receipts.groupBy("date_text").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.groupBy(parse_mdy("date_text").alias("sale_date"))
        .agg(F.sum("n").cast("bigint").alias("sale_count"))
        .orderBy("sale_date")
    )


def daily_sales_timeline_of(receipts: DataFrame) -> DataFrame:
    """One row per day with every sale of it as an ordered list of (time_text, sale_id).

    The list is ordered by the text ``date_text-time_text`` and then by the
    numeric sale id; the sort key is dropped from the entries afterwards. The
    output puts a whole day in one row, so the busiest day bounds the memory of
    the task that builds its row; ``daily_sales_timeline_entries`` gives the
    same order as flat rows for days too large for that.
    """
    date_text = trim_line("date_text")
    time_text = trim_line("time_text")
    entry = F.struct(
        F.concat(date_text, F.lit("-"), time_text).alias("k"),
        F.col("sale_id").alias("sale_id"),
        time_text.alias("time_text"),
    )
    grouped = receipts.groupBy(text_day_key("date_text").alias("day")).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    entries = F.transform("_e", lambda e: F.struct(e["time_text"].alias("time_text"), e["sale_id"].alias("sale_id")))
    return grouped.select("day", entries.alias("sales")).orderBy("day")


# Length of "mm/dd/yyyy-hh:mm", the part of an entry's sort text that names its minute.
STRETCH_CHARS = 16


def daily_sales_timeline_entries(receipts: DataFrame) -> DataFrame:
    """The timeline as flat rows ``day, position, time_text, sale_id``.

    ``position`` numbers a day's entries from 1 in timeline order. A day may hold a
    large share of all sales, so no task numbers a whole one: entries are numbered
    within a stretch of the day, those whose sort text starts alike (about a minute),
    and the entries of the day's earlier stretches are counted and added.
    """
    date_text = trim_line("date_text")
    time_text = trim_line("time_text")
    keyed = receipts.select(
        text_day_key("date_text").alias("day"),
        F.concat(date_text, F.lit("-"), time_text).alias("_k"),
        time_text.alias("time_text"),
        "sale_id",
    )
    keyed = keyed.withColumn("_stretch", F.substring("_k", 1, STRETCH_CHARS))
    counts = keyed.groupBy(F.col("day").alias("_day"), F.col("_stretch").alias("_from")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_day").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_day", "_from", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("day", "_stretch").orderBy("_k", "sale_id")
    numbered = keyed.withColumn("_place", F.row_number().over(within))
    same = F.col("day").eqNullSafe(F.col("_day")) & F.col("_stretch").eqNullSafe(F.col("_from"))
    position = (F.col("_before") + F.col("_place")).cast("bigint")
    return numbered.join(starts, same).select("day", position.alias("position"), "time_text", "sale_id")


def daily_sales_timeline_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The daily timeline as flat numbered rows, for days too large for one row."""
    return daily_sales_timeline_entries(read_table(spark, folder, "receipts"))


def daily_sale_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows per date as written."""
    return daily_sale_counts_of(read_table(spark, folder, "receipts"))


def calendar_sale_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows per calendar date, spellings of one date merged."""
    return calendar_sale_counts_of(read_table(spark, folder, "receipts"))


def daily_sales_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale of each day in time order, one ordered list per day."""
    return daily_sales_timeline_of(read_table(spark, folder, "receipts"))


def normalize_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with its leniently parsed calendar date."""
    r = read_table(spark, folder, "receipts")
    return r.select("sale_id", "date_text", parse_mdy("date_text").alias("sale_date"))


def sale_month_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with its text month key and its calendar month."""
    r = read_table(spark, folder, "receipts")
    return r.select(
        "sale_id",
        "date_text",
        text_month_key("date_text").alias("year_month"),
        calendar_month(parse_mdy("date_text")).alias("calendar_month"),
    )


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per hour of the day, one copy per sale id."""
    r = latest_receipts(read_table(spark, folder, "receipts"))
    return r.groupBy(leading_hour("time_text").alias("hour")).agg(F.count(F.lit(1)).alias("sales")).orderBy("hour")


def sale_times(receipts: DataFrame) -> DataFrame:
    """Adds ``sale_date`` and ``sale_time`` (timestamp without time zone) to each sales row."""
    d = parse_mdy("date_text")
    return receipts.withColumn("sale_date", d).withColumn(
        "sale_time", sale_timestamp(F.col("sale_date"), time_of_day_seconds("time_text"))
    )


def late_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows received more than 24 hours after the sale, with the delay in hours."""
    r = sale_times(read_table(spark, folder, "receipts"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("sale_time"), F.col("received_at"))
    return r.where(delay_us > 24 * 3600 * 1_000_000).select(
        "sale_id", "sale_time", "received_at", (delay_us / F.lit(3600.0 * 1_000_000)).alias("delay_hours")
    )


DAILY_SALE_COUNTS_SQL = f"""
SELECT trim(date_text, {LINE_PAD_SQL}) AS date_text, count(*) AS sale_count
FROM receipts GROUP BY 1 ORDER BY 1"""

CALENDAR_SALE_COUNTS_SQL = f"""
SELECT {mdy_date('date_text')} AS sale_date, count(*) AS sale_count FROM receipts GROUP BY 1 ORDER BY 1"""

DAILY_SALES_TIMELINE_SQL = f"""
SELECT split_part(trim(date_text, {LINE_PAD_SQL}), '-', 1) AS day,
    list(struct_pack(time_text := trim(time_text, {LINE_PAD_SQL}), sale_id := sale_id)
        ORDER BY trim(date_text, {LINE_PAD_SQL}) || '-' || trim(time_text, {LINE_PAD_SQL}), sale_id) AS sales
FROM receipts GROUP BY 1 ORDER BY 1"""

DAILY_SALES_TIMELINE_ROWS_SQL = f"""
SELECT split_part(trim(date_text, {LINE_PAD_SQL}), '-', 1) AS day,
    CAST(row_number() OVER (PARTITION BY split_part(trim(date_text, {LINE_PAD_SQL}), '-', 1)
        ORDER BY trim(date_text, {LINE_PAD_SQL}) || '-' || trim(time_text, {LINE_PAD_SQL}), sale_id) AS BIGINT) AS position,
    trim(time_text, {LINE_PAD_SQL}) AS time_text, sale_id
FROM receipts"""

NORMALIZE_SALE_DATES_SQL = f"SELECT sale_id, date_text, {mdy_date('date_text')} AS sale_date FROM receipts"

SALE_MONTH_KEYS_SQL = f"""
SELECT sale_id, date_text, {text_month('date_text')} AS year_month,
    strftime({mdy_date('date_text')}, '%Y-%m') AS calendar_month FROM receipts"""

HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(regexp_extract({pad_trim('time_text')}, '^([0-9]+)', 1) AS INT) AS hour, count(*) AS sales
FROM ({LATEST_RECEIPTS}) GROUP BY 1 ORDER BY 1"""

_SALE_TIME_SQL = f"""
    CAST({mdy_date('date_text')} AS TIMESTAMP)
    + to_hours(CAST(split_part({pad_trim('time_text')}, ':', 1) AS BIGINT))
    + to_minutes(CAST(split_part({pad_trim('time_text')}, ':', 2) AS BIGINT))
    + to_seconds(CAST(COALESCE(NULLIF(split_part({pad_trim('time_text')}, ':', 3), ''), '0') AS BIGINT))"""

LATE_RECEIPTS_SQL = f"""
SELECT sale_id, sale_time, received_at, epoch_us(received_at - sale_time) / 3600000000.0 AS delay_hours FROM (
    SELECT sale_id, received_at, {_SALE_TIME_SQL} AS sale_time FROM receipts)
WHERE received_at - sale_time > INTERVAL 24 HOURS"""

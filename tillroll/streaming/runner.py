"""Start a streaming job by name over a folder that receives new Parquet files.

Each job streams one table (sales rows, line items or export lines) from a
source folder; jobs that join fixed tables read them from a table folder.
State lives in the given state folder, or below the session's checkpoint
folder when none is given.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import job_folder
from tillroll.sources.tables import SCHEMAS, read_table
from tillroll.streaming import corrections, jobs


@dataclass(frozen=True)
class StreamJob:
    table: str
    start: Callable[..., StreamingQuery]
    result: Callable[[SparkSession, str], DataFrame]
    tables: tuple[str, ...] = ()


FIXED_FOR_LINES = ("receipts", "products", "stores")
STREAM_JOBS: dict[str, StreamJob] = {
    "daily_sale_counts": StreamJob("receipts", jobs.start_daily_sale_counts, jobs.daily_sale_counts_result),
    "daily_counts_with_cutoff": StreamJob("receipts", jobs.start_daily_counts_with_cutoff, jobs.daily_counts_with_cutoff_result),
    "hourly_windows": StreamJob("receipts", jobs.start_hourly_windows, jobs.hourly_windows_result),
    "dedupe_receipts": StreamJob("receipts", jobs.start_dedupe_receipts, jobs.dedupe_receipts_result),
    "store_revenue": StreamJob("line_items", jobs.start_store_revenue, jobs.store_revenue_result, FIXED_FOR_LINES),
    "monthly_leaderboard": StreamJob("line_items", jobs.start_monthly_leaderboard, jobs.monthly_leaderboard_result, FIXED_FOR_LINES),
    "export_loading": StreamJob("export_lines", jobs.start_export_loading, jobs.export_loading_result),
    "corrected_revenue": StreamJob("receipts", corrections.start_corrected_revenue, corrections.corrected_revenue_result, ("line_items", "products")),
    "shopping_trips": StreamJob("receipts", corrections.start_shopping_trips, corrections.shopping_trips_result),
}


# Files taken into one micro-batch, so that a backlog is worked off in batches of bounded size.
FILES_PER_BATCH = 1000


def source_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's rows as a stream over Parquet files arriving in ``source`` (subfolders included)."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(source).select(*SCHEMAS[table].fieldNames())


def start(
    spark: SparkSession,
    name: str,
    source: str,
    state: str | None = None,
    tables: str | None = None,
    trigger: dict[str, object] | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, str]:
    """Start job ``name``; returns the running query and its state folder."""
    job = STREAM_JOBS[name]
    state = state or job_folder(spark, f"streams/{name}", source)
    stream = source_stream(spark, job.table, source, max_files_per_trigger)
    trigger = trigger or jobs.AVAILABLE_NOW
    if job.tables:
        if tables is None:
            raise ValueError(f"{name} joins the fixed tables: give their folder")
        fixed = [read_table(spark, tables, t) for t in job.tables]
        return job.start(spark, stream, *fixed, state, trigger), state
    return job.start(spark, stream, state, trigger), state

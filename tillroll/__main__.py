"""Command line: run one job over a table folder and show, save or report its result.

    python -m tillroll list
    python -m tillroll run monthly_leaderboard --tables /data/sales --report out/leaderboard
    python -m tillroll run monthly_leaderboard --exports /data/csv --report out/leaderboard
    python -m tillroll run store_revenue_matched --tables /data/sales --parquet out/revenue
    python -m tillroll stream daily_sale_counts --source /data/incoming/receipts --once
    python -m tillroll stream store_revenue --source /data/incoming/line_items --tables /data/sales --every "1 minute"

``--report`` writes the job's text report (jobs that have one); ``--parquet``
writes the result as a Parquet table; without either, the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.catalog import JOBS

# The export layout each loading job reads.
QUARANTINE_LAYOUTS = {
    "load_receipt_export": "receipts",
    "load_line_item_export": "line_items",
    "load_product_export": "products",
    "load_store_export": "stores",
    "load_customer_export": "customers",
}
from tillroll.streaming.runner import STREAM_JOBS
from tillroll.streaming.runner import start as start_stream


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet files")
    source.add_argument("--exports", help="folder holding headerless <table>.csv exports instead")
    run.add_argument("--report", help="write the job's text report to this new folder")
    run.add_argument("--parquet", help="write the result as Parquet to this new folder")
    run.add_argument("--quarantine", help="for load_* jobs: write the rejected lines, with reasons, to this new folder")
    run.add_argument("--per-file", help="for strip_trailing_delimiters: write the cleaned lines per file to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when nothing is written")
    stream = sub.add_parser("stream", help="run one streaming job over a folder of arriving Parquet files")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--source", required=True, help="folder that receives the streamed table's files")
    stream.add_argument("--tables", help="folder of the fixed tables, for jobs that join them")
    stream.add_argument("--state", help="state folder (default: below spark.checkpoint.dir)")
    when = stream.add_mutually_exclusive_group()
    when.add_argument("--once", action="store_true", help="process what has arrived, then stop (default)")
    when.add_argument("--every", help="keep running with this processing-time trigger, e.g. '1 minute'")
    stream.add_argument("--files-per-batch", type=int, help="at most this many new files per micro-batch (default: 1000)")
    stream.add_argument("--show", type=int, default=20, help="rows of the result to show when done")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:40s} {JOBS[name].summary}")
        for name in sorted(STREAM_JOBS):
            print(f"{name:40s} streaming, from {STREAM_JOBS[name].table} files")
        return 0

    from pyspark.sql import SparkSession

    from tillroll.sources.delimited import ExportFiles
    from tillroll.sources.exports import load_export
    from tillroll.sources.sinks import write_lines_per_file, write_report
    from tillroll.sources.tables import read_table

    spark = SparkSession.builder.appName(f"tillroll-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        query, state = start_stream(spark, args.job, args.source, args.state, args.tables, trigger, args.files_per_batch)
        query.awaitTermination()
        STREAM_JOBS[args.job].result(spark, state).show(args.show, truncate=False)
        return 0
    job = JOBS[args.job]
    source = args.tables or ExportFiles(args.exports)
    result = job.run(spark, source)
    if args.report:
        if job.report is None:
            print(f"{args.job} has no text report", file=sys.stderr)
            return 2
        write_report(result, args.report, job.report)
    if args.parquet:
        result.write.mode("errorifexists").parquet(args.parquet)
    if args.quarantine:
        layout = QUARANTINE_LAYOUTS.get(args.job)
        if layout is None:
            print(f"{args.job} has no quarantine", file=sys.stderr)
            return 2
        load_export(read_table(spark, source, "export_lines"), layout)[1].write.mode("errorifexists").parquet(args.quarantine)
    if args.per_file:
        if args.job != "strip_trailing_delimiters":
            print("--per-file writes the cleaned export lines only", file=sys.stderr)
            return 2
        write_lines_per_file(result, args.per_file)
    if not (args.report or args.parquet or args.quarantine or args.per_file):
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

"""Command line: run the yearly segment report as a Spark application.

    python -m blockface report TABLES_DIR OUTPUT_DIR
    python -m blockface report-csv TICKET_CSV_DIR CENTERLINE_CSV_DIR OUTPUT_DIR
    python -m blockface merge TABLES_DIR STORE_DIR TICKET_FILE_NAME

``report`` reads ``tickets.parquet`` and ``segments.parquet`` from TABLES_DIR
and writes the text report to the new folder OUTPUT_DIR.  ``report-csv`` does
the same from folders of raw CSV files.  ``merge`` adds the tickets of one
yearly file (rows whose ``source_file`` is TICKET_FILE_NAME) to the stored
report at STORE_DIR, creating it from the segments if it does not exist yet;
merging the same file again changes nothing.  On a cluster the same file runs
under ``spark-submit`` with the package shipped by ``--py-files``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blockface.operators.report import segment_yearly_counts
from blockface.plans.incremental import merge_ticket_file, store_segments
from blockface.plans.raw_files import segment_yearly_counts_from_folders
from blockface.session import tune
from blockface.sources.report_text import write_report_text
from blockface.sources.tables import read_segments, read_tickets


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blockface", description="Yearly ticket counts per street segment.")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="report from Parquet tables to a new text folder")
    report.add_argument("tables")
    report.add_argument("output")
    report_csv = sub.add_parser("report-csv", help="report from folders of CSV files to a new text folder")
    report_csv.add_argument("tickets")
    report_csv.add_argument("centerline")
    report_csv.add_argument("output")
    merge = sub.add_parser("merge", help="add one yearly ticket file to a stored report")
    merge.add_argument("tables")
    merge.add_argument("store")
    merge.add_argument("file_name")
    return parser


def run(spark: SparkSession, argv: list[str]) -> None:
    """Run one command with ``spark``."""
    args = _parser().parse_args(argv)
    tune(spark)
    if args.command == "report":
        report = segment_yearly_counts(read_tickets(spark, args.tables), read_segments(spark, args.tables), ordered=False)
        write_report_text(report, args.output)
    elif args.command == "report-csv":
        segment_yearly_counts_from_folders(spark, args.tickets, args.centerline, args.output)
    else:
        segments = read_segments(spark, args.tables)
        store_segments(segments, args.store)
        tickets = read_tickets(spark, args.tables, "source_file").where(F.col("source_file") == args.file_name)
        merge_ticket_file(tickets, segments, args.store, args.file_name)


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("blockface").getOrCreate()
    run(spark, sys.argv[1:] if argv is None else argv)
    return 0


if __name__ == "__main__":
    sys.exit(main())

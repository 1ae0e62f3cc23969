"""Keeping a stored yearly report up to date as ticket files arrive.

A ticket's contribution to the report depends only on its own address and the
centerline, so the report is a sum of per-file contributions, stored as the
parts of a versioned table (see ``blockface.sources.versions``):

* the ``segments`` part holds a row of zeros per segment id, so every id is
  reported even when nothing matched it;
* each ticket file's part holds the yearly counts its tickets add per id.

Merging a file puts its part in place of an earlier one, all at once: a file
delivered again in corrected form replaces its first delivery, and a job that
stops midway leaves the report as it was.  Reading sums the parts, which equals
a full rebuild over all merged files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.operators.report import REPORT_COLUMNS, segment_zero_rows, sum_counts_by_segment, yearly_contributions
from blockface.sources.versions import commit_parts, read_folders, write_folder
from blockface.years import COUNT_COLUMNS

PART = "source"
SEGMENTS_PART = "segments"


def file_contributions(tickets: DataFrame, segments: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per (ticket file, segment id) yearly counts of the given tickets."""
    per_match = yearly_contributions(tickets, segments, keep=(file_column,))
    return per_match.groupBy(F.col(file_column).alias(PART), "physicalid").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )


def store_segments(segments: DataFrame, store: str) -> None:
    """Make every segment id part of the stored report."""
    rows = segment_zero_rows(segments).distinct().withColumn(PART, F.lit(SEGMENTS_PART))
    commit_parts(segments.sparkSession, store, {SEGMENTS_PART: write_folder(rows, store)})


def build_report_store(tickets: DataFrame, segments: DataFrame, store: str, file_column: str = "source_file") -> None:
    """Write a stored report from ticket rows (any number of files) and the centerline."""
    store_segments(segments, store)
    folder = write_folder(file_contributions(tickets, segments, file_column), store)
    # One row per ticket file.
    files = [r[0] for r in tickets.select(file_column).distinct().collect()]
    commit_parts(tickets.sparkSession, store, {name: folder for name in files if name is not None})


def merge_ticket_file(tickets: DataFrame, segments: DataFrame, store: str, file_name: str) -> None:
    """Add the contribution of one ticket file to the stored report, or replace the one it had.

    ``tickets`` are that file's rows.
    """
    counts = sum_counts_by_segment(yearly_contributions(tickets, segments)).select(*REPORT_COLUMNS)
    folder = write_folder(counts.withColumn(PART, F.lit(file_name)), store)
    commit_parts(tickets.sparkSession, store, {file_name: folder})


def read_report_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored report: every segment id with its counts, ordered by id."""
    rows = read_folders(spark, store, PART).select(*REPORT_COLUMNS)
    return sum_counts_by_segment(rows).orderBy("physicalid")

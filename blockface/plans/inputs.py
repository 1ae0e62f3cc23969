"""Shared inputs of the named jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockface.operators.segments import distinct_segment_aliases
from blockface.operators.tickets import clean_ticket_records, count_by_address_year
from blockface.session import checkpoint_dir, tune
from blockface.sources.tables import read_segments, read_table, read_tickets


def start(spark: SparkSession) -> SparkSession:
    """Prepare the session for a job (adaptive execution, measured broadcasts)."""
    return tune(spark)


def tickets(spark: SparkSession, tables: str, *extra: str) -> DataFrame:
    return read_tickets(spark, tables, *extra)


def segments(spark: SparkSession, tables: str, *extra: str) -> DataFrame:
    return read_segments(spark, tables, *extra)


def clean(spark: SparkSession, tables: str, *keep: str) -> DataFrame:
    """Cleaned tickets of the report window."""
    return clean_ticket_records(read_tickets(spark, tables, *keep), *keep)


def address_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets per (house_number, street, county, year)."""
    return count_by_address_year(clean(spark, tables))


def address_counts_once(spark: SparkSession, tables: str) -> DataFrame:
    """Address counts written once to the shared checkpoint folder.

    For jobs that read the counts along several paths: each path would
    otherwise scan and count the ticket table again.
    """
    checkpoint_dir(spark)
    return address_counts(spark, tables).checkpoint(eager=True)


def aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct segment name rows."""
    return distinct_segment_aliases(read_segments(spark, tables))


def lines(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A line table (file_name, line_no, line)."""
    return read_table(spark, tables, name).select("file_name", "line_no", "line")

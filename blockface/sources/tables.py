"""Readers for the ticket and centerline tables.

Both tables keep every field as text, in the field order of the source files.
Readers select only the columns a job uses, so the Parquet scan reads just
those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKET_FIELDS = ("issue_date", "violation_county", "house_number", "street_name")
SEGMENT_FIELDS = (
    "physicalid",
    "l_low_hn",
    "l_high_hn",
    "r_low_hn",
    "r_high_hn",
    "st_label",
    "borocode",
    "full_stree",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_tickets(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    """Ticket rows with the four fields the yearly report uses, plus ``extra``."""
    return read_table(spark, base_dir, "tickets").select(*TICKET_FIELDS, *extra)


def read_segments(spark: SparkSession, base_dir: str, *extra: str) -> DataFrame:
    """Centerline records with the eight fields the yearly report uses, plus ``extra``."""
    return read_table(spark, base_dir, "segments").select(*SEGMENT_FIELDS, *extra)

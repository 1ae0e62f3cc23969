"""Streaming inputs: ticket rows and raw ticket lines landing as Parquet files.

Files are picked up in arrival (modification time) order.  ``max_files`` bounds
how many files one micro-batch takes, which bounds batch size whatever the
backlog after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a landed ticket file that the streaming jobs read.
TICKET_STREAM_SCHEMA = (
    "summons_number STRING, issue_date STRING, violation_county STRING, house_number STRING, "
    "street_name STRING, source_file STRING, loaded_at TIMESTAMP"
)
LINE_STREAM_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def ticket_stream(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Ticket rows of the Parquet files arriving under ``path`` (a folder or glob)."""
    return spark.readStream.schema(TICKET_STREAM_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(path)


def line_stream(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Raw CSV lines (file_name, line_no, line) of the Parquet files arriving under ``path``."""
    return spark.readStream.schema(LINE_STREAM_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(path)

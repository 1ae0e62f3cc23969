"""Streaming ingestion of raw ticket CSV lines into cleaned ticket rows.

Lines arrive as (file_name, line_no, line).  Headers (line 1 of each file),
blank lines and records under 25 fields are dropped, and records outside the
report years are filtered out; the rest are appended to a Parquet table by
the file sink, whose commit log makes every line land exactly once across
failures and restarts.  Readers of the output folder see only committed
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockface.functions.dates import year_token
from blockface.functions.text import street_key
from blockface.operators.tickets import in_year_window
from blockface.sources import csv_lines as csv


def cleaned_ticket_lines(lines: DataFrame) -> DataFrame:
    """Cleaned ticket rows of a (streaming or static) line table."""
    fields = csv.ticket_fields(csv.scan_raw_csv_table(lines), "file_name", "line_no")
    return fields.select(
        "file_name",
        "line_no",
        year_token(F.col("issue_date")).alias("year"),
        F.col("house_number"),
        street_key(F.col("street_name")).alias("street"),
        F.col("violation_county").alias("county"),
    ).where(in_year_window(F.col("year")))


def ticket_lines_ingest(
    lines: DataFrame, output: str, checkpoint: str, once: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append cleaned ticket rows of streaming ``lines`` to the Parquet table ``output``."""
    writer = (
        cleaned_ticket_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start(output)
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query

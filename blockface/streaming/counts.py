"""Running address counts and a running yearly segment report.

Both jobs are micro-batch ``foreachBatch`` sinks into a contribution table
(``blockface.sources.contributions``): each batch's counts are stored under a
source named after its batch id.  Structured Streaming records a batch's input
files in its offset log before running it and hands a replayed batch the same
id and the same rows, so rewriting that batch's partition makes the table
exact across failures and restarts: no row is lost or counted twice.

Every ``snapshot_every`` batches the running sum is stored as a snapshot, so
reading the table costs one snapshot plus the batches since, however long the
stream has run.  Address counts wait until the batches since hold as many rows as
the last snapshot, as their number grows with the tickets.  No watermark is used.  Late tickets - issued years before they arrive - count
in the year written on them, and nothing is ever dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockface.operators.matching import match_addresses
from blockface.operators.report import pivot_year_counts, segment_zero_rows, sum_counts_by_segment
from blockface.operators.segments import distinct_segment_aliases
from blockface.operators.tickets import ADDRESS_KEY, clean_ticket_records, count_by_address_year
from blockface.session import checkpoint_dir
from blockface.sources.contributions import read_summed, snapshot_pays, write_contribution, write_snapshot
from blockface.years import COUNT_COLUMNS

SEGMENTS_SOURCE = "segments"
# Batches between snapshots of a stored table (see blockface.sources.contributions).
SNAPSHOT_EVERY = 50


def batch_source(batch_id: int) -> str:
    """Contribution source name of a micro-batch."""
    return f"batch-{batch_id:012d}"


def run_stream(
    stream: DataFrame, store_batch: Callable[[DataFrame, int], None], checkpoint: str, once: bool, wait: bool
) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``store_batch``; ``once`` stops after what has arrived."""
    writer = stream.writeStream.foreachBatch(store_batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query


def address_count_stream(
    tickets: DataFrame,
    table: str,
    checkpoint: str,
    once: bool = True,
    wait: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep a stored table of tickets per (house_number, street, county, year).

    ``tickets`` is a streaming DataFrame of ticket rows.  With ``once`` the
    query processes what has arrived and stops (a restart resumes from
    ``checkpoint``); otherwise it keeps running.
    """

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        counts = count_by_address_year(clean_ticket_records(batch))
        write_contribution(counts, table, batch_source(batch_id))
        if (batch_id + 1) % snapshot_every == 0 and snapshot_pays(batch.sparkSession, table):
            write_snapshot(batch.sparkSession, table, list(ADDRESS_KEY), ["n"], batch_source(batch_id))

    return run_stream(tickets, store_batch, checkpoint, once, wait)


def read_address_counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored running address counts."""
    return read_summed(spark, table, list(ADDRESS_KEY), ["n"])


def segment_report_stream(
    tickets: DataFrame,
    segments: DataFrame,
    table: str,
    checkpoint: str,
    once: bool = True,
    wait: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep a stored yearly segment report current as ticket rows stream in.

    ``segments`` is static.  Its zero rows are stored first, so ids without
    a match show zeros, and its distinct name rows are computed once and
    checkpointed to the shared checkpoint folder for all batches to reuse.
    """
    spark = tickets.sparkSession
    write_contribution(segment_zero_rows(segments), table, SEGMENTS_SOURCE)
    checkpoint_dir(spark)
    aliases = distinct_segment_aliases(segments).checkpoint(eager=True)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        counts = count_by_address_year(clean_ticket_records(batch))
        contribution = sum_counts_by_segment(pivot_year_counts(match_addresses(counts, aliases)))
        write_contribution(contribution, table, batch_source(batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(batch.sparkSession, table, ["physicalid"], list(COUNT_COLUMNS), batch_source(batch_id))

    return run_stream(tickets, store_batch, checkpoint, once, wait)


def read_segment_report(spark: SparkSession, table: str) -> DataFrame:
    """The stored running report: every segment id with its yearly counts."""
    return read_summed(spark, table, ["physicalid"], list(COUNT_COLUMNS))

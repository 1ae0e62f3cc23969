"""The most-ticketed addresses of a stream, in a summary of fixed size.

The summary holds at most ``capacity`` addresses with a count each.  A micro-batch's
exact counts are added to it; if that gives more addresses than it may hold, the count
of the first address too many is taken off all counts, and those left without any go.
Each such step takes that much off more than ``capacity`` addresses, so over all N
tickets no count falls short by more than N / capacity, and none is ever too high.

The summary before a batch stays in place until the next one is done.  A batch that is
replayed after a failure starts from it again, so no ticket is lost or counted twice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockface.operators.tickets import clean_ticket_records
from blockface.session import checkpoint_dir
from blockface.sources.versions import commit_parts, read_part, write_folder
from blockface.streaming.counts import run_stream

ADDRESS = ("house_number", "street", "county")
# Addresses with more than this share of all tickets are reported.
REPORTED_SHARE = 1 / 50_000
LATEST = "latest"


def capacity_for(share: float) -> int:
    """Addresses to hold so that no count falls short by more than a quarter of ``share``."""
    return math.ceil(4 / share)


def count_addresses(tickets: DataFrame) -> DataFrame:
    """Tickets per address, without blank house numbers and streets."""
    clean = clean_ticket_records(tickets)
    return clean.where((F.trim("house_number") != "") & (F.trim("street") != "")).groupBy(*ADDRESS).agg(
        F.count(F.lit(1)).alias("tickets")
    )


def first_count_too_many(counts: DataFrame, capacity: int) -> int:
    """The count at place ``capacity`` + 1 from the top; 0 if there are no more than ``capacity``."""
    # Different counts are few: k of them add up to at least k * k / 2 tickets.
    sizes = counts.groupBy("tickets").agg(F.count(F.lit(1)).alias("addresses"))
    upto = F.sum("addresses").over(Window.orderBy(F.desc("tickets")).rowsBetween(Window.unboundedPreceding, 0))
    return sizes.withColumn("upto", upto).where(F.col("upto") > capacity).agg(F.max("tickets")).first()[0] or 0


def add_to_summary(summary: DataFrame | None, counts: DataFrame, capacity: int) -> DataFrame:
    """``summary`` with the exact ``counts`` (address, tickets) of further tickets added.

    A summary has a row (address, tickets) per address it holds, and one without an
    address that says how many ``tickets`` it has seen and by how many a count may
    fall ``short``.
    """
    spark = counts.sparkSession
    seen = short = before = 0
    if summary is not None:
        seen, short = summary.where(F.col("house_number").isNull()).select("tickets", "short").first()
        held = summary.where(F.col("house_number").isNotNull()).drop("short")
        before = held.agg(F.sum("tickets")).first()[0] or 0
        counts = counts.unionByName(held)
    checkpoint_dir(spark)
    merged = counts.groupBy(*ADDRESS).agg(F.sum("tickets").cast("bigint").alias("tickets")).checkpoint()
    seen += (merged.agg(F.sum("tickets")).first()[0] or 0) - before
    off = first_count_too_many(merged, capacity)
    left = merged.withColumn("tickets", F.col("tickets") - off).where(F.col("tickets") > 0)
    totals = spark.range(1).select(
        *[F.lit(None).cast("string").alias(c) for c in ADDRESS],
        F.lit(seen).cast("bigint").alias("tickets"),
        F.lit(short + off).cast("bigint").alias("short"),
    )
    return totals.unionByName(left, allowMissingColumns=True)


def top_address_stream(
    tickets: DataFrame,
    table: str,
    checkpoint: str,
    share: float = REPORTED_SHARE,
    once: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the summary in ``table`` current with a streaming DataFrame of ticket rows.

    With ``once`` the query processes what has arrived and stops; a restart resumes from
    ``checkpoint``.  A new ``checkpoint`` starts a new summary.
    """

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batches take turns between two parts, so each finds the summary before it.
        before = read_part(spark, table, f"turn-{(batch_id - 1) % 2}") if batch_id else None
        folder = write_folder(add_to_summary(before, count_addresses(batch), capacity_for(share)), table)
        commit_parts(spark, table, {f"turn-{batch_id % 2}": folder, LATEST: folder})

    return run_stream(tickets, store_batch, checkpoint, once, wait)


def read_top_addresses(spark: SparkSession, table: str, share: float = REPORTED_SHARE) -> DataFrame:
    """Every address with more than ``share`` of all tickets, and none with less than three quarters of that.

    Counts may fall short by a quarter of ``share`` at most, and are exact until more
    addresses arrive than the summary holds.
    """
    summary = read_part(spark, table, LATEST)
    seen, short = summary.where(F.col("house_number").isNull()).select("tickets", "short").first()
    return summary.where(F.col("house_number").isNotNull() & (F.col("tickets") + short > share * seen)).drop("short")

"""The current version of each ticket while records arrive as a stream.

Each micro-batch stores the latest version of every ticket in it, under the batch's own
name.  The current version of a ticket is the latest one over all batches; taking the
latest never depends on how often or in which order rows are seen, so a batch that is
replayed after a failure changes nothing, and a replaced version cannot come back.  No
row is dropped as late: versions may lie years apart.

Now and then the current versions are written as one table, so reading them costs that
table and the batches since.  Every ``merge_every`` batches this is done if the batches
since hold at least as many rows as the table: merging then costs a fixed share of the
arriving rows, however long the stream runs, and reading at most twice the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blockface.operators.tickets import latest_ticket_versions
from blockface.sources.contributions import SOURCE_COLUMN, read_contributions, write_contribution
from blockface.sources.versions import commit_parts, current_parts, read_part, write_folder
from blockface.streaming.counts import SNAPSHOT_EVERY, batch_source, run_stream

MERGED = "versions"


def _merged_table(table: str) -> str:
    return table.rstrip("/") + "_merged"


def _stored_rows(spark: SparkSession, table: str) -> tuple[DataFrame | None, DataFrame]:
    """The merged table, if there is one with rows, and the rows of the batches since."""
    rows = read_contributions(spark, table)
    if current_parts(spark, _merged_table(table)):
        merged = read_part(spark, _merged_table(table), MERGED)
        upto = merged.agg(F.max("upto")).first()[0]
        if upto is not None:
            return merged.drop("upto"), rows.where(F.col(SOURCE_COLUMN) > F.lit(upto)).drop(SOURCE_COLUMN)
    return None, rows.drop(SOURCE_COLUMN)


def read_ticket_versions(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every ticket that has arrived."""
    merged, later = _stored_rows(spark, table)
    return latest_ticket_versions(later if merged is None else merged.unionByName(later))


def _merge_pays(spark: SparkSession, table: str) -> bool:
    merged, later = _stored_rows(spark, table)
    return merged is None or later.count() >= merged.count()


def ticket_version_stream(
    tickets: DataFrame,
    table: str,
    checkpoint: str,
    once: bool = True,
    wait: bool = True,
    merge_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep a stored table of current ticket versions.

    ``tickets`` is a streaming DataFrame of ticket rows.  With ``once`` the query
    processes what has arrived and stops; a restart resumes from ``checkpoint``.
    """

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, batch_source(batch_id)
        write_contribution(latest_ticket_versions(batch), table, name)
        if (batch_id + 1) % merge_every == 0 and _merge_pays(spark, table):
            current = read_ticket_versions(spark, table).withColumn("upto", F.lit(name))
            commit_parts(spark, _merged_table(table), {MERGED: write_folder(current, _merged_table(table))})

    return run_stream(tickets, store_batch, checkpoint, once, wait)

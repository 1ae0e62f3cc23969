"""Tables of additive contributions, one partition per source.

A count table that grows from several sources - yearly ticket files merged one
by one, or the micro-batches of a stream - is stored as Parquet partitioned by
a ``source`` column.  Each source's rows are written with dynamic partition
overwrite, so writing a source again replaces exactly its partition: a file
merged twice, or a stream batch replayed after a failure, leaves the table as
it was.  Readers add the partitions up by key.

Sources that grow without end (stream batches, named so that they sort in
arrival order) are bounded with *snapshots*: ``write_snapshot`` stores the sum
of every source up to a given one beside the table, and ``read_summed``
then reads the latest snapshot plus only the sources after it, which
partition pruning keeps to a few folders.  Nothing is deleted.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_COLUMN = "source"


def write_contribution(rows: DataFrame, table: str, source: str | None = None) -> None:
    """Store ``rows`` as the contribution of ``source``, replacing an earlier one.

    Without ``source`` the rows must carry a ``source`` column and each of its
    values replaces its own partition.
    """
    if source is not None:
        # Into the source's own folder, so that a contribution without rows replaces too.
        rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{SOURCE_COLUMN}={quote(source, safe=' ')}")
        return
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_COLUMN)
        .parquet(table)
    )


def read_contributions(spark: SparkSession, table: str) -> DataFrame:
    """All stored rows, with their ``source``."""
    return spark.read.option("basePath", table).parquet(table)


SNAPSHOT_COLUMN = "upto"


def snapshot_path(table: str) -> str:
    """Folder of a table's snapshots, beside the table."""
    return table.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, table: str) -> str | None:
    path = snapshot_path(table)
    try:
        snaps = spark.read.parquet(path).select(SNAPSHOT_COLUMN).distinct()
    except AnalysisException:
        return None
    last = snaps.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    return None if last is None else str(last)


def read_summed(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """The table's rows added up by ``keys`` over all sources.

    When snapshots exist, the latest one stands for every source up to and
    including its ``upto``; only later sources are read from the table.
    Sources that do not sort among the snapshotted ones (such as a fixed
    ``segments`` source of zero rows) are always read; their rows must be
    zeros or they would count twice.
    """
    rows = read_contributions(spark, table)
    last = _latest_snapshot(spark, table)
    if last is not None:
        later = rows.where(F.col(SOURCE_COLUMN) > F.lit(last)).drop(SOURCE_COLUMN)
        snap = spark.read.parquet(snapshot_path(table)).where(F.col(SNAPSHOT_COLUMN) == F.lit(last))
        rows = snap.drop(SNAPSHOT_COLUMN).unionByName(later.select(*keys, *values))
    return rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def snapshot_pays(spark: SparkSession, table: str) -> bool:
    """Whether the sources since the latest snapshot hold at least as many rows as it does.

    With snapshots at such times only, their cost stays a fixed share of the arriving rows.
    """
    last = _latest_snapshot(spark, table)
    if last is None:
        return True
    later = read_contributions(spark, table).where(F.col(SOURCE_COLUMN) > F.lit(last))
    return later.count() >= spark.read.parquet(snapshot_path(table)).where(F.col(SNAPSHOT_COLUMN) == F.lit(last)).count()


def write_snapshot(spark: SparkSession, table: str, keys: list[str], values: list[str], upto: str) -> None:
    """Store the sum of every source up to and including ``upto`` as a snapshot.

    Writing the same snapshot again replaces it with the same rows.
    """
    rows = read_contributions(spark, table).where(F.col(SOURCE_COLUMN) <= F.lit(upto))
    last = _latest_snapshot(spark, table)
    if last is not None and last <= upto:
        base = spark.read.parquet(snapshot_path(table)).where(F.col(SNAPSHOT_COLUMN) == F.lit(last)).drop(SNAPSHOT_COLUMN)
        between = rows.where(F.col(SOURCE_COLUMN) > F.lit(last)).select(*keys, *values)
        rows = base.unionByName(between)
    else:
        rows = rows.select(*keys, *values)
    summed = rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
    (
        summed.withColumn(SNAPSHOT_COLUMN, F.lit(upto))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COLUMN)
        .parquet(snapshot_path(table))
    )

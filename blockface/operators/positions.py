"""Global row positions in sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key and sorted within each
partition, and the result is checkpointed to the shared checkpoint folder so
the partition contents are fixed.  Each row then knows its partition and its
place inside it (``monotonically_increasing_id`` packs both), and a table of
per-partition row counts - one row per partition, so its size is bounded by the
partition count - gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockface.session import checkpoint_dir

# monotonically_increasing_id keeps the record number in its lower 33 bits.
_RECORD_BITS = 33


def with_position(df: DataFrame, order_by: list[str], name: str = "pos") -> DataFrame:
    """``df`` plus a 1-based position in ascending order of ``order_by``.

    Ties get distinct positions in an arbitrary order; callers that need exact
    ranks order by a unique key.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_row_id"), _RECORD_BITS).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1)).alias("_rec"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_rec") + 1).cast("bigint")
    )
    return positioned.drop("_row_id", "_part", "_rec", "_offset")

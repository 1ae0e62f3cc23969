"""Sharding of documents by a k-d tree over their metadata.

A node is split at the weighted median of its widest metadata dimension, and its
halves are split again until a leaf holds the target bytes.  All nodes of a level
are split together: each median is found by counting bytes in ever finer bins, so
the driver sees a fixed number of bins per node and never the documents.

Equal texts share a shard.  The few groups that weigh a noticeable part of one are
placed first, the heaviest first, and the tree then fills up what room each shard has
left.  Only a group that no shard has room for is dealt over several.

Defined results: a null text is empty and weighs one byte; repeated rows are
placed once each; null metadata sorts first; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockface.llm.common import documents, stored, with_fields

SHARDS = 8
# Groups of equal texts above this share of a shard are placed before the tree is built,
# so there are at most SHARDS / PLACED_SHARE of them.
PLACED_SHARE = 0.01
# Steps by which the rows of a group that fits nowhere are dealt.
DEAL = 1 << 20
BINS = 1024
# A median is accepted once it parts a node's bytes this evenly.
TOLERANCE = 0.0005
# Dimensions are compared on this many steps between their least and greatest value.
STEPS = 1 << 20
_SPAN = 1 << 40


def _pick(values: list[int], of: str = "node") -> Column:
    """The entry of ``values`` for each row's node."""
    return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col(of) + 1)


def place_groups(groups: list[tuple[int, int]], room: float, shards: int) -> tuple[list[tuple], list[float]]:
    """Where groups (group, bytes) go among shards with ``room`` bytes each, and the room left.

    Each placement is (group, from, to, leaf): rows whose step of ``DEAL`` lies from ``from``
    to before ``to``.  A group goes whole to the fullest shard with room for it, or else
    fills the emptiest ones.
    """
    left, placed = [float(room)] * shards, []
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        fitting = [k for k in range(shards) if left[k] >= size]
        if fitting:
            parts = [(min(fitting, key=lambda k: (left[k], k)), float(size))]
        else:
            parts, rest = [], float(size)
            for k in sorted(range(shards), key=lambda k: (-left[k], k)):
                parts.append((k, min(rest, left[k])))
                rest -= parts[-1][1]
                if rest <= 0:
                    break
        at = 0.0
        for i, (k, part) in enumerate(parts):
            start, at = at, at + part / size
            placed.append((group, int(start * DEAL), DEAL if i == len(parts) - 1 else int(at * DEAL), k))
            left[k] -= part
    return placed, left


def split_points(points: DataFrame, dimensions: list[str], room: list[float]) -> DataFrame:
    """``points`` (key, weight, numeric dimensions) with the leaf of each.

    ``room`` states in which proportion the leaves, a power of two, share the weight.
    """
    leaves = len(room)
    bounds = points.agg(
        *[F.min(d).alias(f"lo_{d}") for d in dimensions], *[F.max(d).alias(f"hi_{d}") for d in dimensions]
    ).first()
    low = {d: float(bounds[f"lo_{d}"] or 0) for d in dimensions}
    span = {d: max(float(bounds[f"hi_{d}"] or 0) - low[d], 1e-9) for d in dimensions}
    # The place on a dimension, with the key's hash below it to part equal values.
    grid = {
        d: F.floor((F.coalesce(F.col(d), F.lit(low[d])) - low[d]) / span[d] * (STEPS - 1)) * (_SPAN // STEPS)
        + F.pmod(F.xxhash64("key"), F.lit(_SPAN // STEPS))
        for d in dimensions
    }
    rows = stored(points.select("key", "weight", F.lit(0).alias("node"), *[grid[d].alias(d) for d in dimensions]), "points")
    nodes, choice = 1, F.col("node")
    while nodes < leaves:
        placed = rows.withColumn("node", choice.cast("int"))
        stats = {
            r["node"]: r
            for r in placed.groupBy("node").agg(
                F.sum("weight").alias("total"),
                *[(F.max(d) - F.min(d)).alias(d) for d in dimensions],
            ).collect()
        }
        widest = [
            max(range(len(dimensions)), key=lambda i: stats[k][dimensions[i]]) if k in stats else 0
            for k in range(nodes)
        ]
        axis = F.element_at(F.array(*map(F.col, dimensions)), _pick(widest) + 1)
        # The part of a node's weight that its first half takes; a half where all leaves are alike.
        each = leaves // nodes
        own = [sum(room[k * each : (k + 1) * each]) for k in range(nodes)]
        first = [sum(room[k * each : k * each + each // 2]) / own[k] if own[k] > 0 else 0.5 for k in range(nodes)]
        lo, hi = [0] * nodes, [_SPAN] * nodes
        below = [0] * nodes
        open_ = {k for k in stats}
        while open_:
            width = [max(1, -(-(h - l) // BINS)) for l, h in zip(lo, hi)]
            inside = (axis >= _pick(lo)) & (axis < _pick(hi)) & F.col("node").isin(sorted(open_))
            found = (
                placed.where(inside)
                .groupBy("node", F.floor((axis - _pick(lo)) / _pick(width)).alias("bin"))
                .agg(F.sum("weight").alias("w"))
                .collect()
            )
            for k in sorted(open_):
                weights = np.zeros(BINS + 1, dtype=np.int64)
                for r in found:
                    if r["node"] == k:
                        weights[r["bin"]] = r["w"]
                upto, half = below[k] + np.cumsum(weights), stats[k]["total"] * first[k]
                cut = int(np.argmin(np.abs(upto - half)))
                if abs(upto[cut] - half) <= TOLERANCE * stats[k]["total"] or width[k] == 1:
                    lo[k] = lo[k] + (cut + 1) * width[k]
                    open_.discard(k)
                else:
                    holds = int(np.searchsorted(upto, half))
                    below[k] = int(upto[holds] - weights[holds])
                    lo[k] = lo[k] + holds * width[k]
                    hi[k] = lo[k] + width[k]
        choice = placed["node"] * 2 + (axis >= _pick(lo)).cast("int")
        rows, choice = placed.withColumn("node", choice), F.col("node")
        nodes *= 2
    return rows.select("key", F.col("node").alias("leaf"))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard) of all ``docs``."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            F.length(text).cast("double").alias("chars"),
            F.crc32(F.coalesce("source", F.lit("")).cast("binary")).cast("double").alias("origin"),
            F.col("doc_id").cast("double").alias("number"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    room = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    heavy = rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > PLACED_SHARE * room)
    places, _ = place_groups([tuple(r) for r in heavy.collect()], room, shards)
    dealt = spark.createDataFrame(places, "of long, first long, end long, leaf int")
    step = F.pmod(F.xxhash64("row"), F.lit(DEAL))
    here = (F.col("group") == F.col("of")) & (step >= F.col("first")) & (step < F.col("end"))
    keyed = rows.join(F.broadcast(dealt), here, "left")
    taken = {r["leaf"]: r["bytes"] for r in keyed.groupBy("leaf").agg(F.sum("size").alias("bytes")).collect()}
    points = keyed.where(F.col("leaf").isNull()).groupBy(F.col("group").alias("key")).agg(
        F.sum("size").alias("weight"),
        F.min("chars").alias("chars"),
        F.min("origin").alias("origin"),
        F.min("number").alias("number"),
    )
    leaves = split_points(
        points, ["number", "origin", "chars"], [max(0.0, room - taken.get(k, 0)) for k in range(shards)]
    ).select(F.col("key").alias("group"), F.col("leaf").alias("split"))
    fields = ["doc_id", "size", "text_crc32"]
    # Rows of groups already placed need no join.
    placed = keyed.where(F.col("leaf").isNotNull()).select(*fields, F.col("leaf").alias("shard")).unionAll(
        keyed.where(F.col("leaf").isNull()).join(leaves, "group").select(*fields, F.col("split").cast("int").alias("shard"))
    )

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(shards, dtype=np.int64)
        for batch in batches:
            slot = batch.groupby("shard").cumcount() + seen[batch["shard"]]
            seen += np.bincount(batch["shard"], minlength=shards)
            yield batch.assign(part=TaskContext.get().partitionId(), place=slot)

    numbered = stored(placed.mapInPandas(number, with_fields(placed.schema, "part int, place long")), "slots")
    counts = numbered.groupBy("part", "shard").agg(F.count("*").alias("n"))
    # One row per task and shard.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return numbered.join(F.broadcast(starts), ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    placed = shard(documents(spark, base_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

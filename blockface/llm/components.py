"""Connected components of a graph given as a table of links.

Large-star and small-star steps take turns: each node's neighbours are linked to
its smallest neighbour until every node hangs on the smallest of its component.
Each step is one aggregation and one join, so a node with very many links is no
single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockface.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links ``node`` > ``low`` after one step over links of the same form."""
    ways = edges
    if large:
        ways = edges.unionAll(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = ways.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "node"))
    joined = ways.join(least, "node")
    if large:
        moved = joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("node"), F.col("least").alias("low")).unionAll(
            least.select("node", F.col("least").alias("low"))
        )
    return moved.where("node > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node but the smallest ones.

    ``links`` has the columns ``a`` and ``b``; links of a node with itself are ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("low").alias("component"))
        before = state
        edges = stored(_star(_star(edges, large=True), large=False), "links")

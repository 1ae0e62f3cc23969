"""Where tickets gather, whatever the street or segment they count for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.functions.text import blank_if_null
from blockface.operators import report
from blockface.operators.nearby import FIRST_PAIR, first_coordinate, sum_nearby
from blockface.plans import inputs
from blockface.plans.sql_parts import REPORT_CTES, with_ctes
from blockface.session import checkpoint_dir
from blockface.years import COUNT_COLUMNS

NEARBY_METRES = 250


def segment_places(segments: DataFrame) -> DataFrame:
    """physicalid, lon and lat of the start of each segment id; ids without coordinates give no row.

    Of several geometry texts of one id, the first in binary order counts.
    """
    readable = F.when(first_coordinate(F.col("geom_wkt"), 2).isNotNull(), F.col("geom_wkt"))
    texts = segments.groupBy(blank_if_null(F.col("physicalid")).alias("physicalid")).agg(F.min(readable).alias("wkt"))
    return texts.where(F.col("wkt").isNotNull()).select(
        "physicalid", first_coordinate(F.col("wkt"), 1).alias("lon"), first_coordinate(F.col("wkt"), 2).alias("lat")
    )


def tickets_near_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets of each segment and of all segments that begin at most 250 metres away."""
    inputs.start(spark)
    segments = inputs.segments(spark, tables, "geom_wkt")
    counts = report.segment_yearly_counts(inputs.tickets(spark, tables), segments, ordered=False)
    total = sum((F.col(c) for c in COUNT_COLUMNS[1:]), F.col(COUNT_COLUMNS[0]))
    # The points are read along two paths; the ticket match behind them runs once.
    checkpoint_dir(spark)
    points = segment_places(segments).join(counts.select("physicalid", total.alias("n")), "physicalid").checkpoint()
    return sum_nearby(points, NEARBY_METRES).select(
        "physicalid",
        F.col("n").cast("bigint").alias("tickets"),
        F.col("nearby").alias("nearby_segments"),
        F.col("nearby_n").alias("nearby_tickets"),
    )


TICKETS_NEAR_SEGMENTS_SQL = with_ctes(*REPORT_CTES) + f""",
texts AS (
  SELECT coalesce(physicalid, '') AS physicalid, min(geom_wkt) AS wkt
  FROM segments WHERE regexp_matches(geom_wkt, '{FIRST_PAIR}') GROUP BY 1
),
points AS (
  SELECT physicalid, {" + ".join(COUNT_COLUMNS)} AS n,
         regexp_extract(wkt, '{FIRST_PAIR}', 1)::DOUBLE AS lon, regexp_extract(wkt, '{FIRST_PAIR}', 2)::DOUBLE AS lat
  FROM texts JOIN report USING (physicalid)
)
SELECT a.physicalid, any_value(a.n)::BIGINT AS tickets, count(*) AS nearby_segments, sum(b.n)::BIGINT AS nearby_tickets
FROM points a JOIN points b
  ON 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
     + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= {NEARBY_METRES}
GROUP BY a.physicalid"""

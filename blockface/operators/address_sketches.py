"""Distinct addresses over any span of years, from small summaries that merge.

A summary holds the exact number of tickets of one county and year and a HyperLogLog
sketch of their addresses.  Sketches of several years merge into that of all their
addresses, so an address ticketed in several years still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockface.years import REPORT_YEARS

# Base-2 logarithm of a sketch's registers: 16 KB a sketch, a standard error of about 0.8 %.
SKETCH_BITS = 14


def summarize_addresses(clean: DataFrame) -> DataFrame:
    """One summary (tickets, addresses) per county and report year of cleaned tickets.

    Year tokens other than the five report years are left out.
    """
    # The length keeps ('1', '2 ST') apart from ('12', ' ST').
    address = F.concat(F.length("house_number").cast("string"), F.lit(":"), "house_number", "street")
    return (
        clean.where(F.col("year").isin(*REPORT_YEARS))
        .groupBy("county", F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg(address, SKETCH_BITS).alias("addresses"))
    )


def count_year_spans(summaries: DataFrame) -> DataFrame:
    """Tickets and estimated distinct addresses per county and span of years that has a ticket."""
    years = [int(y) for y in REPORT_YEARS]
    spans = F.array(*[
        F.struct(F.lit(first).alias("first_year"), F.lit(last).alias("last_year"))
        for first in years for last in years if first <= last
    ])
    holding = F.filter(spans, lambda s: F.col("year").between(s["first_year"], s["last_year"]))
    rows = summaries.select("county", "tickets", "addresses", F.inline(holding))
    return rows.groupBy("county", "first_year", "last_year").agg(
        F.sum("tickets").cast("bigint").alias("tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("addresses"),
    )

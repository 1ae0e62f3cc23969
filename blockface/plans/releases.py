"""Bringing a stored yearly report up to date with a new centerline release.

Whether a ticket matches depends only on the centerline records of its own street, so
counts are stored per street, county and segment id, next to the name rows that they were
matched with.  A new release changes the streets whose name rows differ; only tickets on
those streets are counted and matched again.  All parts are replaced at once (see
``blockface.sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.operators.matching import match_addresses
from blockface.operators.report import (
    REPORT_COLUMNS, pivot_year_counts, segment_zero_rows, sum_counts_by_segment,
)
from blockface.operators.segments import ALIAS_COLUMNS, distinct_segment_aliases
from blockface.operators.tickets import clean_ticket_records, count_by_address_year
from blockface.sources.versions import commit_parts, read_part, write_folder
from blockface.years import COUNT_COLUMNS

STREET = ["street", "county"]


def street_counts(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Yearly counts per street, county and segment id of cleaned tickets."""
    matches = pivot_year_counts(match_addresses(count_by_address_year(clean), names), *STREET)
    return matches.groupBy(*STREET, "physicalid").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def changed_streets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Streets with a name row that only one of two releases has."""
    both = old.withColumn("release", F.lit(1)).unionByName(new.withColumn("release", F.lit(2)))
    rows = both.groupBy(*ALIAS_COLUMNS).agg(F.sum("release").alias("releases"))
    return rows.where("releases <> 3").select(*STREET).distinct()


def build_street_store(tickets: DataFrame, segments: DataFrame, store: str) -> None:
    """Write a stored report that later releases can update."""
    spark = tickets.sparkSession
    names = write_folder(distinct_segment_aliases(segments), store)
    ids = write_folder(segment_zero_rows(segments).distinct(), store)
    rows = spark.read.parquet(f"{store.rstrip('/')}/{names}")
    counts = write_folder(street_counts(clean_ticket_records(tickets), rows), store)
    commit_parts(spark, store, {"names": names, "ids": ids, "counts": counts})


def _report(ids: DataFrame, counts: DataFrame) -> DataFrame:
    """All of ``ids`` (rows of zeros) with their summed counts; other ids are left out."""
    known = counts.join(ids.select("physicalid"), "physicalid", "left_semi").select(*REPORT_COLUMNS)
    return sum_counts_by_segment(ids.unionByName(known))


def read_street_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored report: every segment id of the latest release with its counts."""
    return _report(read_part(spark, store, "ids"), read_part(spark, store, "counts"))


def apply_centerline_release(tickets: DataFrame, segments: DataFrame, store: str) -> DataFrame:
    """Update the stored report to the centerline records ``segments``, and show what became of each id.

    ``tickets`` are all ticket rows of the stored report.  Returns the new report with
    ``change``: 'added' for ids new to the report, 'changed' where a count differs from
    before, otherwise 'same'.  A release without changes writes nothing.
    """
    spark = tickets.sparkSession
    before, old_names, old_counts = (
        read_street_store(spark, store), read_part(spark, store, "names"), read_part(spark, store, "counts")
    )
    path = lambda folder: f"{store.rstrip('/')}/{folder}"
    names = write_folder(distinct_segment_aliases(segments), store)
    ids = write_folder(segment_zero_rows(segments).distinct(), store)
    new_names = spark.read.parquet(path(names))
    streets = write_folder(changed_streets(old_names, new_names), store)
    changed = spark.read.parquet(path(streets))
    if changed.isEmpty():
        return before.withColumn("change", F.lit("same"))
    affected = clean_ticket_records(tickets).join(changed, STREET, "left_semi")
    again = street_counts(affected, new_names.join(changed, STREET, "left_semi"))
    counts = write_folder(old_counts.join(changed, STREET, "left_anti").unionByName(again), store)
    commit_parts(spark, store, {"names": names, "ids": ids, "counts": counts})

    was = before.select("physicalid", F.struct(*COUNT_COLUMNS).alias("was"))
    change = (
        F.when(F.col("was").isNull(), "added").when(F.col("was") != F.struct(*COUNT_COLUMNS), "changed").otherwise("same")
    )
    report = read_street_store(spark, store)
    return report.join(was, "physicalid", "left").select(*REPORT_COLUMNS, change.alias("change"))

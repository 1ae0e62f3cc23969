"""Ticket cleaning and address counting.

A ticket is kept for the yearly report when its issue date has at least three
'/' parts and the third part, its year token, lies between the first and last
report year in binary text order.  Its address is the house number exactly as
written, the upper-cased street and the county code as written; nothing is
trimmed or respelled, so variants simply fail to meet a centerline name.

Tickets are collapsed to address counts before any join: the join then works
on distinct (house, street, county, year) keys instead of ticket rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockface.functions.dates import date_parts, year_token
from blockface.functions.text import blank_if_null, street_key
from blockface.years import FIRST_YEAR, LAST_YEAR

ADDRESS_KEY = ("house_number", "street", "county", "year")


def in_year_window(year: F.Column) -> F.Column:
    """Year token between the first and last report year, as text."""
    return year.between(F.lit(FIRST_YEAR), F.lit(LAST_YEAR))


def filter_date_shape(tickets: DataFrame) -> DataFrame:
    """Keep tickets whose issue date has at least three '/' parts (empty parts count)."""
    return tickets.where(F.size(date_parts(F.col("issue_date"))) >= 3)


def derive_issue_year(tickets: DataFrame) -> DataFrame:
    """Add ``year``: the issue date's third '/' part, null with fewer parts."""
    return tickets.withColumn("year", year_token(F.col("issue_date")))


def filter_year_range(tickets: DataFrame) -> DataFrame:
    """Keep tickets whose year token lies in the report window, adding ``year``."""
    with_year = derive_issue_year(tickets)
    return with_year.where(in_year_window(F.col("year")))


def normalize_ticket_street_names(tickets: DataFrame) -> DataFrame:
    """Add ``street``: the street name upper-cased, not trimmed."""
    return tickets.withColumn("street", street_key(F.col("street_name")))


def clean_ticket_records(tickets: DataFrame, *keep: str) -> DataFrame:
    """Tickets in the report window as (house_number, street, county, year).

    ``keep`` names extra input columns to carry along (e.g. ``source_file``).
    Nulls read as ''; repeated rows all stay.
    """
    year = year_token(F.col("issue_date"))
    return tickets.select(
        *keep,
        blank_if_null(F.col("house_number")).alias("house_number"),
        street_key(F.col("street_name")).alias("street"),
        blank_if_null(F.col("violation_county")).alias("county"),
        year.alias("year"),
    ).where(in_year_window(F.col("year")))


def count_by_address_year(clean: DataFrame, *by: str) -> DataFrame:
    """Tickets per (house_number, street, county, year), texts compared exactly.

    Extra grouping columns ``by`` come first (e.g. ``source_file``).  The count
    is combined map-side before the shuffle.
    """
    return clean.groupBy(*by, *ADDRESS_KEY).agg(F.count(F.lit(1)).alias("n"))


def union_yearly_counts(per_file: list[DataFrame]) -> DataFrame:
    """Append per-file address counts, keeping equal keys of different files apart."""
    return reduce(lambda a, b: a.unionByName(b), per_file)


def merge_address_counts(counts: DataFrame) -> DataFrame:
    """Add up address counts of equal keys, whatever file or batch they came from."""
    return counts.groupBy(*ADDRESS_KEY).agg(F.sum("n").cast("bigint").alias("n"))


def per_file_address_counts(clean_with_file: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Address counts of each source file, one row per file and key."""
    return count_by_address_year(clean_with_file, file_column)


def street_county_year_counts(clean: DataFrame) -> DataFrame:
    """Tickets and distinct house-number texts per (street, county, year)."""
    return clean.groupBy("street", "county", "year").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("house_number").alias("addresses"),
    )


# The texts that decide between versions of a ticket that arrived at the same time.
VERSION_FIELDS = ("issue_date", "violation_county", "house_number", "street_name", "source_file")


def latest_ticket_versions(tickets: DataFrame) -> DataFrame:
    """One row per summons number: the one that landed last, ties by its texts, null first.

    All values come from that one row.
    """
    latest = tickets.groupBy("summons_number").agg(F.max(F.struct("loaded_at", *VERSION_FIELDS)).alias("latest"))
    return latest.select("summons_number", *[f"latest.{c}" for c in (*VERSION_FIELDS, "loaded_at")])

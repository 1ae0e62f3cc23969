"""The yearly segment report.

One row per distinct segment id of the centerline, with the number of matched
tickets in each report year, zeros included, ordered by id as text.

The report is one aggregation: every segment record contributes a row of
zeros (which also checks its borough code), every match contributes its count
in its year's column, and a single ``groupBy(physicalid)`` - combined map-side
first - adds them up.  That replaces the distinct ids, the per-id sums and the
outer join between them with one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockface.functions.boroughs import decode_borough
from blockface.functions.text import blank_if_null
from blockface.operators.positions import with_position
from blockface.years import COUNT_COLUMNS, REPORT_YEARS

REPORT_COLUMNS = ("physicalid", *COUNT_COLUMNS)


def year_slot(year: Column, n: Column, slot_year: str) -> Column:
    """``n`` when the year token is exactly ``slot_year``, else 0."""
    return F.when(year == F.lit(slot_year), n).otherwise(F.lit(0)).cast("bigint")


def pivot_year_counts(matches: DataFrame, *keep: str) -> DataFrame:
    """One row per match: its count in its year's column, 0 in the others.

    Tokens outside the five years (such as '2016 12:00') give five zeros.
    """
    return matches.select(
        *keep,
        "physicalid",
        *[year_slot(F.col("year"), F.col("n"), y).alias(c) for y, c in zip(REPORT_YEARS, COUNT_COLUMNS)],
    )


def sum_counts_by_segment(pivoted: DataFrame) -> DataFrame:
    """Yearly counts added up column by column for each segment id."""
    return pivoted.groupBy("physicalid").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def segment_zero_rows(segments: DataFrame, strict: bool = True) -> DataFrame:
    """A row of zeros per segment record; unknown borough codes fail the job here.

    The borough check is a filter so that it runs for every record, including
    records no name row or match would otherwise read.  With ``strict`` false,
    records with an unknown code are dropped instead.
    """
    checked = segments.where(decode_borough(F.col("borocode"), strict).isNotNull())
    zero = F.lit(0).cast("bigint")
    return checked.select(blank_if_null(F.col("physicalid")).alias("physicalid"), *[zero.alias(c) for c in COUNT_COLUMNS])


def zero_fill_segments(segments: DataFrame, contributions: DataFrame, strict: bool = True) -> DataFrame:
    """Every segment id with its summed counts, or zeros when nothing matched.

    ``contributions`` has report columns (per-match rows or per-id sums);
    ids that are not segment ids are kept as they are.
    """
    zeros = segment_zero_rows(segments, strict)
    return sum_counts_by_segment(zeros.unionByName(contributions.select(*REPORT_COLUMNS)))


def yearly_counts_lists(report: DataFrame) -> DataFrame:
    """Each id's counts as one five-slot list in year order."""
    return report.select("physicalid", F.array(*[F.col(c) for c in COUNT_COLUMNS]).alias("counts"))


def flatten_year_counts(lists: DataFrame) -> DataFrame:
    """Five-slot count lists turned into the five count columns."""
    return lists.select("physicalid", *[F.get("counts", i).cast("bigint").alias(c) for i, c in enumerate(COUNT_COLUMNS)])


def sort_by_segment_id(report: DataFrame) -> DataFrame:
    """The report in binary text order of id, with a 1-based ``pos``."""
    positioned = with_position(report, ["physicalid"])
    return positioned.select("pos", *REPORT_COLUMNS)


def report_line(physicalid: Column, counts: list[Column]) -> Column:
    """A report text line such as ('12', 0, 3, 0, 0, 1); the id is written as it is."""
    return F.format_string("('%s', %d, %d, %d, %d, %d)", physicalid, *counts)


def report_lines(report: DataFrame) -> DataFrame:
    """The report as ordered text lines in a column named ``value``."""
    return report.orderBy("physicalid").select(report_line(F.col("physicalid"), [F.col(c) for c in COUNT_COLUMNS]).alias("value"))


def yearly_long(report: DataFrame) -> DataFrame:
    """The report unpivoted to (physicalid, year INT, tickets)."""
    stacked = ", ".join(f"{y}, {c}" for y, c in zip(REPORT_YEARS, COUNT_COLUMNS))
    return report.select(
        "physicalid",
        F.expr(f"stack({len(REPORT_YEARS)}, {stacked}) AS (year, tickets)"),
    ).select("physicalid", F.col("year").cast("int").alias("year"), F.col("tickets").cast("bigint").alias("tickets"))


def yearly_contributions(
    tickets: DataFrame, segments: DataFrame, keep: tuple[str, ...] = (), strict: bool = True
) -> DataFrame:
    """Per-match yearly counts of raw ticket rows against raw segment records.

    ``keep`` names ticket columns (such as ``source_file``) to count apart and
    carry to the output.
    """
    from blockface.operators.matching import match_addresses
    from blockface.operators.segments import distinct_segment_aliases
    from blockface.operators.tickets import clean_ticket_records, count_by_address_year

    counts = count_by_address_year(clean_ticket_records(tickets, *keep), *keep)
    aliases = distinct_segment_aliases(segments, strict)
    return pivot_year_counts(match_addresses(counts, aliases), *keep)


def segment_yearly_counts(
    tickets: DataFrame, segments: DataFrame, ordered: bool = True, strict: bool = True
) -> DataFrame:
    """The yearly report: every segment id with its matched tickets per year.

    ``tickets`` needs issue_date, violation_county, house_number and
    street_name; ``segments`` needs physicalid, the four bounds, st_label,
    borocode and full_stree.  An unknown borough code fails the job, or with
    ``strict`` false drops that record.
    """
    contributions = yearly_contributions(tickets, segments, strict=strict)
    report = zero_fill_segments(segments, contributions, strict)
    return report.orderBy("physicalid") if ordered else report


def count_trend(report: DataFrame) -> DataFrame:
    """Each id's total tickets and least-squares slope of its yearly counts.

    With the years at x = 0 .. 4 (mean 2, sum of squared deviations 10) the
    slope is sum((x - 2) * count_x) / 10, computed per row with no shuffle.
    """
    n = len(COUNT_COLUMNS)
    mean = (n - 1) / 2
    weights = [i - mean for i in range(n)]
    spread = sum(w * w for w in weights)
    numerator = None
    for w, c in zip(weights, COUNT_COLUMNS):
        term = F.col(c) * F.lit(int(w)) if float(w).is_integer() else F.col(c) * F.lit(w)
        numerator = term if numerator is None else numerator + term
    total = None
    for c in COUNT_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    return report.select(
        "physicalid",
        total.cast("bigint").alias("tickets"),
        (numerator.cast("double") / F.lit(float(spread))).alias("slope"),
    )

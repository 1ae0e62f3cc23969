"""The yearly segment report as it stood at earlier dates.

Tickets are reissued and typed in late, so the report over all rows differs from the one
that could be made at the time.  For each date, every ticket counts with the version that
was current then.  The versions of all dates are found in one grouping by ticket, and the
addresses of all dates are matched together: an address carries one count per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.operators.matching import match_addresses
from blockface.operators.report import segment_zero_rows, year_slot
from blockface.operators.segments import distinct_segment_aliases
from blockface.operators.tickets import ADDRESS_KEY, VERSION_FIELDS, clean_ticket_records
from blockface.plans import inputs
from blockface.plans.report import SEGMENT_YEARLY_COUNTS_SQL
from blockface.sources.tables import read_table
from blockface.years import COUNT_COLUMNS, REPORT_YEARS

AS_OF = tuple(dt.date(year, 1, 1) for year in range(2016, 2021))
_DAY = 86_400_000_000


def versions_as_of(tickets: DataFrame, dates: tuple[dt.date, ...]) -> DataFrame:
    """For the place of each date in ``dates``, the version of every ticket that was current then.

    ``tickets`` has the version fields and ``arrived`` in microseconds since 1970 (UTC);
    a date sees the rows that arrived before it began.
    """
    version = F.struct("arrived", *VERSION_FIELDS)
    starts = [(d - dt.date(1970, 1, 1)).days * _DAY for d in dates]
    current = tickets.groupBy("summons_number").agg(
        *[F.max(F.when(F.col("arrived") < start, version)).alias(f"at_{i}") for i, start in enumerate(starts)]
    )
    each = current.select(F.posexplode(F.array(*[f"at_{i}" for i in range(len(dates))])).alias("date", "version"))
    return each.where("version is not null").select("date", *[f"version.{c}" for c in VERSION_FIELDS])


def reports_as_of(tickets: DataFrame, segments: DataFrame, dates: tuple[dt.date, ...] = AS_OF) -> DataFrame:
    """The yearly report of each date, every segment id included."""
    clean = clean_ticket_records(versions_as_of(tickets, dates), "date")
    seen = [F.count(F.when(F.col("date") == i, 1)).alias(f"n_{i}") for i in range(len(dates))]
    counts = clean.groupBy(*ADDRESS_KEY).agg(F.count(F.lit(1)).alias("n"), *seen)
    matches = match_addresses(counts, distinct_segment_aliases(segments))
    years = lambda n: [year_slot(F.col("year"), n, y).alias(c) for y, c in zip(REPORT_YEARS, COUNT_COLUMNS)]
    per_date = F.array(*[F.struct(F.lit(d).alias("as_of"), *years(F.col(f"n_{i}"))) for i, d in enumerate(dates)])
    zeros = segment_zero_rows(segments).distinct().select(F.explode(F.array(*map(F.lit, dates))).alias("as_of"), "*")
    rows = matches.select("physicalid", F.explode(per_date).alias("of")).select("physicalid", "of.*")
    return zeros.unionByName(rows).groupBy("as_of", "physicalid").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )


def segment_yearly_counts_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """The report at the start of each year, over printed and typed tickets."""
    inputs.start(spark)
    printed = inputs.tickets(spark, tables, "summons_number", "source_file", "loaded_at")
    printed = printed.withColumn("arrived", F.unix_micros("loaded_at")).drop("loaded_at")
    typed = read_table(spark, tables, "keyed_tickets").withColumn("arrived", F.unix_date("ingested_on") * F.lit(_DAY))
    return reports_as_of(printed.unionByName(typed.select(*printed.columns)), inputs.segments(spark, tables))


def _as_of_sql(day: dt.date) -> str:
    fields = "summons_number, issue_date, violation_county, house_number, street_name, source_file"
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("arrived", *VERSION_FIELDS))
    rows = f"""(
    SELECT * FROM (SELECT {fields}, loaded_at::TIMESTAMP AS arrived FROM tickets
                   UNION ALL SELECT {fields}, ingested_on::TIMESTAMP FROM keyed_tickets)
    WHERE arrived < TIMESTAMP '{day} 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY {order}) = 1) tickets"""
    report = SEGMENT_YEARLY_COUNTS_SQL.replace("FROM tickets", f"FROM {rows}")
    return f"SELECT DATE '{day}' AS as_of, * FROM ({report})"


SEGMENT_YEARLY_COUNTS_AS_OF_SQL = "\nUNION ALL\n".join(map(_as_of_sql, AS_OF))

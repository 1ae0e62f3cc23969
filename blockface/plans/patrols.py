"""When and how intensely streets are ticketed, and where tickets add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockface.operators.matching import match_addresses
from blockface.operators.tickets import clean_ticket_records
from blockface.plans import inputs
from blockface.plans.sql_parts import MATCH_CTES, with_ctes, year_sql

# Longest pause between two tickets of one run.
PAUSE_MINUTES = 30


def issued_at(date: Column, time: Column) -> Column:
    """Local time of an MM/DD/YYYY date and an HHMMA or HHMMP time; null for any other text.

    The hour is 01 to 12 on a 12-hour clock: 1205A is 00:05 and 1205P is 12:05.
    """
    day = F.when(date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(date, "MM/dd/yyyy"))
    clock = time.rlike(r"^(0[1-9]|1[0-2])[0-5][0-9][AP]\z")
    hour = F.pmod(F.substring(time, 1, 2).try_cast("int"), F.lit(12)) + F.when(time.endswith("P"), 12).otherwise(0)
    minutes = hour * 60 + F.substring(time, 3, 2).try_cast("int")
    return F.when(clock, F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz")))


def runs(tickets: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Runs of ``tickets`` (street, county, at, summons_number, house_number) written shortly after one another.

    Runs are found over the minutes in which a street has any ticket, so that a street with
    very many tickets is no larger a task than one with a ticket in every minute.
    """
    place = ["street", "county"]
    minutes = tickets.select(*place, "at").distinct()
    before = F.lag("at").over(Window.partitionBy(*place).orderBy("at"))
    pause = F.timestamp_diff("MINUTE", before, F.col("at"))
    begun = minutes.withColumn("begins", F.when(before.isNull() | (pause > pause_minutes), F.col("at")))
    upto = Window.partitionBy(*place).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    run_of = begun.select(*place, "at", F.last("begins", ignorenulls=True).over(upto).alias("started_at"))
    rows = tickets.join(run_of, [*place, "at"])
    return rows.groupBy(*place, "started_at").agg(
        F.max("at").alias("ended_at"),
        F.count_distinct("summons_number").alias("tickets"),
        F.count_distinct("house_number").alias("addresses"),
    )


def ticketing_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of tickets on each street, lone tickets included."""
    inputs.start(spark)
    fields = ("issue_date", "violation_time", "summons_number")
    tickets = inputs.tickets(spark, tables, "violation_time", "summons_number")
    clean = clean_ticket_records(tickets, *fields).withColumn("at", issued_at(F.col("issue_date"), F.col("violation_time")))
    return runs(clean.where(F.col("at").isNotNull() & (F.trim("street") != "")))


TICKETING_RUNS_SQL = f"""
WITH t AS (
  SELECT upper(coalesce(street_name, '')) AS street, coalesce(violation_county, '') AS county,
         coalesce(house_number, '') AS house_number, summons_number,
         try_strptime(issue_date, '%m/%d/%Y') AS day, violation_time AS clock
  FROM tickets
  WHERE {year_sql("coalesce(issue_date, '')")} BETWEEN '2015' AND '2019'
    AND regexp_full_match(issue_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    AND regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
),
timed AS (
  SELECT *, day + to_minutes((clock[1:2]::INT % 12 + CASE WHEN clock[5] = 'P' THEN 12 ELSE 0 END) * 60 + clock[3:4]::INT) AS moment
  FROM t WHERE day IS NOT NULL AND trim(street, ' ') <> ''
),
begun AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM timed WINDOW w AS (PARTITION BY street, county ORDER BY moment)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY street, county ORDER BY moment ROWS UNBOUNDED PRECEDING) AS run FROM begun
)
SELECT street, county, min(moment) AS started_at, max(moment) AS ended_at,
       count(DISTINCT summons_number) AS tickets, count(DISTINCT house_number) AS addresses
FROM numbered GROUP BY street, county, run"""

LEVELS = ("all", "county", "street", "segment")


def totals_by_level(matches: DataFrame) -> DataFrame:
    """Tickets, addresses and segments of ``matches`` in total and per county, street and segment.

    Columns that are not part of a row's level are null.
    """
    groups = ["county", "street", "physicalid"]
    # Years and name rows of an address are added up before the levels multiply the rows.
    rows = matches.groupBy(*groups, "house_number").agg(F.sum("n").alias("n"))
    levels = rows.select(
        *groups, "n", F.struct("house_number", F.col("street").alias("on"), F.col("county").alias("in")).alias("address"),
        F.col("physicalid").alias("id"),
    ).rollup(*groups).agg(
        F.grouping_id().alias("folded"),
        F.sum("n").cast("bigint").alias("tickets"),
        F.count_distinct("address").alias("addresses"),
        F.count_distinct("id").alias("segments"),
    )
    # Each column that is folded sets one bit, from the last column on.
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(4) - F.bit_count("folded").cast("int"))
    return levels.select(level.alias("level"), *groups, "tickets", "addresses", "segments")


def attributed_tickets_by_level(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets that the yearly report attributes to segments, at four levels in one table."""
    inputs.start(spark)
    return totals_by_level(match_addresses(inputs.address_counts(spark, tables), inputs.aliases(spark, tables)))


def _level_sql(level: str, groups: tuple[str, ...]) -> str:
    columns = ", ".join(c if c in groups else f"NULL AS {c}" for c in ("county", "street", "physicalid"))
    grouping = f"GROUP BY {', '.join(groups)}" if groups else "HAVING count(*) > 0"
    return f"""
SELECT '{level}' AS level, {columns}, sum(n)::BIGINT AS tickets,
       count(DISTINCT (house_number, street, county)) AS addresses, count(DISTINCT m.physicalid) AS segments
FROM matches m {grouping}"""


ATTRIBUTED_TICKETS_BY_LEVEL_SQL = with_ctes(*MATCH_CTES) + "\nUNION ALL".join(
    _level_sql(level, ("county", "street", "physicalid")[:i]) for i, level in enumerate(LEVELS)
)

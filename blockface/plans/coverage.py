"""Jobs on tickets that exact matching leaves out, and on single tickets in the match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.functions.spellings import COUNTY_SPELLINGS, STREET_SUFFIXES
from blockface.operators import coverage as ops
from blockface.operators import street_names
from blockface.operators.tickets import clean_ticket_records
from blockface.plans import inputs
from blockface.plans.sql_parts import (
    CLEAN_CTE, HOUSES_CTE, MATCH_CTES, MATCHES_CTE, PAIRS_CTE, SEGMENT_CTES, SEGS_CTE, with_ctes, year_sql,
)
from blockface.session import checkpoint_dir, work_dir
from blockface.sources.tables import TICKET_FIELDS, read_table


def county_alias_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per other spelling of a county, its tickets and those that would match under the county code."""
    inputs.start(spark)
    checkpoint_dir(spark)
    respelled = ops.respelled_counts(inputs.clean(spark, tables)).checkpoint()
    return ops.county_alias_coverage(respelled, inputs.aliases(spark, tables)).select(
        "spelling", "county", "tickets", "would_match"
    )


_SPELLINGS = ", ".join(f"('{s}', '{code}')" for code, own in COUNTY_SPELLINGS.items() for s in own)
_RESPELLED_CTES = (
    CLEAN_CTE,
    f"""
respelled AS (
  SELECT c.house_number, c.street, c.year, c.county AS spelling, s.code AS county
  FROM clean c JOIN (VALUES {_SPELLINGS}) s(spelling, code) ON upper(trim(c.county, ' ')) = s.spelling
  WHERE c.county NOT IN ('NY', 'BX', 'K', 'QN', 'ST')
)""",
    """
counts AS (
  SELECT house_number, street, county, year, count(*)::BIGINT AS n
  FROM respelled GROUP BY house_number, street, county, year
)""",
)
COUNTY_ALIAS_COVERAGE_SQL = with_ctes(
    *_RESPELLED_CTES, *SEGMENT_CTES, HOUSES_CTE, SEGS_CTE, PAIRS_CTE, MATCHES_CTE
) + """,
hit AS (SELECT DISTINCT house_number, street, county, year FROM matches)
SELECT r.spelling, r.county, count(*)::BIGINT AS tickets, count(h.year)::BIGINT AS would_match
FROM respelled r LEFT JOIN hit h USING (house_number, street, county, year)
GROUP BY r.spelling, r.county"""


def street_variant_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per street, tickets that miss it only by spaces or suffix spelling, typed-in tickets included."""
    inputs.start(spark)
    keyed = clean_ticket_records(read_table(spark, tables, "keyed_tickets"))
    clean = inputs.clean(spark, tables).unionByName(keyed)
    return ops.street_variant_coverage(clean, inputs.aliases(spark, tables))


# Longest spellings first: BOULEVARD also ends in RD, and PKWY in WY.
_FORM = " ".join(
    f"WHEN ends_with(bare, '{spelling}') THEN left(bare, length(bare) - {len(spelling)}) || '{own[0]}'"
    for spelling, own in sorted(((s, g) for g in STREET_SUFFIXES for s in g), key=lambda x: -len(x[0]))
)
STREET_VARIANT_COVERAGE_SQL = with_ctes(
    CLEAN_CTE,
    *SEGMENT_CTES,
    f"""
every AS (
  SELECT street, county FROM clean
  UNION ALL
  SELECT upper(coalesce(street_name, '')), coalesce(violation_county, '') FROM keyed_tickets
  WHERE {year_sql("coalesce(issue_date, '')")} BETWEEN '2015' AND '2019'
)""",
    """
texts AS (SELECT DISTINCT street, replace(street, ' ', '') AS bare FROM (
  SELECT street FROM every UNION ALL SELECT street FROM aliases))""",
    f"""
forms AS (SELECT street, bare, CASE {_FORM} ELSE bare END AS form FROM texts)""",
    """
names AS (SELECT DISTINCT a.street, a.county, f.bare, f.form FROM aliases a JOIN forms f USING (street))""",
) + """
SELECT (SELECT min(n.street) FROM names n WHERE n.form = f.form AND n.county = e.county) AS street, e.county,
       count(*)::BIGINT AS tickets, count(DISTINCT e.street)::BIGINT AS spellings,
       count(*) FILTER ((f.bare, e.county) IN (SELECT (bare, county) FROM names))::BIGINT AS spaces_only
FROM every e JOIN forms f USING (street)
WHERE f.form <> '' AND (e.street, e.county) NOT IN (SELECT (street, county) FROM names)
  AND (f.form, e.county) IN (SELECT (form, county) FROM names)
GROUP BY f.form, e.county"""


def link_tickets_to_segments(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write every cleaned ticket with its matching segments to a new table, and read it back.

    ``output`` must not exist; by default a new folder under the session's shared
    checkpoint folder is used.
    """
    inputs.start(spark)
    clean = inputs.clean(spark, tables, "summons_number", "violation_code", "violation_time")
    linked = ops.link_tickets(clean, inputs.address_counts_once(spark, tables), inputs.aliases(spark, tables))
    target = output or work_dir(spark, "linked-tickets")
    linked.write.parquet(target)
    return spark.read.schema(linked.schema).parquet(target)


LINK_TICKETS_TO_SEGMENTS_SQL = with_ctes(*MATCH_CTES) + f""",
ids AS (
  SELECT house_number, street, county, year, list_sort(list(DISTINCT physicalid)) AS physicalids
  FROM matches GROUP BY house_number, street, county, year
)
SELECT t.summons_number, t.violation_code, t.violation_time, {year_sql("coalesce(t.issue_date, '')")} AS year,
       CASE WHEN i.physicalids IS NOT NULL THEN 'matched'
            WHEN (upper(coalesce(t.street_name, '')), coalesce(t.violation_county, ''))
                 IN (SELECT (street, county) FROM aliases) THEN 'no_match'
            ELSE 'unknown_street' END AS status,
       coalesce(i.physicalids, []) AS physicalids
FROM tickets t LEFT JOIN ids i
  ON i.house_number = coalesce(t.house_number, '') AND i.street = upper(coalesce(t.street_name, ''))
 AND i.county = coalesce(t.violation_county, '') AND i.year = {year_sql("coalesce(t.issue_date, '')")}
WHERE {year_sql("coalesce(t.issue_date, '')")} BETWEEN '2015' AND '2019'"""


def suggest_street_names(spark: SparkSession, tables: str) -> DataFrame:
    """The closest centerline name for each ticketed street that the centerline lacks.

    Looks at printed and typed tickets alike, and at names of the same county only.
    """
    inputs.start(spark)
    typed = read_table(spark, tables, "keyed_tickets").select(*TICKET_FIELDS)
    cleaned = clean_ticket_records(inputs.tickets(spark, tables).unionByName(typed))
    ticketed = cleaned.groupBy("street", "county").agg(F.count(F.lit(1)).alias("tickets"))
    return street_names.suggest_street_names(ticketed, inputs.aliases(spark, tables))

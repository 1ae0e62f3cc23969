"""Jobs around the street join and the address-range match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.operators import matching as ops
from blockface.operators.coverage import join_streets
from blockface.operators.matching import ADDRESS_COLUMNS, PAIR_COLUMNS, STREET_KEY
from blockface.operators.tickets import ADDRESS_KEY
from blockface.plans import inputs
from blockface.plans.sql_parts import MATCH_CTES, SEGMENT_CTES, TICKET_CTES, with_ctes

_PAIR_LIST = ", ".join(PAIR_COLUMNS)


def _counts_and_aliases(spark: SparkSession, tables: str, reused: bool = False) -> tuple[DataFrame, DataFrame]:
    """Address counts and name rows; ``reused`` counts are computed once for several paths."""
    inputs.start(spark)
    counts = inputs.address_counts_once(spark, tables) if reused else inputs.address_counts(spark, tables)
    return counts, inputs.aliases(spark, tables)


def join_street_county(spark: SparkSession, tables: str) -> DataFrame:
    """Every address count paired with every name row of its street and county."""
    counts, aliases = _counts_and_aliases(spark, tables)
    return ops.join_street_county(counts, aliases)


JOIN_STREET_COUNTY_SQL = with_ctes(*TICKET_CTES, *SEGMENT_CTES) + """
SELECT c.house_number, c.street, c.county, c.year, c.n,
       a.physicalid, a.l_low_hn, a.l_high_hn, a.r_low_hn, a.r_high_hn
FROM counts c JOIN aliases a ON c.street = a.street AND c.county = a.county"""


def anti_join_unticketed(spark: SparkSession, tables: str) -> DataFrame:
    """Name rows whose street and county have no ticket."""
    counts, aliases = _counts_and_aliases(spark, tables)
    return ops.anti_join_unticketed(aliases, counts)


ANTI_JOIN_UNTICKETED_SQL = with_ctes(*TICKET_CTES, *SEGMENT_CTES) + """
SELECT * FROM aliases a
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.street = a.street AND c.county = a.county)"""


def union_joined_unticketed(spark: SparkSession, tables: str) -> DataFrame:
    """Street pairs plus unticketed name rows, from address counts that are computed once."""
    counts, aliases = _counts_and_aliases(spark, tables, reused=True)
    return ops.union_joined_unticketed(counts, aliases)


UNION_JOINED_UNTICKETED_SQL = with_ctes(*TICKET_CTES, *SEGMENT_CTES) + """
SELECT c.house_number, a.street, a.county, c.year, c.n,
       a.physicalid, a.l_low_hn, a.l_high_hn, a.r_low_hn, a.r_high_hn
FROM aliases a LEFT JOIN counts c ON c.street = a.street AND c.county = a.county"""


def range_join_parity(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs decided and matched by the parity rule."""
    counts, aliases = _counts_and_aliases(spark, tables)
    return ops.range_join_parity(counts, aliases)


def range_join_text(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs decided and matched by the text rule."""
    counts, aliases = _counts_and_aliases(spark, tables)
    return ops.range_join_text(counts, aliases)


def range_join_compound(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs decided and matched by the compound rule."""
    counts, aliases = _counts_and_aliases(spark, tables)
    return ops.range_join_compound(counts, aliases)


def _matches_of_rule_sql(rule: str) -> str:
    return with_ctes(*MATCH_CTES) + f"\nSELECT {_PAIR_LIST} FROM matches WHERE rule = '{rule}'"


RANGE_JOIN_PARITY_SQL = _matches_of_rule_sql("parity")
RANGE_JOIN_TEXT_SQL = _matches_of_rule_sql("text")
RANGE_JOIN_COMPOUND_SQL = _matches_of_rule_sql("compound")


def match_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Matching pairs of all three rules, with the deciding rule."""
    counts, aliases = _counts_and_aliases(spark, tables)
    return ops.match_addresses(counts, aliases)


MATCH_ADDRESSES_SQL = with_ctes(*MATCH_CTES) + f"\nSELECT {_PAIR_LIST}, rule FROM matches"


def match_rule_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Street pairs and their tickets per deciding rule and outcome."""
    counts, aliases = _counts_and_aliases(spark, tables, reused=True)
    return ops.match_rule_summary(counts, aliases)


MATCH_RULE_SUMMARY_SQL = with_ctes(*MATCH_CTES) + """
SELECT rule, matched, count(*)::BIGINT AS pairs, sum(n)::BIGINT AS tickets FROM pairs GROUP BY rule, matched"""


def _matched_addresses(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct address keys that match at least one name row."""
    return ops.match_addresses(counts, aliases).select(*ADDRESS_KEY).distinct()


def unmatched_ticket_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Address counts on a known street and county that match no segment range."""
    counts, aliases = _counts_and_aliases(spark, tables, reused=True)
    names = aliases.groupBy(*STREET_KEY).agg(F.count(F.lit(1)).alias("name_rows"))
    known = join_streets(counts, names, "inner")
    return known.join(_matched_addresses(counts, aliases), list(ADDRESS_KEY), "left_anti").select(
        *ADDRESS_COLUMNS, "name_rows"
    )


UNMATCHED_TICKET_ADDRESSES_SQL = with_ctes(*MATCH_CTES) + """,
names AS (SELECT street, county, count(*)::BIGINT AS name_rows FROM aliases GROUP BY street, county)
SELECT c.house_number, c.street, c.county, c.year, c.n, nm.name_rows
FROM counts c JOIN names nm ON c.street = nm.street AND c.county = nm.county
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.house_number = c.house_number AND m.street = c.street
                  AND m.county = c.county AND m.year = c.year)"""


def unknown_street_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Ticketed street and county combinations no centerline name matches."""
    counts, aliases = _counts_and_aliases(spark, tables)
    unknown = join_streets(counts, aliases.select(*STREET_KEY).distinct(), "left_anti")
    return unknown.groupBy(*STREET_KEY).agg(
        F.sum("n").cast("bigint").alias("tickets"),
        F.count_distinct("house_number").alias("addresses"),
        F.count_distinct("year").alias("years"),
    )


UNKNOWN_STREET_TICKETS_SQL = with_ctes(*TICKET_CTES, *SEGMENT_CTES) + """
SELECT street, county, sum(n)::BIGINT AS tickets, count(DISTINCT house_number)::BIGINT AS addresses,
       count(DISTINCT year)::BIGINT AS years
FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM aliases a WHERE a.street = c.street AND a.county = c.county)
GROUP BY street, county"""


def match_coverage_by_county_year(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned tickets per county and year: all, on a known street, matched."""
    counts, aliases = _counts_and_aliases(spark, tables, reused=True)
    known_streets = aliases.select(*STREET_KEY).distinct().withColumn("known", F.lit(True))
    matched = _matched_addresses(counts, aliases).withColumn("matched", F.lit(True))
    flagged = join_streets(counts, known_streets, "left").join(matched, list(ADDRESS_KEY), "left")
    return flagged.groupBy("county", "year").agg(
        F.sum("n").cast("bigint").alias("tickets"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).cast("bigint").alias("on_known_street"),
        F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
    )


MATCH_COVERAGE_BY_COUNTY_YEAR_SQL = with_ctes(*MATCH_CTES) + """,
known AS (SELECT DISTINCT street, county FROM aliases),
hit AS (SELECT DISTINCT house_number, street, county, year FROM matches)
SELECT c.county, c.year, sum(c.n)::BIGINT AS tickets,
       sum(CASE WHEN k.street IS NOT NULL THEN c.n ELSE 0 END)::BIGINT AS on_known_street,
       sum(CASE WHEN h.street IS NOT NULL THEN c.n ELSE 0 END)::BIGINT AS matched
FROM counts c
LEFT JOIN known k ON k.street = c.street AND k.county = c.county
LEFT JOIN hit h ON h.house_number = c.house_number AND h.street = c.street AND h.county = c.county
               AND h.year = c.year
GROUP BY c.county, c.year"""


def multi_match_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Address counts matching two or more name rows, so counted more than once."""
    counts, aliases = _counts_and_aliases(spark, tables)
    per_address = (
        ops.match_addresses(counts, aliases)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("name_rows"), F.count_distinct("physicalid").alias("ids"))
    )
    return per_address.where(F.col("name_rows") >= 2)


MULTI_MATCH_ADDRESSES_SQL = with_ctes(*MATCH_CTES) + """
SELECT house_number, street, county, year, n, count(*)::BIGINT AS name_rows,
       count(DISTINCT physicalid)::BIGINT AS ids
FROM matches GROUP BY house_number, street, county, year, n HAVING count(*) >= 2"""

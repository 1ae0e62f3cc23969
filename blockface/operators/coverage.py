"""What exact matching leaves out, and how single tickets fare in the match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockface.functions.spellings import COUNTY_SPELLINGS, county_of_spelling, suffix_form, without_spaces
from blockface.operators.matching import STREET_KEY, match_addresses
from blockface.operators.tickets import ADDRESS_KEY, count_by_address_year

# Keys over which the addresses of one street are spread in a join with facts about streets.
STREET_PARTS = 32


def join_streets(counts: DataFrame, streets: DataFrame, how: str) -> DataFrame:
    """Address counts joined with one row per street, a busy street spread over many keys.

    The street rows are repeated for each key; there are few of them beside the addresses.
    """
    spread = counts.withColumn("_part", F.pmod(F.xxhash64("house_number"), F.lit(STREET_PARTS)).cast("int"))
    repeated = streets.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(STREET_PARTS - 1))))
    return spread.join(repeated, [*STREET_KEY, "_part"], how).drop("_part")


def respelled_counts(clean: DataFrame) -> DataFrame:
    """Address counts of tickets with another county spelling, under the county it stands for.

    ``spelling`` holds the text on the ticket.
    """
    code = county_of_spelling(F.col("county"))
    other = clean.where(code.isNotNull() & ~F.col("county").isin(*COUNTY_SPELLINGS))
    return count_by_address_year(other.withColumn("spelling", F.col("county")).withColumn("county", code), "spelling")


def county_alias_coverage(respelled: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per county spelling: its tickets, and those that match once the code replaces it."""
    key = ["spelling", *ADDRESS_KEY]
    matched = match_addresses(respelled, aliases).select(*key, "n").distinct()
    totals = respelled.groupBy("spelling", "county").agg(F.sum("n").alias("tickets"))
    would = matched.groupBy("spelling").agg(F.sum("n").alias("would_match"))
    return totals.join(would, "spelling", "left").fillna(0, ["would_match"])


def street_variant_coverage(clean: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per street: tickets whose street misses its names only by spaces or suffix spelling.

    Tickets are counted per street text first, so that a busy street is one row in the joins.
    """
    names = aliases.select(*STREET_KEY).distinct()
    streets = clean.groupBy(*STREET_KEY).agg(F.count(F.lit(1)).alias("n")).join(names, list(STREET_KEY), "left_anti")

    def with_forms(df: DataFrame) -> DataFrame:
        bare = df.withColumn("bare", without_spaces(F.col("street")))
        return bare.withColumn("form", suffix_form(F.col("bare"))).where(F.col("form") != "")

    named = with_forms(names)
    first = named.groupBy("form", "county").agg(F.min("street").alias("name"))
    bares = named.select("bare", "county").distinct().withColumn("same", F.lit(True))
    return (
        with_forms(streets)
        .join(first, ["form", "county"])
        .join(bares, ["bare", "county"], "left")
        .groupBy(F.col("name").alias("street"), "county")
        .agg(
            F.sum("n").alias("tickets"),
            F.count(F.lit(1)).alias("spellings"),
            F.sum(F.when(F.col("same"), F.col("n")).otherwise(0)).alias("spaces_only"),
        )
    )


def link_tickets(clean: DataFrame, counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every cleaned ticket with the sorted ids of the segments it matches, and its status.

    Addresses are matched once each; tickets then look up their address.
    """
    ids = match_addresses(counts, aliases).groupBy(*ADDRESS_KEY).agg(
        F.sort_array(F.collect_set("physicalid")).alias("physicalids")
    )
    known = aliases.select(*STREET_KEY).distinct().withColumn("known", F.lit(True))
    found = join_streets(counts, known, "inner").join(ids, list(ADDRESS_KEY), "left").select(
        *ADDRESS_KEY, "known", "physicalids"
    )
    status = (
        F.when(F.col("physicalids").isNotNull(), "matched").when(F.col("known"), "no_match").otherwise("unknown_street")
    )
    return clean.join(found, list(ADDRESS_KEY), "left").select(
        "summons_number",
        "violation_code",
        "violation_time",
        "year",
        status.alias("status"),
        F.coalesce("physicalids", F.array().cast("array<string>")).alias("physicalids"),
    )

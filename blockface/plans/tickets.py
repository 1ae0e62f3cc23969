"""Jobs over the ticket table alone: cleaning, address counts and profiles.

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Where the result can be stated in SQL, the SQL that states it sits
beside the job as a constant named for what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.functions.addresses import house_forms
from blockface.functions.numbers import is_integer
from blockface.functions.text import blank_if_null
from blockface.operators import tickets as ops
from blockface.plans import inputs
from blockface.sources.tables import read_table
from blockface.plans.sql_parts import TICKET_CTES, house_columns_sql, integer_sql, with_ctes, year_sql

# Relative standard deviation asked of the distinct-address sketch.
ADDRESS_SKETCH_RSD = 0.01


def clean_ticket_records(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets dated 2015 to 2019 as house number, upper-cased street, county, year."""
    inputs.start(spark)
    return inputs.clean(spark, tables)


CLEAN_TICKET_RECORDS_SQL = with_ctes(*TICKET_CTES) + "\nSELECT house_number, street, county, year FROM clean"


def count_by_address_year(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets per house number text, street, county and year token."""
    inputs.start(spark)
    return inputs.address_counts(spark, tables)


COUNT_BY_ADDRESS_YEAR_SQL = with_ctes(*TICKET_CTES) + "\nSELECT * FROM counts"


def union_yearly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Address counts of each yearly file, equal keys of different files kept apart."""
    inputs.start(spark)
    return ops.per_file_address_counts(inputs.clean(spark, tables, "source_file"))


UNION_YEARLY_COUNTS_SQL = with_ctes(*TICKET_CTES) + """
SELECT source_file, house_number, street, county, year, count(*)::BIGINT AS n
FROM clean GROUP BY source_file, house_number, street, county, year"""


def merge_address_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-file address counts added up across files."""
    inputs.start(spark)
    per_file = ops.per_file_address_counts(inputs.clean(spark, tables, "source_file"))
    return ops.merge_address_counts(per_file)


MERGE_ADDRESS_COUNTS_SQL = COUNT_BY_ADDRESS_YEAR_SQL


def derive_issue_year(spark: SparkSession, tables: str) -> DataFrame:
    """Every ticket's summons number, issue date and year token."""
    inputs.start(spark)
    t = inputs.tickets(spark, tables, "summons_number")
    return ops.derive_issue_year(t.select("summons_number", blank_if_null(F.col("issue_date")).alias("issue_date")))


DERIVE_ISSUE_YEAR_SQL = f"""
SELECT summons_number, coalesce(issue_date, '') AS issue_date, {year_sql("coalesce(issue_date, '')")} AS year
FROM tickets"""


def filter_date_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets whose issue date has at least three '/' parts."""
    inputs.start(spark)
    t = inputs.tickets(spark, tables, "summons_number")
    return ops.filter_date_shape(t).select("summons_number", "issue_date")


FILTER_DATE_SHAPE_SQL = """
SELECT summons_number, issue_date FROM tickets
WHERE len(string_split(coalesce(issue_date, ''), '/')) >= 3"""


def filter_year_range(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets whose year token lies between '2015' and '2019' as text."""
    inputs.start(spark)
    t = inputs.tickets(spark, tables, "summons_number")
    return ops.filter_year_range(t).select("summons_number", "issue_date", "year")


FILTER_YEAR_RANGE_SQL = f"""
SELECT summons_number, issue_date, {year_sql("coalesce(issue_date, '')")} AS year FROM tickets
WHERE {year_sql("coalesce(issue_date, '')")} BETWEEN '2015' AND '2019'"""


def normalize_ticket_street_names(spark: SparkSession, tables: str) -> DataFrame:
    """Street names upper-cased by Unicode rules, untrimmed."""
    inputs.start(spark)
    t = inputs.tickets(spark, tables, "summons_number")
    named = t.select("summons_number", blank_if_null(F.col("street_name")).alias("street_name"))
    return ops.normalize_ticket_street_names(named)


NORMALIZE_TICKET_STREET_NAMES_SQL = """
SELECT summons_number, coalesce(street_name, '') AS street_name, upper(coalesce(street_name, '')) AS street
FROM tickets"""


def _distinct_house_numbers(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.tickets(spark, tables).select(blank_if_null(F.col("house_number")).alias("house_number")).distinct()


def split_house_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct house number split on '-'."""
    inputs.start(spark)
    forms = house_forms(F.col("house_number"))
    return _distinct_house_numbers(spark, tables).select(
        "house_number",
        forms["is_compound"].alias("is_compound"),
        forms["n_parts"].cast("int").alias("n_parts"),
        forms["part_1"].alias("part_1"),
        forms["part_2"].alias("part_2"),
    )


SPLIT_HOUSE_NUMBERS_SQL = """
WITH h AS (SELECT DISTINCT coalesce(house_number, '') AS house_number FROM tickets)
SELECT house_number, contains(house_number, '-') AS is_compound,
       len(string_split(house_number, '-'))::INTEGER AS n_parts,
       string_split(house_number, '-')[1] AS part_1,
       CASE WHEN len(string_split(house_number, '-')) >= 2 THEN string_split(house_number, '-')[2] END AS part_2
FROM h"""


def cast_house_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct house number's integer forms and parity."""
    inputs.start(spark)
    forms = house_forms(F.col("house_number"))
    return _distinct_house_numbers(spark, tables).select(
        "house_number",
        forms["plain"].alias("plain"),
        forms["major"].alias("major"),
        forms["minor"].alias("minor"),
        forms["is_even"].alias("is_even"),
    )


CAST_HOUSE_NUMBERS_SQL = f"""
WITH h AS (SELECT DISTINCT coalesce(house_number, '') AS house_number FROM tickets),
f AS (SELECT house_number, {house_columns_sql('house_number')}
      FROM h)
SELECT house_number, h_plain AS plain, h_major AS major, h_minor AS minor,
       CASE WHEN h_kind = 'compound' THEN h_minor % 2 = 0 ELSE h_plain % 2 = 0 END AS is_even
FROM f"""


def street_county_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets and distinct house numbers per street, county and year."""
    inputs.start(spark)
    return ops.street_county_year_counts(inputs.clean(spark, tables))


STREET_COUNTY_YEAR_COUNTS_SQL = with_ctes(*TICKET_CTES) + """
SELECT street, county, year, count(*)::BIGINT AS tickets, count(DISTINCT house_number)::BIGINT AS addresses
FROM clean GROUP BY street, county, year"""


def issue_year_by_source_file(spark: SparkSession, tables: str) -> DataFrame:
    """Ticket rows per source file and issue-date year token (null for bad shapes)."""
    inputs.start(spark)
    t = inputs.tickets(spark, tables, "source_file")
    return ops.derive_issue_year(t).groupBy("source_file", "year").agg(F.count(F.lit(1)).alias("tickets"))


ISSUE_YEAR_BY_SOURCE_FILE_SQL = f"""
SELECT source_file, {year_sql("coalesce(issue_date, '')")} AS year, count(*)::BIGINT AS tickets
FROM tickets GROUP BY ALL"""


def house_number_shape_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Ticket rows and distinct house numbers by shape: blank, compound, integer, other."""
    inputs.start(spark)
    h = blank_if_null(F.col("house_number"))
    shape = (
        F.when(h == "", F.lit("blank"))
        .when(h.contains("-"), F.lit("compound"))
        .when(is_integer(h), F.lit("integer"))
        .otherwise(F.lit("other"))
    )
    t = inputs.tickets(spark, tables).select(h.alias("house_number"), shape.alias("shape"))
    per_value = t.groupBy("shape", "house_number").agg(F.count(F.lit(1)).alias("rows"))
    return per_value.groupBy("shape").agg(
        F.sum("rows").cast("bigint").alias("tickets"), F.count(F.lit(1)).alias("distinct_values")
    )


HOUSE_NUMBER_SHAPE_PROFILE_SQL = f"""
WITH t AS (SELECT coalesce(house_number, '') AS h FROM tickets),
s AS (SELECT h, CASE WHEN h = '' THEN 'blank' WHEN contains(h, '-') THEN 'compound'
                     WHEN {integer_sql('h')} IS NOT NULL THEN 'integer' ELSE 'other' END AS shape FROM t)
SELECT shape, count(*)::BIGINT AS tickets, count(DISTINCT h)::BIGINT AS distinct_values FROM s GROUP BY shape"""


def repeated_summons_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Summons numbers on more than one row, with exact-copy and file counts.

    Rows are first grouped by a digest of all their columns (nulls equal, and apart
    from blanks), so each distinct row appears once with its multiplicity; the second grouping by summons
    number then counts rows, distinct rows and files without a distinct
    aggregate over whole rows.
    """
    inputs.start(spark)
    t = read_table(spark, tables, "tickets")
    texts = F.struct(*[F.col(c).cast("string").alias(c) for c in t.columns])
    digest = F.sha2(F.to_json(texts, {"ignoreNullFields": "false"}), 256)
    per_row = t.groupBy("summons_number", "source_file", digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    per_number = per_row.groupBy("summons_number").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("source_file").alias("files"),
    )
    return per_number.where(F.col("row_count") > 1)


REPEATED_SUMMONS_NUMBERS_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM tickets GROUP BY ALL)
SELECT summons_number, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       count(DISTINCT source_file)::BIGINT AS files
FROM r GROUP BY summons_number HAVING sum(copies) > 1"""


def approx_distinct_addresses_by_county_year(spark: SparkSession, tables: str) -> DataFrame:
    """Exact tickets and a HyperLogLog++ estimate of distinct addresses per county and year."""
    inputs.start(spark)
    c = inputs.clean(spark, tables)
    return c.groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct(F.struct("house_number", "street"), ADDRESS_SKETCH_RSD).alias("addresses"),
    )


def latest_ticket_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The current version of each ticket: its row that landed last, ties by its texts.

    All values come from that one row.  Nulls count as less than any text.
    """
    inputs.start(spark)
    return ops.latest_ticket_versions(inputs.tickets(spark, tables, "summons_number", "source_file", "loaded_at"))


LATEST_TICKET_VERSIONS_SQL = """
SELECT summons_number, issue_date, violation_county, house_number, street_name, source_file,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM tickets
QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY tickets.loaded_at DESC NULLS LAST,
    issue_date DESC NULLS LAST, violation_county DESC NULLS LAST, house_number DESC NULLS LAST,
    street_name DESC NULLS LAST, source_file DESC NULLS LAST) = 1"""

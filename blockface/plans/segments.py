"""Jobs over the centerline table alone: names, boroughs, bounds and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.functions.text import blank_if_null
from blockface.operators import segments as ops
from blockface.operators.overlaps import overlapping_ranges
from blockface.plans import inputs
from blockface.plans.sql_parts import BOROUGH_SQL, SEGMENT_CTES, bound_columns_sql, integer_sql, with_ctes
from blockface.sources.tables import read_table


def normalize_segment_street_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's id with its full name and label upper-cased, untrimmed."""
    inputs.start(spark)
    return ops.normalize_segment_street_names(inputs.segments(spark, tables))


NORMALIZE_SEGMENT_STREET_NAMES_SQL = """
SELECT physicalid, upper(coalesce(full_stree, '')) AS full_name, upper(coalesce(st_label, '')) AS label
FROM segments"""


def decode_borough(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's borough code and county; an unknown code fails the job."""
    inputs.start(spark)
    return ops.decode_boroughs(inputs.segments(spark, tables))


DECODE_BOROUGH_SQL = f"SELECT physicalid, borocode, {BOROUGH_SQL} AS county FROM segments"


def explode_street_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Each record under its full name and its label, repeats kept."""
    inputs.start(spark)
    return ops.explode_street_aliases(inputs.segments(spark, tables))


EXPLODE_STREET_ALIASES_SQL = """
WITH seg AS (
  SELECT coalesce(physicalid, '') AS physicalid, upper(coalesce(full_stree, '')) AS full_name,
         upper(coalesce(st_label, '')) AS label, """ + BOROUGH_SQL + """ AS county,
         coalesce(l_low_hn, '') AS l_low_hn, coalesce(l_high_hn, '') AS l_high_hn,
         coalesce(r_low_hn, '') AS r_low_hn, coalesce(r_high_hn, '') AS r_high_hn
  FROM segments
)
SELECT full_name AS street, county, physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn FROM seg
UNION ALL
SELECT label AS street, county, physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn FROM seg
WHERE physicalid <> full_name"""


def distinct_segment_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct segment name rows."""
    inputs.start(spark)
    return inputs.aliases(spark, tables)


DISTINCT_SEGMENT_ALIASES_SQL = with_ctes(*SEGMENT_CTES) + "\nSELECT * FROM aliases"


def filter_addressable_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct name rows with at least one non-blank low bound."""
    inputs.start(spark)
    return ops.filter_addressable_segments(inputs.aliases(spark, tables))


FILTER_ADDRESSABLE_SEGMENTS_SQL = with_ctes(*SEGMENT_CTES) + """
SELECT * FROM aliases WHERE l_low_hn <> '' OR r_low_hn <> ''"""


def split_range_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Hyphen parts of the bounds of each record's compound sides."""
    inputs.start(spark)
    return ops.split_range_bounds(inputs.segments(spark, tables))


SPLIT_RANGE_BOUNDS_SQL = """
WITH s AS (SELECT physicalid, coalesce(l_low_hn, '') AS l_low, coalesce(l_high_hn, '') AS l_high,
                  coalesce(r_low_hn, '') AS r_low, coalesce(r_high_hn, '') AS r_high FROM segments)
SELECT physicalid, contains(l_low, '-') AS l_compound, contains(r_low, '-') AS r_compound,
       CASE WHEN contains(l_low, '-') THEN string_split(l_low, '-') END AS l_low_parts,
       CASE WHEN contains(l_low, '-') THEN string_split(l_high, '-') END AS l_high_parts,
       CASE WHEN contains(r_low, '-') THEN string_split(r_low, '-') END AS r_low_parts,
       CASE WHEN contains(r_low, '-') THEN string_split(r_high, '-') END AS r_high_parts
FROM s"""


def cast_range_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Integer forms of each record's bounds: plain values and compound corners."""
    inputs.start(spark)
    return ops.cast_range_bounds(inputs.segments(spark, tables), "physicalid")


CAST_RANGE_BOUNDS_SQL = f"""
WITH s AS (SELECT physicalid, coalesce(l_low_hn, '') AS l_low, coalesce(l_high_hn, '') AS l_high,
                  coalesce(r_low_hn, '') AS r_low, coalesce(r_high_hn, '') AS r_high FROM segments)
SELECT physicalid, {bound_columns_sql('l_low', 'l_high', 'r_low', 'r_high')}
FROM s"""


def duplicate_segment_records(spark: SparkSession, tables: str) -> DataFrame:
    """Ids held by more than one record, with exact-repeat and distinct-range counts.

    Records are grouped by all their columns first (nulls equal), so the
    per-id step counts distinct records and ranges from already-collapsed rows.
    """
    inputs.start(spark)
    s = read_table(spark, tables, "segments")
    bounds = [blank_if_null(F.col(b)).alias(b) for b in ops.BOUNDS]
    per_record = s.groupBy(*s.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_range = per_record.groupBy("physicalid", *bounds).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    per_id = per_range.groupBy("physicalid").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.sum("variants").cast("bigint").alias("distinct_records"),
        F.count(F.lit(1)).alias("distinct_ranges"),
    )
    return per_id.where(F.col("records") > 1)


DUPLICATE_SEGMENT_RECORDS_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM segments GROUP BY ALL)
SELECT physicalid, sum(copies)::BIGINT AS records, count(*)::BIGINT AS distinct_records,
       count(DISTINCT (coalesce(l_low_hn, ''), coalesce(l_high_hn, ''), coalesce(r_low_hn, ''),
                       coalesce(r_high_hn, '')))::BIGINT AS distinct_ranges
FROM r GROUP BY physicalid HAVING sum(copies) > 1"""


def overlapping_segment_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of segments of one street that share a house number on the same side.

    A ticket at such a number counts for both segments in the yearly report.
    """
    inputs.start(spark)
    return overlapping_ranges(inputs.aliases(spark, tables))


def _side_sql(side: str, low: str, high: str) -> str:
    part = lambda text, i: integer_sql(f"string_split({text}, '-')[{i}]")
    both = lambda n: f"len(string_split({low}, '-')) = {n} AND len(string_split({high}, '-')) = {n}"
    return f"""
  SELECT street, county, physicalid, '{side}' AS side, {1 if side == 'left' else 0} AS parity,
         {both(2)} AS hyphenated,
         CASE WHEN {both(2)} THEN {part(low, 1)} WHEN {both(1)} THEN 0 END AS major_low,
         CASE WHEN {both(2)} THEN {part(high, 1)} WHEN {both(1)} THEN 0 END AS major_high,
         {part(low, -1)} AS low, {part(high, -1)} AS high
  FROM aliases"""


OVERLAPPING_SEGMENT_RANGES_SQL = with_ctes(*SEGMENT_CTES) + f""",
sides AS ({_side_sql('left', 'l_low_hn', 'l_high_hn')} UNION {_side_sql('right', 'r_low_hn', 'r_high_hn')}),
pairs AS (
  SELECT a.street, a.county, a.side, a.physicalid AS physicalid_a, b.physicalid AS physicalid_b, a.hyphenated, a.parity,
         greatest(a.major_low, b.major_low) AS major_low, least(a.major_high, b.major_high) AS major_high,
         greatest(a.low, b.low) AS low, least(a.high, b.high) AS high
  FROM sides a JOIN sides b ON a.street = b.street AND a.county = b.county AND a.side = b.side
   AND a.hyphenated = b.hyphenated AND a.physicalid < b.physicalid
  WHERE a.major_low IS NOT NULL AND a.major_high IS NOT NULL AND b.major_low IS NOT NULL AND b.major_high IS NOT NULL
    AND a.low IS NOT NULL AND a.high IS NOT NULL AND b.low IS NOT NULL AND b.high IS NOT NULL
),
shared AS (SELECT *, low + (low + parity) % 2 AS first, high - (high + parity) % 2 AS last FROM pairs)
SELECT DISTINCT street, county, side, physicalid_a, physicalid_b
FROM shared
WHERE major_low <= major_high AND first <= last AND NOT (hyphenated AND major_high = 0 AND last = 0)"""

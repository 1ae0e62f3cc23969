"""The yearly segment report and the jobs built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockface.functions.boroughs import decode_borough
from blockface.functions.text import blank_if_null
from blockface.operators import matching, report as ops
from blockface.operators.segments import BOUNDS
from blockface.plans import inputs
from blockface.plans.sql_parts import BOROUGH_SQL, REPORT_CTES, YEARS, with_ctes
from blockface.session import work_dir
from blockface.sources.report_text import read_report_text, write_report_text
from blockface.years import COUNT_COLUMNS

# Quartiles asked of the per-segment count distribution, and the sketch accuracy
# (relative rank error 1 / accuracy).
QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_ACCURACY = 10000
# Segments listed per year in the top report.
TOP_SEGMENTS = 10

_REPORT_LIST = "physicalid, " + ", ".join(f"count_{y}" for y in YEARS)


def _matches(spark: SparkSession, tables: str) -> DataFrame:
    return matching.match_addresses(inputs.address_counts(spark, tables), inputs.aliases(spark, tables))


def _report(spark: SparkSession, tables: str) -> DataFrame:
    """The report, unordered."""
    return ops.segment_yearly_counts(inputs.tickets(spark, tables), inputs.segments(spark, tables), ordered=False)


def segment_yearly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets per segment id and year 2015 to 2019, zeros included, ordered by id."""
    inputs.start(spark)
    return ops.segment_yearly_counts(inputs.tickets(spark, tables), inputs.segments(spark, tables))


SEGMENT_YEARLY_COUNTS_SQL = with_ctes(*REPORT_CTES) + f"\nSELECT {_REPORT_LIST} FROM report ORDER BY physicalid"


def pivot_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each match's count in its year's column, zeros elsewhere."""
    inputs.start(spark)
    return ops.pivot_year_counts(_matches(spark, tables))


PIVOT_YEAR_COUNTS_SQL = with_ctes(*REPORT_CTES) + "\nSELECT physicalid, " + ", ".join(
    f"(CASE WHEN year = '{y}' THEN n ELSE 0 END)::BIGINT AS count_{y}" for y in YEARS
) + " FROM matches"


def sum_counts_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly counts summed per matched segment id."""
    inputs.start(spark)
    return ops.sum_counts_by_segment(ops.pivot_year_counts(_matches(spark, tables)))


SUM_COUNTS_BY_SEGMENT_SQL = with_ctes(*REPORT_CTES) + "\nSELECT physicalid, " + ", ".join(
    f"sum(CASE WHEN year = '{y}' THEN n ELSE 0 END)::BIGINT AS count_{y}" for y in YEARS
) + " FROM matches GROUP BY physicalid"


def zero_fill_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Summed counts per id, and zeros for every id nothing matched."""
    inputs.start(spark)
    sums = ops.sum_counts_by_segment(ops.pivot_year_counts(_matches(spark, tables)))
    return ops.zero_fill_segments(inputs.segments(spark, tables), sums)


ZERO_FILL_SEGMENTS_SQL = with_ctes(*REPORT_CTES) + f"\nSELECT {_REPORT_LIST} FROM report"


def flatten_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each id's five-slot count list spread over five columns."""
    inputs.start(spark)
    return ops.flatten_year_counts(ops.yearly_counts_lists(_report(spark, tables)))


FLATTEN_YEAR_COUNTS_SQL = ZERO_FILL_SEGMENTS_SQL


def sort_by_segment_id(spark: SparkSession, tables: str) -> DataFrame:
    """The report with each id's 1-based place in binary text order."""
    inputs.start(spark)
    return ops.sort_by_segment_id(_report(spark, tables))


SORT_BY_SEGMENT_ID_SQL = with_ctes(*REPORT_CTES) + (
    f"\nSELECT (row_number() OVER (ORDER BY physicalid))::BIGINT AS pos, {_REPORT_LIST} FROM report"
)


def sink_report_text(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the report as text lines to a new folder and read the folder back.

    ``output`` must not exist; by default a new folder under the session's
    shared checkpoint folder is used.
    """
    inputs.start(spark)
    target = output or work_dir(spark, "segment-report")
    write_report_text(_report(spark, tables), target)
    return read_report_text(spark, target)


SINK_REPORT_TEXT_SQL = with_ctes(*REPORT_CTES) + """
SELECT (row_number() OVER (ORDER BY physicalid))::BIGINT AS pos,
       '(''' || physicalid || ''', ' || count_2015 || ', ' || count_2016 || ', ' || count_2017 || ', '
       || count_2018 || ', ' || count_2019 || ')' AS value
FROM report"""


def top_segments_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """The ten segments with most tickets in each year, ties by id.

    The rank filter lets Spark keep only the top rows per year in each task
    before the shuffle, so no year's segments are gathered in one place.
    """
    inputs.start(spark)
    long = ops.yearly_long(_report(spark, tables)).where(F.col("tickets") > 0)
    order = Window.partitionBy("year").orderBy(F.col("tickets").desc(), F.col("physicalid").asc())
    ranked = long.withColumn("rank_in_year", F.row_number().over(order))
    return ranked.where(F.col("rank_in_year") <= TOP_SEGMENTS).select(
        "year", F.col("rank_in_year").cast("int").alias("rank_in_year"), "physicalid", "tickets"
    )


_LONG_CTE = ",\nlong AS (" + " UNION ALL ".join(
    f"SELECT physicalid, {y}::INTEGER AS year, count_{y} AS tickets FROM report" for y in YEARS
) + ")"

TOP_SEGMENTS_PER_YEAR_SQL = with_ctes(*REPORT_CTES) + _LONG_CTE + f"""
SELECT year, rank_in_year::INTEGER AS rank_in_year, physicalid, tickets FROM (
  SELECT year, physicalid, tickets,
         row_number() OVER (PARTITION BY year ORDER BY tickets DESC, physicalid) AS rank_in_year
  FROM long WHERE tickets > 0) WHERE rank_in_year <= {TOP_SEGMENTS}"""


def _id_counties(spark: SparkSession, tables: str) -> DataFrame:
    s = inputs.segments(spark, tables)
    return s.select(
        blank_if_null(F.col("physicalid")).alias("physicalid"), decode_borough(F.col("borocode")).alias("county")
    ).distinct()


def _county_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    long = ops.yearly_long(_report(spark, tables))
    return long.join(_id_counties(spark, tables), "physicalid")


def county_year_segment_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per county and year: segment ids, ids with tickets, and tickets attributed."""
    inputs.start(spark)
    return _county_year_counts(spark, tables).groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("tickets") > 0).alias("ticketed"),
        F.sum("tickets").cast("bigint").alias("attributed"),
    )


_ID_COUNTY_CTE = f""",
idc AS (SELECT DISTINCT coalesce(physicalid, '') AS physicalid, {BOROUGH_SQL} AS county FROM segments)"""

COUNTY_YEAR_SEGMENT_TOTALS_SQL = with_ctes(*REPORT_CTES) + _LONG_CTE + _ID_COUNTY_CTE + """
SELECT idc.county, long.year, count(*)::BIGINT AS segments,
       count(*) FILTER (WHERE tickets > 0)::BIGINT AS ticketed, sum(tickets)::BIGINT AS attributed
FROM long JOIN idc ON long.physicalid = idc.physicalid
GROUP BY idc.county, long.year"""


def approx_segment_count_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per county and year: segment ids and approximate quartiles of their counts."""
    inputs.start(spark)
    q = F.percentile_approx("tickets", list(QUARTILES), QUARTILE_ACCURACY)
    agg = _county_year_counts(spark, tables).groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("segments"), q.alias("q")
    )
    return agg.select(
        "county",
        "year",
        "segments",
        *[F.get("q", i).cast("bigint").alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
    )


def segments_without_tickets(spark: SparkSession, tables: str) -> DataFrame:
    """Ids whose five counts are all zero, with the first reason that explains it.

    no_range: no record of the id has a non-blank low bound.
    unticketed_street: none of the id's name rows is on a ticketed street.
    no_match: otherwise.
    """
    inputs.start(spark)
    counts = inputs.address_counts_once(spark, tables)
    aliases = inputs.aliases(spark, tables)
    s = inputs.segments(spark, tables)
    report = ops.zero_fill_segments(s, ops.pivot_year_counts(matching.match_addresses(counts, aliases)))
    zero = report.where(F.greatest(*[F.col(c) for c in COUNT_COLUMNS]) == 0).select("physicalid")
    has_range = s.groupBy(blank_if_null(F.col("physicalid")).alias("physicalid")).agg(
        F.bool_or(
            (blank_if_null(F.col(BOUNDS[0])) != "") | (blank_if_null(F.col(BOUNDS[2])) != "")
        ).alias("has_range")
    )
    ticketed = (
        aliases.join(matching.ticketed_streets(counts).withColumn("t", F.lit(True)), list(matching.STREET_KEY), "left")
        .groupBy("physicalid")
        .agg(F.bool_or(F.coalesce(F.col("t"), F.lit(False))).alias("ticketed"))
    )
    flagged = zero.join(has_range, "physicalid", "left").join(ticketed, "physicalid", "left")
    reason = (
        F.when(~F.coalesce(F.col("has_range"), F.lit(False)), F.lit("no_range"))
        .when(~F.coalesce(F.col("ticketed"), F.lit(False)), F.lit("unticketed_street"))
        .otherwise(F.lit("no_match"))
    )
    return flagged.select("physicalid", reason.alias("reason"))


SEGMENTS_WITHOUT_TICKETS_SQL = with_ctes(*REPORT_CTES) + """,
rng AS (SELECT coalesce(physicalid, '') AS physicalid,
               bool_or(coalesce(l_low_hn, '') <> '' OR coalesce(r_low_hn, '') <> '') AS has_range
        FROM segments GROUP BY 1),
tk AS (SELECT a.physicalid,
              bool_or(EXISTS (SELECT 1 FROM counts c WHERE c.street = a.street AND c.county = a.county)) AS ticketed
       FROM aliases a GROUP BY a.physicalid)
SELECT r.physicalid,
       CASE WHEN NOT coalesce(rng.has_range, false) THEN 'no_range'
            WHEN NOT coalesce(tk.ticketed, false) THEN 'unticketed_street'
            ELSE 'no_match' END AS reason
FROM report r LEFT JOIN rng ON rng.physicalid = r.physicalid LEFT JOIN tk ON tk.physicalid = r.physicalid
WHERE greatest(count_2015, count_2016, count_2017, count_2018, count_2019) = 0"""


def segment_count_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Each segment id's total tickets 2015 to 2019 and the yearly trend (slope)."""
    inputs.start(spark)
    return ops.count_trend(_report(spark, tables))


SEGMENT_COUNT_TREND_SQL = with_ctes(*REPORT_CTES) + """
SELECT physicalid, (count_2015 + count_2016 + count_2017 + count_2018 + count_2019)::BIGINT AS tickets,
       (-2 * count_2015 - 1 * count_2016 + 0 * count_2017 + 1 * count_2018 + 2 * count_2019)::DOUBLE / 10.0 AS slope
FROM report"""

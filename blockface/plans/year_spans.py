"""Distinct ticketed addresses over spans of years, answered from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.operators.address_sketches import count_year_spans, summarize_addresses
from blockface.plans import inputs
from blockface.plans.sql_parts import year_sql
from blockface.session import work_dir
from blockface.sources.versions import commit_parts, read_folders, write_folder


def store_address_summaries(clean: DataFrame, store: str, delivery: str = "all") -> None:
    """Store the summaries of cleaned tickets under the name of their ``delivery``.

    Deliveries add up when spans are read; one stored again replaces its earlier summaries.
    """
    summaries = summarize_addresses(clean).withColumn("delivery", F.lit(delivery))
    commit_parts(clean.sparkSession, store, {delivery: write_folder(summaries, store)})


def read_year_spans(spark: SparkSession, store: str) -> DataFrame:
    """Every county and span of years, from the summaries in ``store`` alone."""
    return count_year_spans(read_folders(spark, store, "delivery"))


def distinct_addresses_by_year_span(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Tickets and approximate distinct addresses per county and span of years.

    The summaries go to the new folder ``store``, by default one in the shared checkpoint folder.
    """
    inputs.start(spark)
    folder = store or work_dir(spark, "address-summaries")
    store_address_summaries(inputs.clean(spark, tables), folder)
    return read_year_spans(spark, folder)


# The exact answer, which the estimates approach.
EXACT_ADDRESSES_BY_YEAR_SPAN = f"""
WITH t AS (
  SELECT coalesce(violation_county, '') AS county, {year_sql("coalesce(issue_date, '')")} AS year,
         coalesce(house_number, '') AS house_number, upper(coalesce(street_name, '')) AS street
  FROM tickets
),
spans AS (SELECT a::INT AS first_year, b::INT AS last_year FROM range(2015, 2020) x(a), range(2015, 2020) y(b) WHERE a <= b)
SELECT county, first_year, last_year, count(*) AS tickets, count(DISTINCT (house_number, street)) AS addresses
FROM t JOIN spans ON year IN ('2015', '2016', '2017', '2018', '2019') AND try_cast(year AS INT) BETWEEN first_year AND last_year
GROUP BY county, first_year, last_year"""

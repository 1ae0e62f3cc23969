"""Small builders of test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKET_SCHEMA = "issue_date STRING, violation_county STRING, house_number STRING, street_name STRING"
SEGMENT_SCHEMA = (
    "physicalid STRING, full_stree STRING, st_label STRING, borocode STRING, "
    "l_low_hn STRING, l_high_hn STRING, r_low_hn STRING, r_high_hn STRING"
)
COUNTS_SCHEMA = "house_number STRING, street STRING, county STRING, year STRING, n BIGINT"
ALIAS_SCHEMA = (
    "street STRING, county STRING, physicalid STRING, l_low_hn STRING, l_high_hn STRING, "
    "r_low_hn STRING, r_high_hn STRING"
)


def tickets(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def segments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def aliases(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ALIAS_SCHEMA)


def as_set(df: DataFrame) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def as_sorted(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)

"""Stored tables whose parts are replaced as a whole, without a moment in between.

A table is a folder of data folders and a manifest.  Each data folder is written once
and never changed.  A version of the manifest names the data folder of every part, and
the latest version that was written completely is the table.  Replacing a part writes a
new data folder first and a new manifest version last: a job that stops before that
leaves the old table as it was, and running it again completes the change.

Nothing is deleted; folders that no version names any more can be removed at any time.
A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Data folder, relative to the table, of each part; empty for a table not written yet."""
    try:
        versions = spark.read.schema("parts map<string,string>, version long").json(f"{table.rstrip('/')}/manifest")
        latest = versions.orderBy(F.desc("version")).limit(1).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return dict(latest[0]["parts"]) if latest else {}


def write_folder(rows: DataFrame, table: str) -> str:
    """Write ``rows`` to a new data folder that no version names yet, and return its name."""
    name = f"data/{uuid.uuid4().hex}"
    rows.write.parquet(f"{table.rstrip('/')}/{name}")
    return name


def commit_parts(spark: SparkSession, table: str, changes: dict[str, str]) -> None:
    """Make ``changes`` (part to data folder) and all other current parts the table."""
    path = f"{table.rstrip('/')}/manifest"
    parts = current_parts(spark, table)
    last = spark.read.schema("version long").json(path).agg(F.max("version")).first()[0] if parts else 0
    manifest = spark.createDataFrame([(last + 1, parts | changes)], "version long, parts map<string,string>")
    # One row in one file, which appears complete or not at all.
    manifest.coalesce(1).write.mode("append").json(path)


def read_part(spark: SparkSession, table: str, part: str) -> DataFrame:
    return spark.read.parquet(f"{table.rstrip('/')}/{current_parts(spark, table)[part]}")


def read_folders(spark: SparkSession, table: str, part_column: str) -> DataFrame:
    """The rows of all parts, where a data folder may hold several parts told apart by ``part_column``."""
    held: dict[str, list[str]] = {}
    for part, folder in current_parts(spark, table).items():
        held.setdefault(folder, []).append(part)
    rows = None
    for folder, parts in held.items():
        own = spark.read.parquet(f"{table.rstrip('/')}/{folder}").where(F.col(part_column).isin(parts))
        rows = own if rows is None else rows.unionByName(own)
    if rows is None:
        raise FileNotFoundError(f"no stored table at {table}")
    return rows

"""The text form of the yearly report.

One line per segment id, such as ``('12', 0, 3, 0, 0, 1)``: the id as it is,
with no escaping, then the counts of 2015 to 2019.  Lines are written in
binary text order of id, range-partitioned so that part files follow each
other in that order.  Writing into an existing folder is an error and leaves
it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.operators.positions import with_position
from blockface.operators.report import report_lines

# A report line: the id between "('" and "', ", then five integer counts.
LINE_PATTERN = r"^\('(.*)', (-?[0-9]+), (-?[0-9]+), (-?[0-9]+), (-?[0-9]+), (-?[0-9]+)\)$"


def write_report_text(report: DataFrame, path: str) -> None:
    """Write the report's lines to the new folder ``path``."""
    report_lines(report).write.mode("errorifexists").text(path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report with their 1-based place in id order (pos, value)."""
    lines = spark.read.text(path).select(
        F.col("value"), F.regexp_extract(F.col("value"), LINE_PATTERN, 1).alias("physicalid")
    )
    return with_position(lines, ["physicalid"]).select("pos", "value")

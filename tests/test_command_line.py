"""The command-line entry point."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blockface.__main__ import run
from blockface.operators.report import segment_yearly_counts
from blockface.plans import report
from blockface.plans.incremental import read_report_store
from blockface.sources.report_text import read_report_text
from blockface.sources.tables import read_segments, read_tickets


def test_report_command_writes_the_report(spark, tables, scratch):
    out = os.path.join(scratch, "report")
    run(spark, ["report", tables, out])
    lines = [r["value"] for r in read_report_text(spark, out).orderBy("pos").collect()]
    want = report.segment_yearly_counts(spark, tables).collect()
    assert len(lines) == len(want)
    assert lines[0] == "('%s', %d, %d, %d, %d, %d)" % tuple(want[0])


def test_merge_command_is_idempotent(spark, tables, scratch):
    store = os.path.join(scratch, "store")
    for name in ("parking_violations_fy2015.csv", "parking_violations_fy2016.csv", "parking_violations_fy2016.csv"):
        run(spark, ["merge", tables, store, name])
    stored = [tuple(r) for r in read_report_store(spark, store).collect()]
    files = ["parking_violations_fy2015.csv", "parking_violations_fy2016.csv"]
    tickets = read_tickets(spark, tables, "source_file").where(F.col("source_file").isin(files))
    rebuilt = [tuple(r) for r in segment_yearly_counts(tickets, read_segments(spark, tables)).collect()]
    assert stored == rebuilt
    assert sum(sum(r[1:]) for r in stored) > 0

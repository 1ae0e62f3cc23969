"""Merging ticket files into a stored report, and the streaming jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blockface.operators.report import segment_yearly_counts
from blockface.operators.tickets import clean_ticket_records, count_by_address_year
from blockface.plans import incremental
from blockface.plans.incremental import build_report_store, merge_ticket_file, read_report_store
from blockface.plans.releases import apply_centerline_release, build_street_store
from blockface.streaming.counts import (
    address_count_stream,
    read_address_counts,
    read_segment_report,
    segment_report_stream,
)
from blockface.streaming.ingest import cleaned_ticket_lines, ticket_lines_ingest
from blockface.streaming.sources import line_stream, ticket_stream

from helpers import as_sorted, segments

# Made-up centerline records for the test; ticket_rows makes up the tickets.
SEGMENTS = [
    ("1", "Main Street", "MAIN ST", "1", "1", "99", "2", "98"),
    ("2", "Main Street", "MAIN ST", "1", "101", "199", "102", "198"),
    ("3", "Elm Street", "ELM ST", "3", "1", "99", "", ""),
    ("4", "Oak Street", "OAK ST", "4", "", "", "", ""),
]
TICKET_COLUMNS = (
    "summons_number STRING, issue_date STRING, violation_county STRING, house_number STRING, "
    "street_name STRING, source_file STRING, loaded_at TIMESTAMP"
)


def ticket_rows(spark):
    import datetime as dt

    rows = []
    for i in range(60):
        year = 2015 + i % 5
        fy = f"parking_violations_fy{2015 + i % 5}.csv"
        rows.append(
            (str(1000 + i), f"0{1 + i % 9}/1{i % 10}/{year}", "NY" if i % 4 else "K", str(1 + (i * 7) % 190),
             "Main St" if i % 3 else "elm street", fy, dt.datetime(2016, 1, 1) + dt.timedelta(days=i))
        )
    rows.append(("1000", "01/01/2010", "NY", "5", "MAIN ST", "parking_violations_fy2019.csv", dt.datetime(2021, 1, 1)))
    rows += rows[:3]  # exact repeats count again
    return spark.createDataFrame(rows, TICKET_COLUMNS)


def test_merge_equals_rebuild_and_is_idempotent(spark, scratch):
    t = ticket_rows(spark)
    s = segments(spark, SEGMENTS)
    store = os.path.join(scratch, "store")
    new_file = "parking_violations_fy2019.csv"
    build_report_store(t.where(F.col("source_file") != new_file), s, store)
    merge_ticket_file(t.where(F.col("source_file") == new_file), s, store, new_file)
    want = [tuple(r) for r in segment_yearly_counts(t, s).collect()]
    assert [tuple(r) for r in read_report_store(spark, store).collect()] == want
    merge_ticket_file(t.where(F.col("source_file") == new_file), s, store, new_file)
    assert [tuple(r) for r in read_report_store(spark, store).collect()] == want


def test_interrupted_replacement_leaves_the_old_report(spark, scratch, monkeypatch):
    t = ticket_rows(spark)
    s = segments(spark, SEGMENTS)
    store = os.path.join(scratch, "store")
    file = "parking_violations_fy2018.csv"
    build_report_store(t, s, store)
    old = [tuple(r) for r in read_report_store(spark, store).collect()]
    corrected = t.where((F.col("source_file") == file) & (F.col("violation_county") == "NY"))

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("write_folder", "commit_parts"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(incremental, step, stop)
            merge_ticket_file(corrected, s, store, file)
        assert [tuple(r) for r in read_report_store(spark, store).collect()] == old
    for _ in range(2):
        merge_ticket_file(corrected, s, store, file)
        want = segment_yearly_counts(t.where(F.col("source_file") != file).unionByName(corrected), s)
        found = [tuple(r) for r in read_report_store(spark, store).collect()]
        assert found == [tuple(r) for r in want.collect()] != old


def test_release_matches_only_changed_streets_again(spark, scratch):
    t = ticket_rows(spark)
    store = os.path.join(scratch, "streets")
    build_street_store(t, segments(spark, SEGMENTS), store)
    # Main Street's second segment goes, a new one comes, and Elm Street stays as it is.
    release = [SEGMENTS[0], *SEGMENTS[2:], ("9", "Main Street", "MAIN ST", "1", "101", "149", "102", "148")]
    new = segments(spark, release * 2)
    # Tickets on Elm Street are not given: their stored counts stay.
    seen = t.where(F.upper("street_name") != "ELM STREET")
    found = {r.physicalid: r for r in apply_centerline_release(seen, new, store).collect()}
    want = {r.physicalid: tuple(r) for r in segment_yearly_counts(t, new).collect()}
    assert {k: tuple(r)[:-1] for k, r in found.items()} == want
    assert {k: r.change for k, r in found.items()} == {"1": "same", "3": "same", "4": "same", "9": "added"}
    assert sum(want["3"][1:]) > 0 and sum(want["9"][1:]) > 0
    folders = set(os.listdir(os.path.join(store, "manifest")))
    again = apply_centerline_release(seen, new, store)
    assert {(r.physicalid, r.change) for r in again.collect()} == {(k, "same") for k in want}
    assert set(os.listdir(os.path.join(store, "manifest"))) == folders


def land(df, folder, i):
    df.write.parquet(os.path.join(folder, f"arrival_{i:04d}"))


def test_streams_survive_a_restart(spark, scratch):
    t = ticket_rows(spark)
    s = segments(spark, SEGMENTS)
    arrivals = os.path.join(scratch, "arrivals")
    glob = os.path.join(arrivals, "arrival_*")
    day = F.dayofyear("loaded_at")
    land(t.where(day <= 20), arrivals, 0)
    land(t.where((day > 20) & (day <= 40)), arrivals, 1)

    def run():
        counts_table, report_table = os.path.join(scratch, "counts"), os.path.join(scratch, "report")
        stream = ticket_stream(spark, glob, max_files=1)
        address_count_stream(stream, counts_table, os.path.join(scratch, "cp1"), snapshot_every=2)
        stream = ticket_stream(spark, glob, max_files=1)
        segment_report_stream(stream, s, report_table, os.path.join(scratch, "cp2"), snapshot_every=2)

    run()
    land(t.where(day > 40), arrivals, 2)
    run()
    run()  # nothing new: nothing changes
    want_counts = as_sorted(count_by_address_year(clean_ticket_records(t)))
    assert as_sorted(read_address_counts(spark, os.path.join(scratch, "counts"))) == want_counts
    want_report = as_sorted(segment_yearly_counts(t, s))
    assert as_sorted(read_segment_report(spark, os.path.join(scratch, "report"))) == want_report
    assert os.path.isdir(os.path.join(scratch, "counts_snapshots"))
    assert os.path.isdir(os.path.join(scratch, "report_snapshots"))


def test_line_ingest_lands_each_line_once(spark, scratch):
    header = ",".join(f"h{i}" for i in range(43))

    def line(date, house, street):
        f = ["x"] * 43
        f[4], f[21], f[23], f[24] = date, "NY", house, street
        return ",".join(f)

    files = {
        "a.csv": [header, line("01/02/2015", "5", "main st"), "", line("01/02/2014", "5", "main st")],
        "b.csv": [header, line("01/02/2016", "12-34", '"A, B"'), ",".join(["y"] * 20)],
    }
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    arrivals = os.path.join(scratch, "lines")
    glob = os.path.join(arrivals, "arrival_*")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    land(lines.where(F.col("file_name") == "a.csv"), arrivals, 0)
    ticket_lines_ingest(line_stream(spark, glob), out, cp)
    land(lines.where(F.col("file_name") == "b.csv"), arrivals, 1)
    ticket_lines_ingest(line_stream(spark, glob), out, cp)
    ticket_lines_ingest(line_stream(spark, glob), out, cp)
    got = as_sorted(spark.read.parquet(out))
    assert got == as_sorted(cleaned_ticket_lines(lines))
    assert got == [("a.csv", 2, "2015", "5", "MAIN ST", "NY"), ("b.csv", 2, "2016", "12-34", "A, B", "NY")]

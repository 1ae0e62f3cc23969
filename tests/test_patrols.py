"""Ticketing runs and reports of earlier dates, on cases worked out by hand.

All tickets are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blockface.operators.tickets import latest_ticket_versions
from blockface.plans.history import reports_as_of
from blockface.plans.patrols import issued_at, runs, totals_by_level
from blockface.streaming.counts import address_count_stream, read_address_counts
from blockface.streaming.sources import TICKET_STREAM_SCHEMA, ticket_stream
from blockface.streaming.versions import read_ticket_versions, ticket_version_stream

from helpers import as_set, as_sorted, segments


@pytest.mark.parametrize(
    "date, time, expected",
    [
        ("06/15/2016", "1205A", dt.datetime(2016, 6, 15, 0, 5)),
        ("06/15/2016", "1205P", dt.datetime(2016, 6, 15, 12, 5)),
        ("02/29/2016", "0959P", dt.datetime(2016, 2, 29, 21, 59)),
        ("02/29/2015", "0959P", None),
        ("6/15/2016", "0100A", None),
        ("06/15/2016 ", "0100A", None),
        ("06/15/2016", "1300A", None),
        ("06/15/2016", "0060A", None),
        ("06/15/2016", "0100", None),
        ("06/15/2016", None, None),
    ],
)
def test_issue_times(spark, date, time, expected):
    row = spark.createDataFrame([(date, time)], "date string, time string").select(issued_at(F.col("date"), F.col("time")))
    assert row.first()[0] == expected


def test_runs_end_after_more_than_thirty_minutes(spark):
    at = lambda h, m, day=1: dt.datetime(2016, 3, day, h, m)
    rows = [
        ("A", "NY", at(23, 40), "1", "5"), ("A", "NY", at(23, 40), "1", "5"), ("A", "NY", at(0, 10, 2), "2", ""),
        ("A", "NY", at(0, 41, 2), "3", "5"), ("A", "K", at(0, 20, 2), "4", "7"), ("B", "NY", at(23, 50), "5", "9"),
    ]
    schema = "street string, county string, at timestamp_ntz, summons_number string, house_number string"
    assert as_set(runs(spark.createDataFrame(rows, schema))) == {
        ("A", "NY", at(23, 40), at(0, 10, 2), 2, 2), ("A", "NY", at(0, 41, 2), at(0, 41, 2), 1, 1),
        ("A", "K", at(0, 20, 2), at(0, 20, 2), 1, 1), ("B", "NY", at(23, 50), at(23, 50), 1, 1),
    }


def test_levels_count_shared_segments_once(spark):
    rows = [("5", "A", "NY", "1", 2), ("5", "A", "NY", "2", 2), ("5", "A", "K", "1", 1), ("7", "", "NY", "1", 4)]
    matches = spark.createDataFrame(rows, "house_number string, street string, county string, physicalid string, n long")
    found = as_set(totals_by_level(matches).where("level <> 'segment'"))
    assert found == {
        ("all", None, None, None, 9, 3, 2), ("county", "NY", None, None, 8, 2, 2), ("county", "K", None, None, 1, 1, 1),
        ("street", "NY", "A", None, 4, 1, 2), ("street", "NY", "", None, 4, 1, 1), ("street", "K", "A", None, 1, 1, 1),
    }


def test_a_reissue_counts_from_its_arrival_on(spark):
    day = lambda y, m: (dt.date(y, m, 1) - dt.date(1970, 1, 1)).days * 86_400_000_000
    version = lambda arrived, date, house: ("1", date, "NY", house, "main st", "f", arrived)
    rows = [version(day(2015, 8), "07/01/2015", "5"), version(day(2017, 1), "07/01/2015", "7"), version(day(2018, 3), "bad", "7")]
    schema = (
        "summons_number string, issue_date string, violation_county string, house_number string, "
        "street_name string, source_file string, arrived long"
    )
    lines = segments(spark, [("1", "Main St", "", "1", "5", "5", "2", "2"), ("2", "Main St", "", "1", "7", "7", "2", "2")])
    found = {(r.as_of.year, r.physicalid): r.count_2015 for r in reports_as_of(spark.createDataFrame(rows, schema), lines).collect()}
    # The row that arrives as 2017 begins is not seen on that day.
    first, second = [1, 1, 0, 0, 0], [0, 0, 1, 0, 0]
    assert found == {(2016 + i, key): n for key, own in (("1", first), ("2", second)) for i, n in enumerate(own)}


def test_streamed_versions_survive_restarts_and_replays(spark, scratch):
    day = lambda n: dt.datetime(2016, 1, 1) + dt.timedelta(days=n)
    waves = [
        [("1", "a", None, "5", "s", "f", day(1)), ("2", "a", "NY", "5", "s", "f", day(400)), ("1", "b", "NY", None, "s", "f", day(2))],
        [("1", "c", None, None, None, "f", day(500)), ("2", "z", "NY", "5", "s", "f", day(3))],
        [("2", "b", None, "5", "s", "f", day(400)), ("3", "a", "NY", "5", "s", "f", day(1)), ("1", "a", None, "5", "s", "f", day(1))],
    ]
    table, arrivals = os.path.join(scratch, "table"), os.path.join(scratch, "arrivals")
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, TICKET_STREAM_SCHEMA).write.parquet(os.path.join(arrivals, f"arrival_{i}"))
        for checkpoint in ("own", f"again_{i}"):
            # A checkpoint without history replays everything that has arrived.
            stream = ticket_stream(spark, os.path.join(arrivals, "arrival_*"))
            ticket_version_stream(stream, table, os.path.join(scratch, checkpoint), merge_every=2)
        seen = spark.createDataFrame([r for w in waves[: i + 1] for r in w], TICKET_STREAM_SCHEMA)
        assert as_sorted(read_ticket_versions(spark, table)) == as_sorted(latest_ticket_versions(seen))


def test_merging_versions_costs_a_fixed_share_of_what_arrives(spark, scratch):
    table, counts, arrivals = (os.path.join(scratch, name) for name in ("table", "counts", "arrivals"))
    rows = [(str(i), "07/01/2015", "NY", str(i), "s", "f", dt.datetime(2016, 1, 1)) for i in range(8)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], TICKET_STREAM_SCHEMA).coalesce(1).write.parquet(os.path.join(arrivals, f"arrival_{i}"))
    stream = ticket_stream(spark, os.path.join(arrivals, "arrival_*"))
    ticket_version_stream(stream, table, os.path.join(scratch, "own"), merge_every=1)
    address_count_stream(stream, counts, os.path.join(scratch, "counted"), snapshot_every=1)
    # Written after 1, 2, 4 and 8 batches.
    assert spark.read.parquet(os.path.join(f"{table}_merged", "data", "*")).count() == 15
    assert spark.read.parquet(f"{counts}_snapshots").count() == 15
    assert {r.summons_number for r in read_ticket_versions(spark, table).collect()} == {r[0] for r in rows}
    assert read_address_counts(spark, counts).count() == 8

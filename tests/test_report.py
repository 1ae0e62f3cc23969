"""The yearly report end to end, its text form, and its failure on bad borough codes."""

from __future__ import annotations

import os

import pytest

from blockface.operators.report import segment_yearly_counts, sort_by_segment_id
from blockface.sources.report_text import read_report_text, write_report_text

from helpers import segments, tickets

# Made-up centerline records and tickets for the test.
SEGMENTS = [
    ("1", "Main Street", "MAIN ST", "1", "1", "99", "2", "98"),
    ("1", "Main Street", "MAIN ST", "1", "1", "99", "2", "98"),
    ("2", "Main Street", "MAIN ST", "1", "91", "199", "92", "198"),
    ("3", "Main Street", "MAIN ST", "3", "1", "99", "2", "98"),
    ("10", "37 Avenue", "37 AVENUE", "4", "12-01", "12-99", "12-00", "12-98"),
    ("11", "Quiet Lane", "QUIET LN", "5", "1", "99", "2", "98"),
    ("20", "Dock Road", "DOCK RD", "2", "1", "99", "", ""),
    ("30", "Elm Street", "ELM ST", "3", "1", "49", "2", "48"),
    ("30", "Elm Street", "ELM ST", "3", "41", "99", "42", "98"),
    ("40", "Main Street", "MAIN ST", "1", "", "", "", ""),
]
TICKETS = [
    ("01/05/2015", "NY", "5", "main street"),
    ("01/05/2015", "NY", "5", "main street"),
    ("01/05/2015", "NY", "5", "main street "),
    ("03/09/2016", "NY", "95", "Main St"),
    ("07/04/2017", "K", "500", "MAIN ST"),
    ("07/04/2017", "QN", "12-34", "37 avenue"),
    ("07/04/2017", "Q", "12-34", "37 avenue"),
    ("11/30/2018", "BX", "", "dock rd"),
    ("12/31/2019", "K", "45", "elm st"),
    ("01/01/2020", "NY", "5", "main street"),
]
EXPECTED_LINES = [
    "('1', 2, 1, 0, 0, 0)",
    "('10', 0, 0, 1, 0, 0)",
    "('11', 0, 0, 0, 0, 0)",
    "('2', 0, 1, 0, 0, 0)",
    "('20', 0, 0, 0, 1, 0)",
    "('3', 0, 0, 0, 0, 0)",
    "('30', 0, 0, 0, 0, 2)",
    "('40', 0, 0, 0, 0, 0)",
]


@pytest.fixture(scope="module")
def golden(spark):
    return segment_yearly_counts(tickets(spark, TICKETS), segments(spark, SEGMENTS))


def test_golden_report_rows_in_text_order(golden):
    rows = [tuple(r) for r in golden.collect()]
    assert [r[0] for r in rows] == ["1", "10", "11", "2", "20", "3", "30", "40"]
    assert rows[0] == ("1", 2, 1, 0, 0, 0)
    assert rows[6] == ("30", 0, 0, 0, 0, 2)


def test_golden_text_report(spark, golden, scratch):
    out = os.path.join(scratch, "report")
    write_report_text(golden, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [line.rstrip("\n") for f in parts for line in open(os.path.join(out, f), encoding="utf-8")]
    assert lines == EXPECTED_LINES
    back = [(r["pos"], r["value"]) for r in read_report_text(spark, out).orderBy("pos").collect()]
    assert back == list(enumerate(EXPECTED_LINES, start=1))


def test_writing_into_an_existing_folder_fails_and_keeps_it(golden, scratch):
    out = os.path.join(scratch, "taken")
    os.makedirs(out)
    marker = os.path.join(out, "keep.txt")
    with open(marker, "w", encoding="utf-8") as f:
        f.write("x")
    with pytest.raises(Exception):
        write_report_text(golden, out)
    assert os.listdir(out) == ["keep.txt"]


def test_positions_follow_text_order(golden):
    rows = [(r["pos"], r["physicalid"]) for r in sort_by_segment_id(golden).collect()]
    assert sorted(rows) == list(enumerate(["1", "10", "11", "2", "20", "3", "30", "40"], start=1))


def test_unknown_borough_code_fails_the_job(spark):
    bad = segments(spark, SEGMENTS + [("99", "Far Road", "FAR RD", "6", "", "", "", "")])
    with pytest.raises(Exception, match="unknown centerline borough code '6'"):
        segment_yearly_counts(tickets(spark, TICKETS), bad).collect()


def test_report_laws(spark, golden):
    doubled = segment_yearly_counts(tickets(spark, TICKETS * 2), segments(spark, SEGMENTS))
    assert [tuple([r[0]] + [2 * v for v in r[1:]]) for r in golden.collect()] == [tuple(r) for r in doubled.collect()]
    repeated = segment_yearly_counts(tickets(spark, TICKETS), segments(spark, SEGMENTS * 3))
    assert [tuple(r) for r in repeated.collect()] == [tuple(r) for r in golden.collect()]


def test_unknown_borough_code_can_drop_the_record(spark, golden):
    bad = segments(spark, SEGMENTS + [("99", "Far Road", "FAR RD", " 1", "1", "9", "2", "8")])
    lenient = segment_yearly_counts(tickets(spark, TICKETS), bad, strict=False)
    assert [tuple(r) for r in lenient.collect()] == [tuple(r) for r in golden.collect()]


def test_year_token_with_a_time_matches_but_counts_in_no_year(spark):
    from blockface.operators.matching import match_addresses
    from blockface.operators.segments import distinct_segment_aliases
    from blockface.operators.tickets import clean_ticket_records, count_by_address_year

    # Made-up ticket dated with a time after the year.
    t = tickets(spark, [("06/15/2016 12:00", "NY", "5", "MAIN ST")])
    s = segments(spark, SEGMENTS)
    counts = count_by_address_year(clean_ticket_records(t))
    assert match_addresses(counts, distinct_segment_aliases(s)).count() == 1
    assert all(sum(tuple(r)[1:]) == 0 for r in segment_yearly_counts(t, s).collect())

"""Year tokens and ticket cleaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from blockface.functions.dates import year_token
from blockface.operators.tickets import (
    clean_ticket_records,
    count_by_address_year,
    merge_address_counts,
    union_yearly_counts,
)

from helpers import tickets

# Made-up issue dates for the test: (issue_date, kept year token or None when dropped)
DATE_CASES = [
    ("01/01/2015", "2015"),
    ("12/31/2019", "2019"),
    ("12/31/2014", None),
    ("01/01/2020", None),
    ("02/29/2015", "2015"),
    ("//2017", "2017"),
    ("06/15/2016/x", "2016"),
    ("2016-06-15", None),
    ("", None),
    ("06/15/16", None),
    ("06/15/2019 12:00", None),
    ("06/15/2016 12:00", "2016 12:00"),
]


def test_year_window(spark):
    rows = [(d, "NY", "1", "A ST") for d, _ in DATE_CASES]
    kept = {r["year"] for r in clean_ticket_records(tickets(spark, rows)).collect()}
    assert kept == {y for _, y in DATE_CASES if y is not None}


def test_year_token_needs_three_parts(spark):
    df = spark.createDataFrame([("a/b",), ("a/b/c",), (None,)], "d STRING")
    assert [r[0] for r in df.select(year_token(F.col("d"))).collect()] == [None, "c", None]


def test_cleaning_keeps_texts_as_written(spark):
    # Made-up tickets for the test.
    rows = [
        ("01/05/2015", "NY", " 5 ", "main st "),
        ("01/05/2015", None, None, None),
        ("01/05/2015", "KINGS", "12-34", "Élan Ave"),
    ]
    got = [tuple(r) for r in clean_ticket_records(tickets(spark, rows)).collect()]
    assert got == [(" 5 ", "MAIN ST ", "NY", "2015"), ("", "", "", "2015"), ("12-34", "ÉLAN AVE", "KINGS", "2015")]


def test_repeated_tickets_all_count(spark):
    rows = [("01/05/2015", "NY", "5", "A ST")] * 3 + [("01/05/2016", "NY", "5", "A ST")]
    got = {(r["year"], r["n"]) for r in count_by_address_year(clean_ticket_records(tickets(spark, rows))).collect()}
    assert got == {("2015", 3), ("2016", 1)}


def test_per_file_counts_union_and_merge(spark):
    # Made-up tickets of two yearly files; one address appears in both.
    first = tickets(spark, [("01/05/2015", "NY", "5", "A ST"), ("01/05/2016", "NY", "5", "A ST")])
    second = tickets(spark, [("01/05/2015", "NY", "5", "A ST"), ("02/01/2017", "K", "9", "B ST")])
    per_file = [count_by_address_year(clean_ticket_records(t)) for t in (first, second)]
    appended = union_yearly_counts(per_file)
    assert appended.count() == 4
    merged = {tuple(r) for r in merge_address_counts(appended).collect()}
    assert merged == {("5", "A ST", "NY", "2015", 2), ("5", "A ST", "NY", "2016", 1), ("9", "B ST", "K", "2017", 1)}

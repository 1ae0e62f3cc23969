"""Hand-worked cases of county spellings, street spellings and tickets linked to segments."""

from __future__ import annotations

from helpers import aliases, as_set, as_sorted
from pyspark.sql import functions as F

from blockface.functions.spellings import suffix_form
from blockface.operators.coverage import county_alias_coverage, link_tickets, respelled_counts, street_variant_coverage
from blockface.operators.tickets import count_by_address_year

CLEAN = "house_number STRING, street STRING, county STRING, year STRING"
# Made-up segments of two boroughs.
NAMES = [
    ("MAIN ST", "K", "7", "1", "99", "2", "98"),
    ("MAIN ST", "K", "8", "51", "99", "52", "98"),
    ("OLD PARK BLVD", "K", "9", "1", "99", "2", "98"),
]


def test_tickets_under_another_county_spelling(spark):
    rows = [("5", "MAIN ST", c, "2016") for c in ("KINGS", "KINGS", " bk", "K", "NEWARK", "")]
    rows += [("55", "MAIN ST", "KINGS", "2017"), ("500", "MAIN ST", "KINGS", "2017"), ("5", "MAIN ST", "Q", "2016")]
    got = county_alias_coverage(respelled_counts(spark.createDataFrame(rows, CLEAN)), aliases(spark, NAMES))
    assert as_set(got.select("spelling", "county", "tickets", "would_match")) == {
        ("KINGS", "K", 4, 3),
        (" bk", "K", 1, 1),
        ("Q", "QN", 1, 0),
    }


def test_the_longest_suffix_is_respelled(spark):
    texts = {"OLDBOULEVARD": "OLDBLVD", "OLDPKWY": "OLDPKWY", "OLDWY": "OLDWAY", "STREET": "ST", "OLD": "OLD", "": ""}
    got = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", suffix_form(F.col("t")))
    assert dict(as_set(got)) == texts


def test_streets_missed_by_spaces_or_suffix(spark):
    streets = ["MAIN STREET", "MAIN  ST", "MAIN  ST", "MAINST ", "MAIN ST", "MAIN", "OLDPARK BOULEVARD", "", " "]
    rows = [("5", s, "K", "2016") for s in streets] + [("5", "MAIN STREET", "QN", "2016")]
    got = street_variant_coverage(spark.createDataFrame(rows, CLEAN), aliases(spark, NAMES))
    assert as_set(got) == {("MAIN ST", "K", 4, 3, 3), ("OLD PARK BLVD", "K", 1, 1, 0)}


def test_every_ticket_is_linked_once(spark):
    # Made-up tickets; the first two are equal, and null values stay null.
    rows = [("1", None, None, *a) for a in [("55", "MAIN ST", "K", "2016")] * 2]
    rows += [("2", "20", "0100P", "500", "MAIN ST", "K", "2016"), (None, "20", None, "5", "ELM ST", "K", "2016")]
    clean = spark.createDataFrame(rows, f"summons_number STRING, violation_code STRING, violation_time STRING, {CLEAN}")
    got = link_tickets(clean, count_by_address_year(clean), aliases(spark, NAMES + NAMES))
    assert as_sorted(got) == [
        ("1", None, None, "2016", "matched", ["7", "8"]),
        ("1", None, None, "2016", "matched", ["7", "8"]),
        ("2", "20", "0100P", "2016", "no_match", []),
        (None, "20", None, "2016", "unknown_street", []),
    ]

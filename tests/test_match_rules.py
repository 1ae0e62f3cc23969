"""The address-match rules, case by case.

Each case pairs one house number with one segment name row of the same street
and county; the expected rule and outcome follow the rule precedence none,
compound, parity, text.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blockface.operators.matching import (
    anti_join_unticketed,
    classify_houses,
    match_addresses,
    match_rule_summary,
    pair_rule,
    union_joined_unticketed,
)
from blockface.operators.segments import classify_segments

from helpers import aliases, counts

# Made-up house numbers and bounds for the test:
# (case, house, l_low, l_high, r_low, r_high, rule, matches)
CASES = [
    ("M01", "1", "1", "99", "2", "98", "parity", True),
    ("M02", "99", "1", "99", "2", "98", "parity", True),
    ("M03", "2", "1", "99", "2", "98", "parity", True),
    ("M04", "98", "1", "99", "2", "98", "parity", True),
    ("M05", "100", "1", "99", "2", "98", "parity", False),
    ("M06", "51", "201", "299", "2", "98", "parity", False),
    ("M07", "50", "1", "99", "200", "298", "parity", False),
    ("M08", "51", "2", "98", "1", "49", "parity", True),
    ("M09", "007", "1", "99", "2", "98", "parity", True),
    ("M10", " 12 ", "1", "99", "2", "98", "parity", True),
    ("M11", "+12", "1", "99", "2", "98", "parity", True),
    ("M12", "1_0", "201", "299", "8", "12", "parity", True),
    ("M13", "0", "0", "0", "0", "0", "parity", True),
    ("M14", "12A", "1", "99", "2", "98", "text", True),
    ("M15", "1200A", "101", "199", "102", "198", "text", True),
    ("M16", "12A", "9", "15", "8", "14", "text", False),
    ("M17", "50", "1", "99", "", "", "text", True),
    ("M18", "5000", "1", "99", "", "", "text", True),
    ("M19", "", "1", "99", "", "", "text", True),
    ("M20", "", "1", "99", "2", "98", "text", False),
    ("M21", "12.5", "9", "15", "8", "14", "text", False),
    ("M22", "12", "1", "20-99", "200", "298", "text", True),
    ("M23", "", "", "", "", "", "none", False),
    ("M24", "5", "", "99", "", "98", "none", False),
    ("M25", "12-34", "12-01", "12-99", "12-00", "12-98", "compound", True),
    ("M26", "12-35", "12-01", "12-99", "14-00", "14-98", "compound", True),
    ("M27", "13-34", "12-01", "12-99", "12-00", "12-98", "compound", False),
    ("M28", "12-34", "12-01", "12-99", "14-00", "14-98", "compound", False),
    ("M29", "11-80", "10-01", "12-49", "10-02", "12-50", "compound", False),
    ("M30", "11-20", "10-01", "12-49", "10-02", "12-50", "compound", True),
    ("M31", "12-A", "12-01", "12-99", "12-00", "12-98", "compound", True),
    ("M32", "12-", "12-01", "12-99", "12-00", "12-98", "compound", True),
    ("M33", "12-35A", "12-01", "12-99", "12-02", "12-98", "compound", False),
    ("M34", "A-12", "0-01", "0-99", "0-00", "0-98", "compound", False),
    ("M35", "12-34-5", "12-01", "12-99", "12-00", "12-98", "compound", False),
    ("M36", "0-0", "0-01", "0-99", "0-00", "0-98", "compound", False),
    ("M37", "-5", "1", "99", "2", "98", "compound", False),
    ("M38", "12", "12-01", "12-99", "12-00", "12-98", "compound", False),
    ("M39", "12-34", "1", "9999", "2", "9998", "compound", False),
    ("M40", "50", "12-01", "12-99", "2", "98", "compound", False),
    ("M41", "12-35", "12-01", "12-99", "", "", "compound", True),
    ("M42", "12-35", "12-01", "12-99", "12-00", "12-9X", "compound", False),
    ("M43", "12-35", "12-01", "1299", "12-00", "12-98", "compound", False),
    ("M44", "12-34", "12-01", "1299", "12-00", "12-98", "compound", True),
    ("M45", "12-35", "12-01", "12-99", "12-00", "12-9X-1", "compound", True),
    ("M46", "12-35", "12-01-1", "12-99", "12-00", "12-98", "compound", False),
]


@pytest.fixture(scope="module")
def all_cases(spark):
    """Every case on its own street, so one join decides them all."""
    c = counts(spark, [(h, case, "NY", "2015", 1) for case, h, *_ in CASES])
    a = aliases(spark, [(case, "NY", case, ll, lh, rl, rh) for case, _, ll, lh, rl, rh, _, _ in CASES])
    return c, a


def test_match_outcomes(all_cases):
    c, a = all_cases
    matched = {r["physicalid"]: r["rule"] for r in match_addresses(c, a).collect()}
    for case, *_, rule, hit in CASES:
        if hit:
            assert matched.get(case) == rule, case
        else:
            assert case not in matched, case


def test_deciding_rule_of_every_pair(all_cases):
    c, a = all_cases
    pairs = classify_houses(c).join(classify_segments(a), ["street", "county"])
    rules = {r[0]: r[1] for r in pairs.select("physicalid", pair_rule(F.col("h_kind"), F.col("s_kind"))).collect()}
    assert rules == {case: rule for case, *_, rule, _ in CASES}


def test_rule_summary_counts_every_pair_once(all_cases):
    c, a = all_cases
    want = Counter((rule, hit) for *_, rule, hit in CASES)
    got = {(r["rule"], r["matched"]): (r["pairs"], r["tickets"]) for r in match_rule_summary(c, a).collect()}
    assert got == {k: (v, v) for k, v in want.items()}


def test_a_pair_hitting_both_sides_matches_once(spark):
    c = counts(spark, [("1200A", "S", "NY", "2016", 2)])
    a = aliases(spark, [("S", "NY", "15", "101", "199", "102", "198")])
    assert match_addresses(c, a).count() == 1


def test_street_and_county_must_agree_exactly(spark):
    c = counts(spark, [("5", "MAIN ST", "Q", "2015", 1), ("5", "MAIN ST ", "NY", "2015", 1), ("5", "MAIN ST", "NY", "2015", 1)])
    a = aliases(spark, [("MAIN ST", "NY", "1", "1", "99", "2", "98"), ("MAIN ST", "QN", "2", "1", "99", "2", "98")])
    rows = match_addresses(c, a).collect()
    assert [(r["street"], r["county"], r["physicalid"]) for r in rows] == [("MAIN ST", "NY", "1")]


def test_unticketed_names_are_appended_like_a_left_join(spark):
    # Made-up streets: one ticketed, one with no ticket at all.
    c = counts(spark, [("5", "A ST", "NY", "2015", 2), ("7", "A ST", "NY", "2016", 1)])
    a = aliases(spark, [("A ST", "NY", "1", "1", "9", "2", "8"), ("B ST", "NY", "2", "1", "9", "2", "8")])
    got = sorted((tuple(r) for r in union_joined_unticketed(c, a).collect()), key=repr)
    left = a.join(c, ["street", "county"], "left").select(*union_joined_unticketed(c, a).columns)
    assert got == sorted((tuple(r) for r in left.collect()), key=repr)
    assert [tuple(r) for r in anti_join_unticketed(a, c).collect()] == [("B ST", "NY", "2", "1", "9", "2", "8")]

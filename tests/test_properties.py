"""Laws of the match and the report on generated rows, checked against a brute-force matcher."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blockface.operators.matching import (
    match_addresses,
    range_join_compound,
    range_join_parity,
    range_join_text,
)
from blockface.operators.report import segment_yearly_counts

from helpers import aliases, as_sorted, counts, segments, tickets

INTEGER = re.compile(r"^ *[+-]?[0-9]+(_[0-9]+)* *$")


def as_int(text: str):
    if INTEGER.match(text):
        value = int(text.replace("_", "").replace(" ", ""))
        if -(2**63) <= value < 2**63:
            return value
    return None


def brute_force_rule(house, ll, lh, rl, rh):
    """(rule, matched) of one pair, straight from the rule definitions."""
    if ll == "" and rl == "":
        return "none", False
    if "-" in house or "-" in ll or "-" in rl:
        def pair(text):
            parts = text.split("-")
            if len(parts) != 2:
                return None
            return parts

        h = (0, 0)
        if "-" in house:
            parts = house.split("-")
            if len(parts) == 2 and as_int(parts[0]) is not None:
                h = (as_int(parts[0]), as_int(parts[1]) if as_int(parts[1]) is not None else 0)
        corners = []
        for low, high in ((ll, lh), (rl, rh)):
            lo = pair(low) if "-" in low else None
            hi = pair(high) if lo is not None else None
            corners += (lo or ["0", "0"]) + (hi or ["0", "0"])
        values = [as_int(c) for c in corners]
        if any(v is None for v in values):
            values = [0] * 8
        left, right = values[:4], values[4:]
        if h == (0, 0):
            return "compound", False
        box = right if h[1] % 2 == 0 else left
        return "compound", box[0] <= h[0] <= box[2] and box[1] <= h[1] <= box[3]
    values = [as_int(v) for v in (house, ll, lh, rl, rh)]
    if all(v is not None for v in values):
        h, a, b, c, d = values
        return "parity", (c <= h <= d) if h % 2 == 0 else (a <= h <= b)
    hit = (ll <= house <= lh) or (rl <= house <= rh)
    return "text", hit


# Made-up values, drawn to hit every rule: plain, padded, hyphenated, lettered and blank texts.
TEXTS = st.sampled_from(
    ["", "0", "1", "2", "7", "12", "13", "50", "98", "99", "101", "1_0", " 12 ", "+5", "-5", "12A", "9X",
     "12-", "12-01", "12-34", "12-35", "12-99", "13-02", "A-1", "1-2-3", "007", "5000"]
)
PAIRS = st.lists(st.tuples(TEXTS, TEXTS, TEXTS, TEXTS, TEXTS), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PAIRS)
def test_match_equals_brute_force(spark, pairs):
    c = counts(spark, [(h, f"S{i}", "NY", "2016", 1) for i, (h, *_) in enumerate(pairs)])
    a = aliases(spark, [(f"S{i}", "NY", str(i), ll, lh, rl, rh) for i, (_, ll, lh, rl, rh) in enumerate(pairs)])
    got = {int(r["physicalid"]): r["rule"] for r in match_addresses(c, a).collect()}
    want = {}
    for i, p in enumerate(pairs):
        rule, hit = brute_force_rule(*p)
        if hit:
            want[i] = rule
    assert got == want


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PAIRS)
def test_rule_joins_add_up_to_the_match(spark, pairs):
    c = counts(spark, [(h, "S", "NY", "2016", 1) for h, *_ in pairs])
    a = aliases(spark, [("S", "NY", str(i), ll, lh, rl, rh) for i, (_, ll, lh, rl, rh) in enumerate(pairs)])
    whole = as_sorted(match_addresses(c, a).drop("rule"))
    parts = (
        range_join_compound(c, a).unionByName(range_join_parity(c, a)).unionByName(range_join_text(c, a))
    )
    assert as_sorted(parts) == whole


def test_partitioning_does_not_matter(spark):
    rows = [("01/0%d/2015" % (i % 9 + 1), "NY", str(i % 120), "MAIN ST") for i in range(400)]
    segs = [(str(i), "Main St", "MAIN ST", "1", str(i * 10 + 1), str(i * 10 + 9), str(i * 10), str(i * 10 + 8)) for i in range(12)]
    base = [tuple(r) for r in segment_yearly_counts(tickets(spark, rows), segments(spark, segs)).collect()]
    spread = segment_yearly_counts(tickets(spark, rows).repartition(7), segments(spark, segs).repartition(3))
    assert [tuple(r) for r in spread.collect()] == base


def test_bucket_edges_wide_ranges_and_negative_numbers(spark):
    houses = ["-3", "-100", "-101", "0", "99", "100", "101", "150", "199", "200", "4999", "5000", "9223372036854775807"]
    sides = [
        ("-201", "-1", "-200", "0"),
        ("1", "9999", "0", "9998"),
        ("101", "199", "100", "198"),
        ("99", "101", "100", "100"),
        ("1", "9223372036854775807", "0", "9223372036854775806"),
        ("4901", "5099", "4900", "5098"),
    ]
    pairs = [(h, *b) for h in houses for b in sides]
    c = counts(spark, [(h, "S", "NY", "2017", 1) for h in houses])
    a = aliases(spark, [("S", "NY", str(i), *b) for i, b in enumerate(sides)])
    got = {(r["house_number"], int(r["physicalid"])) for r in match_addresses(c, a).collect()}
    want = {(p[0], i) for p in pairs for i, b in enumerate(sides) if p[1:] == b and brute_force_rule(*p)[1]}
    assert got == want


def test_compound_boxes_narrow_and_wide(spark):
    houses = ["12-34", "12-35", "15-02", "19-99", "30-01", "-3", "0-5", "12-"]
    sides = [
        ("12-01", "12-99", "12-00", "12-98"),
        ("10-01", "19-99", "10-00", "19-98"),
        ("1-01", "40-99", "1-00", "40-98"),
        ("0-1", "0-9", "0-0", "0-8"),
    ]
    pairs = [(h, *b) for h in houses for b in sides]
    c = counts(spark, [(h, "S", "QN", "2018", 1) for h in houses])
    a = aliases(spark, [("S", "QN", str(i), *b) for i, b in enumerate(sides)])
    got = {(r["house_number"], int(r["physicalid"])) for r in match_addresses(c, a).collect()}
    want = {(p[0], i) for p in pairs for i, b in enumerate(sides) if p[1:] == b and brute_force_rule(*p)[1]}
    assert got == want and want


def test_text_buckets_by_first_character(spark):
    # Made-up house texts and bounds aimed at the text rule's first-character buckets.
    houses = ["", "12A", "9X", "A1", "Z", "É5", "ÉA", " 12", "+7", "007", "5000", "99", "~"]
    sides = [
        ("1", "99", "", ""),
        ("", "99", "2", "98"),
        ("A", "Z", "", ""),
        ("Á", "Ë", "1", "9"),
        ("9", "1", "", ""),
        ("1", "~", "", "5"),
        ("12", "12B", "", ""),
    ]
    pairs = [(h, *b) for h in houses for b in sides]
    c = counts(spark, [(h, "S", "BX", "2019", 1) for h in houses])
    a = aliases(spark, [("S", "BX", str(i), *b) for i, b in enumerate(sides)])
    got = {(r["house_number"], int(r["physicalid"])) for r in match_addresses(c, a).collect()}
    want = {(p[0], i) for p in pairs for i, b in enumerate(sides) if p[1:] == b and brute_force_rule(*p)[1]}
    assert got == want and want

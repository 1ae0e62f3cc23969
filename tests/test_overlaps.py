"""Overlapping ranges against listing every house number of every range."""

from __future__ import annotations

import random
from itertools import combinations

from blockface.operators.overlaps import overlapping_ranges

from helpers import aliases, as_set


def numbers(low, high, odd):
    """House numbers of one side, or none for bounds that make no range."""
    lows, highs = low.split("-"), high.split("-")
    if len(lows) != len(highs) or len(lows) > 2 or not all(p.strip().isdigit() for p in lows + highs):
        return set()
    spans = [range(int(a), int(b) + 1) for a, b in zip(lows, highs)]
    last = [n for n in spans[-1] if n % 2 == odd]
    return {(n,) for n in last} if len(spans) == 1 else {(m, n) for m in spans[0] for n in last} - {(0, 0)}


def every_pair(rows):
    sides = {}
    for street, county, key, *bounds in rows:
        for side, low, high in (("left", *bounds[:2]), ("right", *bounds[2:])):
            sides.setdefault((street, county, side), {}).setdefault(key, []).append(numbers(low, high, side == "left"))
    return {
        (*place, *sorted(pair))
        for place, own in sides.items()
        for pair in combinations(own, 2)
        if any(a & b for a in own[pair[0]] for b in own[pair[1]])
    }


def test_overlaps_equal_listing_all_numbers(spark):
    rnd = random.Random(11)

    def bounds():
        kind = rnd.random()
        if kind < 0.45:
            low = rnd.randint(0, 60)
            return str(low), str(low + rnd.choice([-1, 0, 1, 2, 9, 40]))
        if kind < 0.9:
            major, minor = rnd.randint(0, 4), rnd.randint(0, 9)
            return f"{major}-{minor}", f"{major + rnd.choice([0, 0, 1, 3])}-{minor + rnd.choice([-1, 0, 1, 5])}"
        return rnd.choice([("", ""), ("5", "5-9"), ("1-2-3", "1-2-9"), ("3A", "9"), (" 7", "012"), ("0", "0"), ("0-0", "0-0")])

    rows = [(rnd.choice("AB"), rnd.choice(["NY", "K"]), str(rnd.randint(1, 60)), *bounds(), *bounds()) for _ in range(220)]
    expected = every_pair(rows)
    assert len(expected) > 100
    assert as_set(overlapping_ranges(aliases(spark, rows))) == expected


def test_extreme_bounds_and_no_rows(spark):
    assert overlapping_ranges(aliases(spark, [])).collect() == []
    top = str(2**63 - 1)
    rows = [("A", "NY", "1", "1", top, "", ""), ("A", "NY", "2", top, top, top, top), ("A", "NY", "3", "7", "7", f"{top}-1", f"{top}-9")]
    assert as_set(overlapping_ranges(aliases(spark, rows))) == {("A", "NY", "left", "1", "2"), ("A", "NY", "left", "1", "3")}


def test_wide_range_meets_each_neighbour_once(spark):
    """A street of many blocks under one long range makes one joined row per true pair."""
    rows = [("A", "NY", str(i), str(20 * i + 1), str(20 * i + 19), "", "") for i in range(300)]
    found = overlapping_ranges(aliases(spark, [*rows, ("A", "NY", "all", "0", "9999", "", "")]))
    assert as_set(found) == {("A", "NY", "left", *sorted((str(i), "all"))) for i in range(300)}

"""Street suggestions against comparing every ticketed street with every name."""

from __future__ import annotations

import os
import random
from functools import lru_cache

from blockface.operators.street_names import suggest_street_names
from blockface.plans import coverage, inputs

from helpers import as_set


@lru_cache(None)
def edits(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))


def compare_all(ticketed, names):
    found = set()
    for street, county, n in ticketed:
        known = {s for s, c in names if c == county and s.strip(" ")}
        if street.strip(" ") and street not in known:
            near = min(((edits(street, s), s.encode()) for s in known if abs(len(s) - len(street)) < 3), default=(9,))
            if near[0] <= 2:
                found.add((street, county, near[1].decode(), near[0], n))
    return found


def test_suggestions_equal_comparing_all(spark):
    rnd = random.Random(2)
    letters = "AB É𝔸"
    word = lambda: "".join(rnd.choice(letters) for _ in range(rnd.randint(0, 7)))
    names = [(word(), rnd.choice(["NY", "K"])) for _ in range(60)] * 2
    ticketed = sorted({(word(), rnd.choice(["NY", "K", "QN"])) for _ in range(250)})
    ticketed = [(*key, i) for i, key in enumerate([*ticketed, ("X" * 500, "NY")])]
    found = suggest_street_names(
        spark.createDataFrame(ticketed, "street string, county string, tickets long"),
        spark.createDataFrame(names, "street string, county string"),
    )
    expected = compare_all(ticketed, set(names))
    assert len(expected) > 50 and as_set(found) == expected


def test_misspelled_streets_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = as_set(coverage.suggest_street_names(spark, folder))
    names = as_set(inputs.aliases(spark, folder).select("street", "county"))
    assert found and not {(r[0], r[1]) for r in found} & names
    assert all((r[2], r[1]) in names and edits(r[0], r[2]) == r[3] for r in found)

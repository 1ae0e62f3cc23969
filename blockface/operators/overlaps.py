"""Segments of one street whose house-number ranges overlap on the same side.

Two ranges overlap exactly when one of them holds the other's first number.  That turns
the comparison of ranges into an equi-join: a range is covered by *blocks*, aligned runs
of 1, 2, 4, 8 ... numbers, and a number lies in one block of each length.  A range and a
number inside it have exactly one block in common, so the join makes no pair that does
not overlap, however many segments a street has.

A hyphenated range is a box of first and second parts, covered in both directions; of two
boxes that overlap, either one holds the other's corner or they cross.  Only odd numbers
count on the left and even ones on the right, so each side numbers its own without gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockface.functions.addresses import hyphen_parts
from blockface.functions.numbers import integer_value
from blockface.session import checkpoint_dir

SIDES = {"left": ("l_low_hn", "l_high_hn"), "right": ("r_low_hn", "r_high_hn")}
RANGE = ("x_low", "x_high", "y_low", "y_high")
# House numbers beyond this do not make a range.
LARGEST = 1 << 62


def _side_range(side: str, low: Column, high: Column) -> Column:
    """The range of one side: ``x`` and, for hyphenated bounds, second parts ``y``; null parts for no range."""
    low_parts, high_parts = hyphen_parts(low), hyphen_parts(high)
    hyphenated = (F.size(low_parts) == 2) & (F.size(high_parts) == 2)
    plain = (F.size(low_parts) == 1) & (F.size(high_parts) == 1)
    last = F.when(hyphenated | plain, integer_value(F.element_at(low_parts, -1)))
    final = F.when(hyphenated | plain, integer_value(F.element_at(high_parts, -1)))
    # Places of the first and last number that counts among all numbers of its side.
    if side == "left":
        first_place, last_place = F.shiftright(last, 1), F.shiftright(final - 1, 1)
    else:
        first_place, last_place = F.shiftright(last, 1) + last.bitwiseAND(F.lit(1)), F.shiftright(final, 1)
    zero = F.lit(0).cast("bigint")
    pick = lambda first_part, own: F.when(hyphenated, first_part).otherwise(own)
    values = (
        pick(integer_value(F.get(low_parts, 0)), first_place),
        pick(F.least(integer_value(F.get(high_parts, 0)), F.lit(LARGEST)), last_place),
        pick(first_place, zero),
        pick(last_place, zero),
    )
    return F.struct(
        F.lit(side).alias("side"), hyphenated.alias("hyphenated"), *[v.alias(n) for v, n in zip(values, RANGE)]
    )


def segment_side_ranges(aliases: DataFrame) -> DataFrame:
    """The different ranges of each street, county and segment id, by side."""
    sides = F.array(*[_side_range(side, F.col(low), F.col(high)) for side, (low, high) in SIDES.items()])
    rows = aliases.select("street", "county", "physicalid", F.explode(sides).alias("of"))
    return (
        rows.select("street", "county", "physicalid", "of.*")
        .where("x_low <= x_high and y_low <= y_high")
        .distinct()
    )


def _covering_blocks(low: str, high: str, longest: int) -> Column:
    """The fewest blocks (exponent of the length, place) that together are ``low`` to ``high``."""
    first, after = f"-(shiftright(-{low}, k))", f"shiftright({high} + 1, k)"
    block = lambda n, place: f"if({first} < {after} and {n} & 1 = 1, struct(k, {place} as at), null)"
    both = f"array({block(first, first)}, {block(after, after + ' - 1')})"
    return F.expr(f"array_compact(flatten(transform(sequence(0, {longest}), k -> {both})))")


def _blocks_around(number: str, longest: int) -> Column:
    """The block of each length that holds ``number``."""
    return F.expr(f"transform(sequence(0, {longest}), k -> struct(k, shiftright({number}, k) as at))")


def overlapping_ranges(aliases: DataFrame) -> DataFrame:
    """street, county, side and each pair of different ids that share a house number there.

    ``physicalid_a`` comes before ``physicalid_b`` in binary text order.  The number 0-0
    belongs to no range.
    """
    checkpoint_dir(aliases.sparkSession)
    ranges = segment_side_ranges(aliases).checkpoint(eager=True)
    # No number above the highest start needs a block.
    top = ranges.agg(F.max("x_low").alias("x"), F.max("y_low").alias("y")).first()
    clipped = ranges.withColumns(
        {"x_end": F.least("x_high", F.lit(top["x"] or 0)), "y_end": F.least("y_high", F.lit(top["y"] or 0))}
    )
    longest = {d: int(top[d] or 0).bit_length() for d in "xy"}
    covers = {d: _covering_blocks(f"{d}_low", f"{d}_end", longest[d]) for d in "xy"}
    points = {d: _blocks_around(f"{d}_low", longest[d]) for d in "xy"}
    one = F.expr("array(struct(0 as k, 0L as at))")

    def listed(x: Column, y: Column, crossed: Column, y_crossed: Column, name: str) -> DataFrame:
        """Ranges under pairs of blocks, for corners held (way 0) and for crossing boxes (way 1)."""
        ways = [
            F.struct(F.lit(0).alias("way"), x.alias("x"), F.when(F.col("hyphenated"), y).otherwise(one).alias("y")),
            F.when(F.col("hyphenated"), F.struct(F.lit(1).alias("way"), crossed.alias("x"), y_crossed.alias("y"))),
        ]
        rows = clipped.withColumn("list", F.explode(F.array_compact(F.array(*ways))))
        rows = rows.withColumn("x", F.explode("list.x")).withColumn("y", F.explode("list.y"))
        own = F.struct("physicalid", *RANGE).alias(name)
        return rows.select("street", "county", "side", "hyphenated", "list.way", "x", "y", own)

    holders = listed(covers["x"], covers["y"], covers["x"], points["y"], "a")
    held = listed(points["x"], points["y"], points["x"], covers["y"], "b")
    pairs = holders.join(held, ["street", "county", "side", "hyphenated", "way", "x", "y"]).where(
        "a.physicalid <> b.physicalid"
    )
    only_zero = (
        F.col("hyphenated")
        & (F.col("side") == "right")
        & (F.least("a.x_high", "b.x_high") == 0)
        & (F.least("a.y_high", "b.y_high") == 0)
    )
    return pairs.where(~only_zero).select(
        "street",
        "county",
        "side",
        F.least("a.physicalid", "b.physicalid").alias("physicalid_a"),
        F.greatest("a.physicalid", "b.physicalid").alias("physicalid_b"),
    ).distinct()

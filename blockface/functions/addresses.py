"""House-number and range-bound forms used by the address-range match.

A ticket's house number is read three ways:

* compound - it contains '-'.  Split on every '-'; with exactly two parts it
  reads as (major, minor) = (first, second) when both are integers, or
  (first, 0) when only the first is.  Any other compound value, three parts
  included, reads as (0, 0), which never matches.
* integer  - no '-' and the whole text reads as an integer ('plain').
* other    - anything else, blank included; such values match by text order.

A segment side (left = odd numbers, right = even numbers) is compound when
its low bound contains '-'.  Its box corners are then the two parts of the low
bound and, when the high bound also splits into exactly two parts, those parts,
else (0, 0).  A side that is not compound has the all-zero box.  If any of the
eight corner parts of a segment is not an integer, all eight become 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockface.functions.numbers import integer_value

HOUSE_COMPOUND = "compound"
HOUSE_INTEGER = "integer"
HOUSE_OTHER = "other"


def hyphen_parts(col: Column) -> Column:
    """``col`` split on every '-', empty parts kept."""
    return F.split(col, "-", -1)


def house_forms(house: Column) -> dict[str, Column]:
    """Derived forms of a (non-null) house number text.

    Keys: is_compound, n_parts, part_1, part_2, plain, major, minor, is_even,
    kind.  ``plain`` is null for compound values; ``major``/``minor`` are null
    for values without '-'.
    """
    is_compound = house.contains("-")
    parts = hyphen_parts(house)
    part_1 = F.get(parts, 0)
    part_2 = F.get(parts, 1)
    two_parts = F.size(parts) == 2
    first = integer_value(part_1)
    second = integer_value(part_2)
    major = F.when(is_compound, F.when(two_parts & first.isNotNull(), first).otherwise(F.lit(0).cast("bigint")))
    minor = F.when(
        is_compound,
        F.when(two_parts & first.isNotNull(), F.coalesce(second, F.lit(0).cast("bigint"))).otherwise(
            F.lit(0).cast("bigint")
        ),
    )
    plain = F.when(~is_compound, integer_value(house))
    is_even = F.when(is_compound, F.pmod(minor, F.lit(2)) == 0).otherwise(F.pmod(plain, F.lit(2)) == 0)
    kind = (
        F.when(is_compound, F.lit(HOUSE_COMPOUND))
        .when(plain.isNotNull(), F.lit(HOUSE_INTEGER))
        .otherwise(F.lit(HOUSE_OTHER))
    )
    return {
        "is_compound": is_compound,
        "n_parts": F.size(parts),
        "part_1": part_1,
        "part_2": part_2,
        "plain": plain,
        "major": major,
        "minor": minor,
        "is_even": is_even,
        "kind": kind,
    }


def side_part_texts(low: Column, high: Column) -> list[Column]:
    """Corner texts (low_1, low_2, high_1, high_2) of one side's compound box."""
    compound = low.contains("-")
    low_parts = hyphen_parts(low)
    high_parts = hyphen_parts(high)
    low_ok = compound & (F.size(low_parts) == 2)
    high_ok = low_ok & (F.size(high_parts) == 2)
    zero = F.lit("0")
    return [
        F.when(low_ok, F.get(low_parts, 0)).otherwise(zero),
        F.when(low_ok, F.get(low_parts, 1)).otherwise(zero),
        F.when(high_ok, F.get(high_parts, 0)).otherwise(zero),
        F.when(high_ok, F.get(high_parts, 1)).otherwise(zero),
    ]


# Output names of the eight compound corners, left side then right side.
CORNER_COLUMNS = (
    "l_low_major",
    "l_low_minor",
    "l_high_major",
    "l_high_minor",
    "r_low_major",
    "r_low_minor",
    "r_high_major",
    "r_high_minor",
)

PLAIN_BOUND_COLUMNS = ("l_low_plain", "l_high_plain", "r_low_plain", "r_high_plain")


def corner_texts(l_low: Column, l_high: Column, r_low: Column, r_high: Column) -> dict[str, Column]:
    """Corner texts of both sides, keyed by the names in ``CORNER_COLUMNS``."""
    texts = side_part_texts(l_low, l_high) + side_part_texts(r_low, r_high)
    return dict(zip(CORNER_COLUMNS, texts))


def corner_values(texts: dict[str, Column]) -> dict[str, Column]:
    """Integer corners; one corner that is not an integer zeroes all eight."""
    values = {name: integer_value(col) for name, col in texts.items()}
    return zero_unless_all_integer(values)


def zero_unless_all_integer(values: dict[str, Column]) -> dict[str, Column]:
    """The parsed corners, or all zeros when any of them is null."""
    all_ok = None
    for col in values.values():
        all_ok = col.isNotNull() if all_ok is None else (all_ok & col.isNotNull())
    zero = F.lit(0).cast("bigint")
    return {name: F.when(all_ok, col).otherwise(zero) for name, col in values.items()}


def bound_forms(l_low: Column, l_high: Column, r_low: Column, r_high: Column) -> dict[str, Column]:
    """Plain integer bounds and compound corners of a segment's four (non-null) bounds."""
    forms = {
        "l_low_plain": integer_value(l_low),
        "l_high_plain": integer_value(l_high),
        "r_low_plain": integer_value(r_low),
        "r_high_plain": integer_value(r_high),
    }
    forms.update(corner_values(corner_texts(l_low, l_high, r_low, r_high)))
    return forms

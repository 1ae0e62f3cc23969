"""Other spellings of counties and street suffixes found on tickets."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket county code -> its spellings on tickets, upper-cased and without outer spaces.
COUNTY_SPELLINGS = {
    "NY": ("NY", "MN", "NEW Y"),
    "BX": ("BX", "BRONX", "BRNX"),
    "K": ("K", "BK", "KING", "KINGS"),
    "QN": ("QN", "Q", "QNS", "QUEEN"),
    "ST": ("ST", "R", "RICH", "RICHM"),
}

# Spellings of each street suffix; the first one stands for all.
STREET_SUFFIXES = (
    ("ST", "STR", "STREET"),
    ("AVE", "AV", "AVENUE"),
    ("PL", "PLACE"),
    ("RD", "ROAD"),
    ("BLVD", "BOUL", "BOULEVARD"),
    ("LN", "LANE"),
    ("CT", "COURT"),
    ("DR", "DRV", "DRIVE"),
    ("TER", "TERR", "TERRACE"),
    ("PKWY", "PKY", "PARKWAY"),
    ("SQ", "SQR", "SQUARE"),
    ("WAY", "WY"),
)


def _lookup(values: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(values.items())])


def county_of_spelling(county: Column) -> Column:
    """The county code that a text spells, or null."""
    codes = {spelling: code for code, own in COUNTY_SPELLINGS.items() for spelling in own}
    return F.try_element_at(_lookup(codes), F.upper(F.trim(county)))


def without_spaces(street: Column) -> Column:
    return F.replace(street, F.lit(" "), F.lit(""))


def suffix_form(bare: Column) -> Column:
    """A street without spaces, with its suffix in the spelling that stands for all.

    The search finds the leftmost match, which is the longest suffix.
    """
    firsts = {spelling: group[0] for group in STREET_SUFFIXES for spelling in group}
    suffix = F.regexp_extract(bare, rf"(?:{'|'.join(firsts)})\z", 0)
    stem = F.substring(bare, F.lit(1), F.length(bare) - F.length(suffix))
    return F.concat(stem, F.coalesce(F.try_element_at(_lookup(firsts), suffix), F.lit("")))

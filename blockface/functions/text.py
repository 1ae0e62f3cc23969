"""Text handling shared by tickets and centerline records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_if_null(col: Column | str) -> Column:
    """Read a missing value as the empty string; the source files have no nulls."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def street_key(col: Column | str) -> Column:
    """The join form of a street name: upper-cased by Unicode rules, never trimmed.

    Spaces, suffix spellings and abbreviations are kept as written, so
    'Main St ' and 'MAIN ST' stay different streets.
    """
    return F.upper(blank_if_null(col))

"""Integer reading of house numbers and range bounds.

A text reads as an integer when it is optional spaces, an optional sign, ASCII
digits with single underscores allowed between digits, and optional spaces, and
its value fits a signed 64-bit integer.  The blank text is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an integer text: padding spaces, sign, digit groups joined by single underscores.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+(_[0-9]+)* *\z"


def integer_value(col: Column) -> Column:
    """BIGINT value of ``col`` when it reads as an integer, else null."""
    digits = F.regexp_replace(col, "[ _]", "")
    return F.when(col.rlike(INTEGER_PATTERN), digits.try_cast("bigint"))


def is_integer(col: Column) -> Column:
    """True when ``col`` reads as an integer; false for null and blank."""
    return F.coalesce(integer_value(col).isNotNull(), F.lit(False))

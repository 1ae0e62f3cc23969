"""Issue-date year tokens.

The year of a ticket is the third '/'-separated part of its issue date, taken
as text.  Dates are never parsed, so impossible dates such as 02/29/2015 keep
their year, and extra parts are ignored.  The file a ticket came from plays no
part: late tickets count in the year written on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockface.functions.text import blank_if_null


def date_parts(issue_date: Column) -> Column:
    """The issue date split on every '/', empty parts kept."""
    return F.split(blank_if_null(issue_date), "/", -1)


def year_token(issue_date: Column) -> Column:
    """Third '/' part of the date, or null when the date has fewer than three."""
    parts = date_parts(issue_date)
    return F.when(F.size(parts) >= 3, F.get(parts, 2))

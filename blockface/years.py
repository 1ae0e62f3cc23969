"""The report's year window.

Tickets are kept when their issue-date year token lies between the first and
last of these years, compared as text, and the report has one count column per
year.
"""

# Report years, first to last; the year filter compares tokens to these as text.
REPORT_YEARS = ("2015", "2016", "2017", "2018", "2019")

FIRST_YEAR = REPORT_YEARS[0]
LAST_YEAR = REPORT_YEARS[-1]


def count_column(year: str) -> str:
    """Name of the report column that holds the counts of ``year``."""
    return f"count_{year}"


COUNT_COLUMNS = tuple(count_column(y) for y in REPORT_YEARS)

"""Building blocks of the SQL that states what each job returns.

These queries run in DuckDB over the same tables, registered as views
under their table names.  They are written the plain way - one join of every
address count with every segment name row of its street, decided by a CASE -
so they check the Spark plans, which split the match by rule instead.
"""

from __future__ import annotations

YEARS = ("2015", "2016", "2017", "2018", "2019")


def integer_sql(x: str) -> str:
    """SQL value of text ``x`` when it reads as an integer, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+(_[0-9]+)* *') "
        f"THEN TRY_CAST(replace(replace({x}, ' ', ''), '_', '') AS BIGINT) END)"
    )


def year_sql(date: str) -> str:
    """Year token of a (non-null) issue date: third '/' part, NULL with fewer."""
    return f"(CASE WHEN len(string_split({date}, '/')) >= 3 THEN string_split({date}, '/')[3] END)"


BOROUGH_SQL = (
    "CASE borocode WHEN '1' THEN 'NY' WHEN '2' THEN 'BX' WHEN '3' THEN 'K' "
    "WHEN '4' THEN 'QN' WHEN '5' THEN 'ST' "
    "ELSE error('unknown centerline borough code ' || coalesce(borocode, 'null')) END"
)

# Tickets in the report window: house_number, street, county, year (+ source_file).
CLEAN_CTE = f"""
clean AS (
  SELECT coalesce(house_number, '') AS house_number,
         upper(coalesce(street_name, '')) AS street,
         coalesce(violation_county, '') AS county,
         {year_sql("coalesce(issue_date, '')")} AS year,
         source_file
  FROM tickets
  WHERE {year_sql("coalesce(issue_date, '')")} BETWEEN '2015' AND '2019'
)"""

COUNTS_CTE = """
counts AS (
  SELECT house_number, street, county, year, count(*)::BIGINT AS n
  FROM clean GROUP BY house_number, street, county, year
)"""

# Segment records with blank-for-null fields and the decoded county.
SEG_CTE = f"""
seg AS (
  SELECT coalesce(physicalid, '') AS physicalid,
         upper(coalesce(full_stree, '')) AS full_name,
         upper(coalesce(st_label, '')) AS label,
         {BOROUGH_SQL} AS county,
         coalesce(l_low_hn, '') AS l_low_hn, coalesce(l_high_hn, '') AS l_high_hn,
         coalesce(r_low_hn, '') AS r_low_hn, coalesce(r_high_hn, '') AS r_high_hn
  FROM segments
)"""

NAMED_CTE = """
named AS (
  SELECT full_name AS street, county, physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn FROM seg
  UNION ALL
  SELECT label AS street, county, physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn FROM seg
  WHERE physicalid <> full_name
)"""

ALIASES_CTE = """
aliases AS (SELECT DISTINCT street, county, physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn FROM named)"""


def house_columns_sql(h: str) -> str:
    """h_kind, h_plain, h_major, h_minor of house text ``h``."""
    parts = f"string_split({h}, '-')"
    first = integer_sql(f"{parts}[1]")
    second = integer_sql(f"{parts}[2]")
    return f"""
    CASE WHEN contains({h}, '-') THEN 'compound'
         WHEN {integer_sql(h)} IS NOT NULL THEN 'integer' ELSE 'other' END AS h_kind,
    CASE WHEN NOT contains({h}, '-') THEN {integer_sql(h)} END AS h_plain,
    CASE WHEN contains({h}, '-') THEN
      CASE WHEN len({parts}) = 2 AND {first} IS NOT NULL THEN {first} ELSE 0 END END AS h_major,
    CASE WHEN contains({h}, '-') THEN
      CASE WHEN len({parts}) = 2 AND {first} IS NOT NULL THEN coalesce({second}, 0) ELSE 0 END END AS h_minor"""


def _side_texts(low: str, high: str) -> list[str]:
    lp = f"string_split({low}, '-')"
    hp = f"string_split({high}, '-')"
    low_ok = f"(contains({low}, '-') AND len({lp}) = 2)"
    high_ok = f"({low_ok} AND len({hp}) = 2)"
    return [
        f"(CASE WHEN {low_ok} THEN {lp}[1] ELSE '0' END)",
        f"(CASE WHEN {low_ok} THEN {lp}[2] ELSE '0' END)",
        f"(CASE WHEN {high_ok} THEN {hp}[1] ELSE '0' END)",
        f"(CASE WHEN {high_ok} THEN {hp}[2] ELSE '0' END)",
    ]


CORNERS = (
    "l_low_major",
    "l_low_minor",
    "l_high_major",
    "l_high_minor",
    "r_low_major",
    "r_low_minor",
    "r_high_major",
    "r_high_minor",
)


def bound_columns_sql(l_low: str, l_high: str, r_low: str, r_high: str) -> str:
    """Plain bounds and compound corners of four (non-null) bound texts."""
    texts = _side_texts(l_low, l_high) + _side_texts(r_low, r_high)
    ok = " AND ".join(f"{integer_sql(t)} IS NOT NULL" for t in texts)
    corners = ",\n    ".join(
        f"(CASE WHEN {ok} THEN {integer_sql(t)} ELSE 0 END)::BIGINT AS {name}" for t, name in zip(texts, CORNERS)
    )
    return f"""
    {integer_sql(l_low)} AS l_low_plain, {integer_sql(l_high)} AS l_high_plain,
    {integer_sql(r_low)} AS r_low_plain, {integer_sql(r_high)} AS r_high_plain,
    {corners}"""


SEGMENT_KIND_SQL = f"""
    CASE WHEN l_low_hn = '' AND r_low_hn = '' THEN 'none'
         WHEN contains(l_low_hn, '-') OR contains(r_low_hn, '-') THEN 'compound'
         WHEN {integer_sql('l_low_hn')} IS NOT NULL AND {integer_sql('l_high_hn')} IS NOT NULL
          AND {integer_sql('r_low_hn')} IS NOT NULL AND {integer_sql('r_high_hn')} IS NOT NULL THEN 'integer'
         ELSE 'other' END"""

HOUSES_CTE = f"""
houses AS (SELECT *, {house_columns_sql('house_number')} FROM counts)"""

SEGS_CTE = f"""
segs AS (
  SELECT *, {SEGMENT_KIND_SQL} AS s_kind,
  {bound_columns_sql('l_low_hn', 'l_high_hn', 'r_low_hn', 'r_high_hn')}
  FROM aliases
)"""

RULE_SQL = """
    CASE WHEN s_kind = 'none' THEN 'none'
         WHEN h_kind = 'compound' OR s_kind = 'compound' THEN 'compound'
         WHEN h_kind = 'integer' AND s_kind = 'integer' THEN 'parity'
         ELSE 'text' END"""

MATCHED_SQL = """
    CASE WHEN s_kind = 'none' THEN false
         WHEN h_kind = 'compound' OR s_kind = 'compound' THEN
           coalesce(h_kind = 'compound' AND NOT (h_major = 0 AND h_minor = 0) AND
             CASE WHEN h_minor % 2 = 0
                  THEN h_major BETWEEN r_low_major AND r_high_major AND h_minor BETWEEN r_low_minor AND r_high_minor
                  ELSE h_major BETWEEN l_low_major AND l_high_major AND h_minor BETWEEN l_low_minor AND l_high_minor
             END, false)
         WHEN h_kind = 'integer' AND s_kind = 'integer' THEN
           CASE WHEN h_plain % 2 = 0 THEN h_plain BETWEEN r_low_plain AND r_high_plain
                ELSE h_plain BETWEEN l_low_plain AND l_high_plain END
         ELSE (house_number BETWEEN l_low_hn AND l_high_hn) OR (house_number BETWEEN r_low_hn AND r_high_hn)
    END"""

PAIRS_CTE = f"""
pairs AS (
  SELECT h.house_number, h.street, h.county, h.year, h.n,
         s.physicalid, s.l_low_hn, s.l_high_hn, s.r_low_hn, s.r_high_hn,
         {RULE_SQL.replace('s_kind', 's.s_kind').replace('h_kind', 'h.h_kind')} AS rule,
         {MATCHED_SQL} AS matched
  FROM houses h JOIN segs s ON h.street = s.street AND h.county = s.county
)"""

MATCHES_CTE = """
matches AS (SELECT * FROM pairs WHERE matched)"""

REPORT_CTE = f"""
ids AS (SELECT DISTINCT physicalid FROM seg WHERE county IS NOT NULL),
report AS (
  SELECT i.physicalid,
         {", ".join(f"coalesce(sum(CASE WHEN m.year = '{y}' THEN m.n END), 0)::BIGINT AS count_{y}" for y in YEARS)}
  FROM ids i LEFT JOIN matches m ON i.physicalid = m.physicalid
  GROUP BY i.physicalid
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given common table expressions."""
    return "WITH " + ",".join(ctes)


TICKET_CTES = (CLEAN_CTE, COUNTS_CTE)
SEGMENT_CTES = (SEG_CTE, NAMED_CTE, ALIASES_CTE)
MATCH_CTES = (*TICKET_CTES, *SEGMENT_CTES, HOUSES_CTE, SEGS_CTE, PAIRS_CTE, MATCHES_CTE)
REPORT_CTES = (*MATCH_CTES, REPORT_CTE)

"""Matching address counts to segment name rows.

Address counts and segment name rows meet on exact (street, county).  Each
such pair is decided by exactly one rule, the first that applies:

* none     - both low bounds of the segment are blank; never matches.
* compound - the house number or a low bound contains '-'.  The house reads
  as (major, minor); an even minor picks the right side, an odd one the left,
  and the pair matches when major and minor each lie within that side's
  corners (a box, not an ordered interval).  Plain numbers never match here.
* parity   - house and all four bounds are integers.  An even house must lie
  within the right bounds, an odd one within the left, inclusive.
* text     - anything else.  The raw house text lies between the raw low and
  high bound of either side, in binary text order.

A miss is final; it is never retried under a later rule.

Only some kinds of pair can match at all, so the match compares only those.
Each address count and each segment name row is listed under the *join
classes* it can take part in, and one equi-join on (street, county, class,
side, bucket) pairs them:

* C - compound houses x compound segment sides, on the side the minor picks,
  under the house's major: a side is listed under every major its box covers
  (up to 8); CW holds the wider boxes, on the side only;
* P - integer houses x integer segment sides, on the side the parity picks,
  in the house's 100-number bucket: a side is listed under every bucket its
  range covers (up to 8), so a house meets only the sides near its number;
* I - integer houses x other segments (text order) and x integer sides too
  wide to list by bucket (parity, on the side named by the entry), under the
  first character of the house text (space, '+' or a digit);
* T - other houses x integer and other segments (text order, either side),
  under the house's first character: a segment is listed under every first
  character its sides' ranges cover (up to 16); TW holds the wider ones.

Text buckets are exact because binary text order implies the order of first
characters: a text between two bounds starts with a character between theirs.

The tickets are scanned and counted once and each side is shuffled once
(integer houses carry two entries, P and I).  A busy street is split by class, side and house-number bucket before any pair
is compared, and adaptive execution further splits any join partition that is
still much larger than the rest.  Sides whose range is empty are left out.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockface.functions.addresses import HOUSE_COMPOUND, HOUSE_INTEGER, HOUSE_OTHER
from blockface.functions.numbers import integer_value
from blockface.operators.segments import (
    ALIAS_COLUMNS,
    BOUNDS,
    SEGMENT_COMPOUND,
    SEGMENT_INTEGER,
    SEGMENT_NONE,
    SEGMENT_OTHER,
    classify_segments,
)

ADDRESS_COLUMNS = ("house_number", "street", "county", "year", "n")
PAIR_COLUMNS = (*ADDRESS_COLUMNS, "physicalid", *BOUNDS)
STREET_KEY = ("street", "county")

RULE_NONE = "none"
RULE_COMPOUND = "compound"
RULE_PARITY = "parity"
RULE_TEXT = "text"
RULES = (RULE_NONE, RULE_COMPOUND, RULE_PARITY, RULE_TEXT)


def join_street_county(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every address count with every name row of the same (street, county)."""
    return counts.join(aliases, list(STREET_KEY), "inner").select(*PAIR_COLUMNS)


def ticketed_streets(counts: DataFrame) -> DataFrame:
    """Distinct (street, county) of the address counts, combined map-side."""
    return counts.select(*STREET_KEY).distinct()


def anti_join_unticketed(aliases: DataFrame, counts: DataFrame) -> DataFrame:
    """Name rows whose (street, county) has no address count at all."""
    return aliases.join(ticketed_streets(counts), list(STREET_KEY), "left_anti").select(*ALIAS_COLUMNS)


def union_joined_unticketed(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Street pairs plus unticketed name rows with null address columns.

    Equal to a left outer join from name rows, but written as the inner street
    join appended with the anti join: the inner join streams the address
    counts and holds only name rows per street (or broadcasts them), so a busy
    street never has its address counts buffered in one task.
    """
    unticketed = anti_join_unticketed(aliases, counts)
    return join_street_county(counts, aliases).unionByName(unticketed, allowMissingColumns=True).select(*PAIR_COLUMNS)


@cache
def _house_form_columns() -> tuple[list[Column], list[Column]]:
    """The two projection steps of ``classify_houses``; built once per process."""
    house = F.col("house_number")
    parts = F.split(house, "-", -1)
    step1 = [
        house.contains("-").alias("_compound"),
        (F.size(parts) == 2).alias("_two"),
        integer_value(F.get(parts, 0)).alias("_first"),
        integer_value(F.get(parts, 1)).alias("_second"),
        integer_value(house).alias("_whole"),
    ]
    compound, two, first, second, whole = (F.col(c) for c in ("_compound", "_two", "_first", "_second", "_whole"))
    zero = F.lit(0).cast("bigint")
    first_ok = two & first.isNotNull()
    step2 = [
        F.when(compound, F.lit(HOUSE_COMPOUND))
        .when(whole.isNotNull(), F.lit(HOUSE_INTEGER))
        .otherwise(F.lit(HOUSE_OTHER))
        .alias("h_kind"),
        F.when(~compound, whole).alias("h_plain"),
        F.when(compound, F.when(first_ok, first).otherwise(zero)).alias("h_major"),
        F.when(compound, F.when(first_ok, F.coalesce(second, zero)).otherwise(zero)).alias("h_minor"),
    ]
    return step1, step2


def classify_houses(counts: DataFrame) -> DataFrame:
    """Address counts plus ``h_kind`` and the house number's integer forms.

    The hyphen parts are parsed in a first step and reused by the second.
    """
    step1, step2 = _house_form_columns()
    return counts.select(*counts.columns, *step1).select(*counts.columns, *step2)


def pair_rule(h_kind: Column, s_kind: Column) -> Column:
    """The rule that decides a pair, from the house kind and the segment kind."""
    return (
        F.when(s_kind == SEGMENT_NONE, F.lit(RULE_NONE))
        .when((h_kind == HOUSE_COMPOUND) | (s_kind == SEGMENT_COMPOUND), F.lit(RULE_COMPOUND))
        .when((h_kind == HOUSE_INTEGER) & (s_kind == SEGMENT_INTEGER), F.lit(RULE_PARITY))
        .otherwise(F.lit(RULE_TEXT))
    )


def _side_of(even: Column) -> Column:
    return F.when(even, F.lit("R")).otherwise(F.lit("L"))


# Join classes.  Each house entry and segment entry has a class, a side and a
# bucket; entries meet when street, county, class, side and bucket agree.
CLASS_COMPOUND = "C"  # compound houses x narrow compound segment sides, by side and major
CLASS_COMPOUND_WIDE = "CW"  # compound houses x compound sides spanning many majors, by side
CLASS_PARITY = "P"  # integer houses x narrow integer segment sides, by side and bucket
CLASS_INTEGER_ANY = "I"  # integer houses x other segments (text) and wide integer sides (parity)
CLASS_TEXT = "T"  # other houses x integer and other segments (text), by first character
CLASS_TEXT_WIDE = "TW"  # other houses x segments whose text ranges span many first characters
ANY_SIDE = "*"

# Most first-character buckets one segment is listed under in the text class.
MAX_TEXT_BUCKETS = 16
# First characters an integer house text can start with: space, '+', '0' to '9'.
INTEGER_FIRST_CHARACTERS = (" ", "+", *"0123456789")

# Width of a house-number bucket of the parity join, and the most buckets one
# segment side is listed under; wider sides are matched without buckets.
RANGE_BUCKET_WIDTH = 100
MAX_BUCKETS_PER_SIDE = 8

# Rules each house entry class can be decided by.
HOUSE_CLASS_RULES = {
    CLASS_COMPOUND: (RULE_COMPOUND,),
    CLASS_COMPOUND_WIDE: (RULE_COMPOUND,),
    CLASS_PARITY: (RULE_PARITY,),
    CLASS_INTEGER_ANY: (RULE_PARITY, RULE_TEXT),
    CLASS_TEXT: (RULE_TEXT,),
    CLASS_TEXT_WIDE: (RULE_TEXT,),
}
MATCH_RULES = (RULE_COMPOUND, RULE_PARITY, RULE_TEXT)


def range_bucket(col: str) -> Column:
    """floor(col / RANGE_BUCKET_WIDTH) in exact integer arithmetic."""
    w = RANGE_BUCKET_WIDTH
    return F.expr(f"(`{col}` div {w}) - CASE WHEN `{col}` % {w} < 0 THEN 1 ELSE 0 END")


def text_bucket(col: Column) -> Column:
    """Bucket of a text by its first character: the value of that character's
    UTF-8 bytes, or -1 for ''.  Binary text order implies bucket order, so a
    text between two bounds has a bucket between theirs.
    """
    first = F.conv(F.hex(F.substring(col, 1, 1)), 16, 10).cast("bigint")
    return F.when(col == "", F.lit(-1).cast("bigint")).otherwise(first)


def _character_code(ch: str) -> int:
    return int.from_bytes(ch.encode("utf-8"), "big")


def _explode_entries(df: DataFrame, keep: list[str], entries: list[Column]) -> DataFrame:
    """One row per non-null join entry, its fields as columns."""
    exploded = df.select(*keep, F.explode(F.array(*entries)).alias("k")).where(F.col("k").isNotNull())
    return exploded.select(*keep, "k.*")


def _entry(cls: str, rule: str, side: Column, lo_a=None, lo_b=None, hi_a=None, hi_b=None) -> Column:
    """A segment join entry: class, rule, side, and the side's range if it has one."""
    null = F.lit(None).cast("bigint")
    vals = [null if v is None else v.cast("bigint") for v in (lo_a, lo_b, hi_a, hi_b)]
    return F.struct(
        F.lit(cls).alias("cls"),
        F.lit(rule).alias("rule"),
        side.alias("side"),
        F.lit(None).cast("string").alias("want_side"),
        vals[0].alias("lo_a"),
        vals[1].alias("lo_b"),
        vals[2].alias("hi_a"),
        vals[3].alias("hi_b"),
    )


def keyed_houses(counts: DataFrame, rules: tuple[str, ...] = MATCH_RULES) -> DataFrame:
    """Address counts with one row per join class they take part in.

    Compound houses other than (0, 0) join compound segment sides on the side
    their minor picks.  Integer houses join narrow integer segment sides on
    the side their parity picks and in their house-number bucket, and once more
    the catch-all class of other segments and wide integer sides.  Other houses
    join the text class of all non-compound segments.
    """
    h = classify_houses(counts)
    entries, bucket = _house_entry_columns(tuple(sorted(rules)))
    with_side = h.withColumn("h_side", _side_of(F.pmod(F.col("h_plain"), F.lit(2)) == 0))
    keyed = _explode_entries(with_side, with_side.columns, entries)
    return keyed.withColumn("bucket", bucket)


@cache
def _house_entry_columns(rules: tuple[str, ...]) -> tuple[list[Column], Column]:
    """Join entries of a house for the given rules, and its bucket; built once per process."""
    kind = F.col("h_kind")
    compound_ok = (kind == HOUSE_COMPOUND) & ~((F.col("h_major") == 0) & (F.col("h_minor") == 0))
    minor_side = _side_of(F.pmod(F.col("h_minor"), F.lit(2)) == 0)

    def entry(cls: str, side: Column) -> Column:
        return F.struct(F.lit(cls).alias("cls"), side.alias("side"))

    entries = {
        CLASS_COMPOUND: F.when(compound_ok, entry(CLASS_COMPOUND, minor_side)),
        CLASS_COMPOUND_WIDE: F.when(compound_ok, entry(CLASS_COMPOUND_WIDE, minor_side)),
        CLASS_PARITY: F.when(kind == HOUSE_INTEGER, entry(CLASS_PARITY, F.col("h_side"))),
        CLASS_INTEGER_ANY: F.when(kind == HOUSE_INTEGER, entry(CLASS_INTEGER_ANY, F.lit(ANY_SIDE))),
        CLASS_TEXT: F.when(kind == HOUSE_OTHER, entry(CLASS_TEXT, F.lit(ANY_SIDE))),
        CLASS_TEXT_WIDE: F.when(kind == HOUSE_OTHER, entry(CLASS_TEXT_WIDE, F.lit(ANY_SIDE))),
    }
    wanted = [e for cls, e in entries.items() if set(HOUSE_CLASS_RULES[cls]) & set(rules)]
    cls = F.col("cls")
    bucket = (
        F.when(cls == CLASS_PARITY, range_bucket("h_plain"))
        .when(cls == CLASS_COMPOUND, F.col("h_major"))
        .when(cls.isin(CLASS_TEXT, CLASS_INTEGER_ANY), text_bucket(F.col("house_number")))
        .otherwise(F.lit(0).cast("bigint"))
    )
    return wanted, bucket


def keyed_segment_sides(aliases: DataFrame, rules: tuple[str, ...] = MATCH_RULES) -> DataFrame:
    """Segment name rows with one row per join class, side and bucket.

    Compound and parity entries carry the side's range (lo_a..hi_a, and
    lo_b..hi_b for the minor part); sides whose range is empty cannot match
    and are left out.  A parity side is listed under each house-number bucket
    its range covers, up to ``MAX_BUCKETS_PER_SIDE``; a wider side is listed
    once in the catch-all class, where it names the side it wants.  Text
    entries cover both sides at once.
    """
    keyed = _explode_entries(classify_segments(aliases), list(ALIAS_COLUMNS), _segment_entry_columns(tuple(sorted(rules))))
    return _bucket_sides(keyed)


@cache
def _segment_entry_columns(rules: tuple[str, ...]) -> list[Column]:
    """Join entries of a segment name row for the given rules; built once per process."""
    kind = F.col("s_kind")
    c = F.col
    entries = []
    if RULE_COMPOUND in rules:
        for side, p in (("L", "l"), ("R", "r")):
            lo_a, lo_b, hi_a, hi_b = (c(f"{p}_{x}") for x in ("low_major", "low_minor", "high_major", "high_minor"))
            entries.append(
                F.when(
                    (kind == SEGMENT_COMPOUND) & (lo_a <= hi_a) & (lo_b <= hi_b),
                    _entry(CLASS_COMPOUND, RULE_COMPOUND, F.lit(side), lo_a, lo_b, hi_a, hi_b),
                )
            )
    if RULE_PARITY in rules:
        for side, p in (("L", "l"), ("R", "r")):
            lo, hi = c(f"{p}_low_plain"), c(f"{p}_high_plain")
            entries.append(
                F.when((kind == SEGMENT_INTEGER) & (lo <= hi), _entry(CLASS_PARITY, RULE_PARITY, F.lit(side), lo, None, hi, None))
            )
    if RULE_TEXT in rules:
        entries.append(
            F.when(kind.isin(SEGMENT_INTEGER, SEGMENT_OTHER), _entry(CLASS_TEXT, RULE_TEXT, F.lit(ANY_SIDE)))
        )
        entries.append(F.when(kind == SEGMENT_OTHER, _entry(CLASS_INTEGER_ANY, RULE_TEXT, F.lit(ANY_SIDE))))
    return entries


def _bucket_sides(keyed: DataFrame) -> DataFrame:
    """List narrow sides under each bucket they cover; move wide ones to catch-alls.

    Parity sides bucket by house-number block and wide ones join the integer
    catch-all, naming the side they want; compound sides bucket by major and
    wide ones join the compound catch-all on their side; text entries bucket
    by the first characters their ranges cover.
    """
    cols = [c for c in keyed.columns if c not in ("cls", "side", "want_side")]
    return keyed.select(*cols, *_bucket_columns()).where(F.col("bucket").isNotNull())


@cache
def _bucket_columns() -> list[Column]:
    """cls, side, want_side and the exploded bucket of ``_bucket_sides``; built once per process."""
    cls = F.col("cls")
    empty = F.array().cast("array<bigint>")
    # Numeric classes: house-number blocks (parity) and majors (compound).
    is_parity = cls == CLASS_PARITY
    is_compound = cls == CLASS_COMPOUND
    p_first, p_last = range_bucket("lo_a"), range_bucket("hi_a")
    c_first, c_last = F.col("lo_a"), F.col("hi_a")
    p_narrow = is_parity & (p_last - p_first < MAX_BUCKETS_PER_SIDE)
    c_narrow = is_compound & (c_last - c_first < MAX_BUCKETS_PER_SIDE)
    p_wide = is_parity & ~p_narrow
    c_wide = is_compound & ~c_narrow
    # Text classes: first characters of each side's range, for sides that can hold a text.
    sides = []
    for low, high in (("l_low_hn", "l_high_hn"), ("r_low_hn", "r_high_hn")):
        ok = F.col(low) <= F.col(high)
        first, last = text_bucket(F.col(low)), text_bucket(F.col(high))
        sides.append((ok, first, last, last - first < MAX_TEXT_BUCKETS))
    is_text = cls == CLASS_TEXT
    t_narrow = is_text & reduce(lambda x, y: x & y, [~ok | small for ok, _, _, small in sides])
    t_wide = is_text & ~t_narrow
    t_buckets = F.array_union(
        *[F.when(ok & small, F.sequence(first, last)).otherwise(empty) for ok, first, last, small in sides]
    )
    codes = [F.lit(_character_code(ch)).cast("bigint") for ch in INTEGER_FIRST_CHARACTERS]
    integer_codes = F.array(*codes)
    is_integer_text = (cls == CLASS_INTEGER_ANY) & F.col("want_side").isNull()
    # Codes outside both sides' ranges become nulls, dropped after the explode.
    i_buckets = F.array(
        *[F.when(reduce(lambda a, b: a | b, [ok & x.between(first, last) for ok, first, last, _ in sides]), x) for x in codes]
    )
    buckets = (
        F.when(p_narrow, F.sequence(p_first, p_last))
        .when(c_narrow, F.sequence(c_first, c_last))
        .when(p_wide, integer_codes)
        .when(t_narrow, t_buckets)
        .when(is_integer_text, i_buckets)
        .otherwise(F.array(F.lit(0).cast("bigint")))
    )
    return [
        F.when(p_wide, F.lit(CLASS_INTEGER_ANY))
        .when(c_wide, F.lit(CLASS_COMPOUND_WIDE))
        .when(t_wide, F.lit(CLASS_TEXT_WIDE))
        .otherwise(cls)
        .alias("cls"),
        F.when(p_wide, F.lit(ANY_SIDE)).otherwise(F.col("side")).alias("side"),
        F.when(p_wide, F.col("side")).otherwise(F.col("want_side")).alias("want_side"),
        F.explode(buckets).alias("bucket"),
    ]


def _inside(a, s) -> Column:
    """The match condition of a keyed pair, by its segment entry."""
    h = a("house_number")
    text = ((h >= s("l_low_hn")) & (h <= s("l_high_hn"))) | ((h >= s("r_low_hn")) & (h <= s("r_high_hn")))
    box = a("h_major").between(s("lo_a"), s("hi_a")) & a("h_minor").between(s("lo_b"), s("hi_b"))
    plain = a("h_plain").between(s("lo_a"), s("hi_a"))
    return (
        F.when(s("cls").isin(CLASS_COMPOUND, CLASS_COMPOUND_WIDE), box)
        .when(s("cls") == CLASS_PARITY, plain)
        .when(s("want_side").isNotNull(), (a("h_side") == s("want_side")) & plain)
        .otherwise(text)
    )


@cache
def _join_condition() -> Column:
    """Equal keys of the two aliased join sides and the match condition."""
    keys = (*STREET_KEY, "cls", "side", "bucket")
    on = reduce(lambda x, y: x & y, [F.col(f"a.{k}") == F.col(f"s.{k}") for k in keys])
    return on & _inside(lambda c: F.col(f"a.{c}"), lambda c: F.col(f"s.{c}"))


def _matches(counts: DataFrame, aliases: DataFrame, rules: tuple[str, ...], with_rule: bool) -> DataFrame:
    """Matching pairs decided by the given rules, from one keyed equi-join."""
    a = keyed_houses(counts, rules).alias("a")
    s = keyed_segment_sides(aliases, rules).alias("s")
    joined = a.join(s, _join_condition(), "inner")
    cols = [F.col(f"a.{c}").alias(c) for c in counts.columns]
    cols += [F.col(f"s.{c}").alias(c) for c in ("physicalid", *BOUNDS)]
    if with_rule:
        cols.append(F.col("s.rule").alias("rule"))
    return joined.select(*cols)


def range_join_compound(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs the compound rule decides and matches."""
    return _matches(counts, aliases, (RULE_COMPOUND,), with_rule=False)


def range_join_parity(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs the parity rule decides and matches."""
    return _matches(counts, aliases, (RULE_PARITY,), with_rule=False)


def range_join_text(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs the text rule decides and matches (each pair once, either side)."""
    return _matches(counts, aliases, (RULE_TEXT,), with_rule=False)


def match_addresses(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Matching (address count, name row) pairs with the rule that decided them.

    Columns of ``counts`` beyond the address key (such as a source file) are
    carried along.
    """
    return _matches(counts, aliases, MATCH_RULES, with_rule=True)


def pair_counts_by_rule(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Number of street pairs and their tickets per rule, without forming pairs.

    Address counts are summarised per (street, county, house kind) and name
    rows per (street, county, segment kind); a street's pairs of one kind
    combination number houses x segments, so the totals come from a join of
    the two summaries.
    """
    houses = (
        classify_houses(counts)
        .groupBy(*STREET_KEY, "h_kind")
        .agg(F.count(F.lit(1)).alias("h_rows"), F.sum("n").alias("h_n"))
    )
    segs = classify_segments(aliases).groupBy(*STREET_KEY, "s_kind").agg(F.count(F.lit(1)).alias("s_rows"))
    joined = houses.join(segs, list(STREET_KEY), "inner")
    return joined.groupBy(pair_rule(F.col("h_kind"), F.col("s_kind")).alias("rule")).agg(
        F.sum(F.col("h_rows") * F.col("s_rows")).cast("bigint").alias("pairs"),
        F.sum(F.col("h_n") * F.col("s_rows")).cast("bigint").alias("tickets"),
    )


def match_rule_summary(counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs and tickets per (rule, matched); only combinations that occur."""
    totals = pair_counts_by_rule(counts, aliases)
    matched = (
        match_addresses(counts, aliases)
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("m_pairs"), F.sum("n").cast("bigint").alias("m_tickets"))
    )
    both = totals.join(matched, "rule", "left").fillna(0, subset=["m_pairs", "m_tickets"])
    rows = both.select(
        "rule",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("matched"), F.col("m_pairs").alias("pairs"), F.col("m_tickets").alias("tickets")),
                F.struct(
                    F.lit(False).alias("matched"),
                    (F.col("pairs") - F.col("m_pairs")).alias("pairs"),
                    (F.col("tickets") - F.col("m_tickets")).alias("tickets"),
                ),
            )
        ).alias("r"),
    ).select("rule", "r.matched", F.col("r.pairs").cast("bigint").alias("pairs"), F.col("r.tickets").cast("bigint").alias("tickets"))
    return rows.where(F.col("pairs") > 0)

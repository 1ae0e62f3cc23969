"""Centerline records as named, ranged segment rows.

Each centerline record is listed under its upper-cased full street name and,
unless its id equals that name, also under its upper-cased label.  The id,
not the label, is what is compared with the full name, so both names are
almost always listed and de-duplication collapses equal ones.
The rows carry the county decoded from the borough code and the four
house-number bounds as raw text; distinct rows are the join's segment side.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockface.functions.addresses import (
    CORNER_COLUMNS,
    PLAIN_BOUND_COLUMNS,
    bound_forms,
    corner_texts,
    hyphen_parts,
    zero_unless_all_integer,
)
from blockface.functions.boroughs import decode_borough
from blockface.functions.numbers import integer_value
from blockface.functions.text import blank_if_null, street_key

BOUNDS = ("l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn")
ALIAS_COLUMNS = ("street", "county", "physicalid", *BOUNDS)

SEGMENT_NONE = "none"
SEGMENT_COMPOUND = "compound"
SEGMENT_INTEGER = "integer"
SEGMENT_OTHER = "other"


def normalize_segment_street_names(segments: DataFrame) -> DataFrame:
    """physicalid with the full name and label upper-cased, not trimmed."""
    return segments.select(
        "physicalid",
        street_key(F.col("full_stree")).alias("full_name"),
        street_key(F.col("st_label")).alias("label"),
    )


def decode_boroughs(segments: DataFrame, strict: bool = True) -> DataFrame:
    """physicalid, borocode and its county; an unknown code fails the job.

    The check is a filter, so that it also runs where nobody reads the county.
    """
    county = decode_borough(F.col("borocode"), strict)
    checked = segments.where(county.isNotNull()) if strict else segments
    return checked.select("physicalid", "borocode", county.alias("county"))


def explode_street_aliases(segments: DataFrame, strict: bool = True) -> DataFrame:
    """One row per (record, name): full name always, label unless id == full name.

    Repeats are kept.  With ``strict`` false, records with an unknown borough
    code are dropped instead of failing the job.
    """
    full = street_key(F.col("full_stree"))
    label = street_key(F.col("st_label"))
    names = F.when(blank_if_null(F.col("physicalid")) == full, F.array(full)).otherwise(F.array(full, label))
    exploded = segments.select(
        F.explode(names).alias("street"),
        decode_borough(F.col("borocode"), strict).alias("county"),
        blank_if_null(F.col("physicalid")).alias("physicalid"),
        *[blank_if_null(F.col(b)).alias(b) for b in BOUNDS],
    )
    return exploded if strict else exploded.where(F.col("county").isNotNull())


def distinct_segment_aliases(segments: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct (street, county, physicalid, four raw bounds) name rows."""
    return explode_street_aliases(segments, strict).distinct()


def filter_addressable_segments(aliases: DataFrame) -> DataFrame:
    """Name rows with at least one non-blank low bound; only these can match."""
    return aliases.where((F.col("l_low_hn") != "") | (F.col("r_low_hn") != ""))


def split_range_bounds(segments: DataFrame) -> DataFrame:
    """Hyphen parts of each side's bounds, for sides whose low bound has a '-'."""
    cols = [F.col("physicalid")]
    l_low, l_high, r_low, r_high = (blank_if_null(F.col(b)) for b in BOUNDS)
    l_compound = l_low.contains("-")
    r_compound = r_low.contains("-")
    cols += [
        l_compound.alias("l_compound"),
        r_compound.alias("r_compound"),
        F.when(l_compound, hyphen_parts(l_low)).alias("l_low_parts"),
        F.when(l_compound, hyphen_parts(l_high)).alias("l_high_parts"),
        F.when(r_compound, hyphen_parts(r_low)).alias("r_low_parts"),
        F.when(r_compound, hyphen_parts(r_high)).alias("r_high_parts"),
    ]
    return segments.select(*cols)


def cast_range_bounds(segments: DataFrame, *keep: str) -> DataFrame:
    """Integer forms of the four bounds: plain values and compound corners."""
    forms = bound_forms(*(blank_if_null(F.col(b)) for b in BOUNDS))
    return segments.select(*keep, *[col.alias(name) for name, col in forms.items()])


def classify_segments(aliases: DataFrame) -> DataFrame:
    """Name rows plus ``s_kind``, plain bounds and compound corners.

    Built in steps so each bound and corner text is parsed once per row.
    """
    step1, step2 = _segment_form_columns()
    return aliases.select(*ALIAS_COLUMNS, *step1).select(*ALIAS_COLUMNS, *step2)


@cache
def _segment_form_columns() -> tuple[list[Column], list[Column]]:
    """The two projection steps of ``classify_segments``; built once per process."""
    bounds = [F.col(b) for b in BOUNDS]
    corners = corner_texts(*bounds)
    step1 = [
        *[integer_value(F.col(b)).alias(p) for b, p in zip(BOUNDS, PLAIN_BOUND_COLUMNS)],
        *[integer_value(text).alias(f"_{name}") for name, text in corners.items()],
    ]
    raw = {name: F.col(f"_{name}") for name in CORNER_COLUMNS}
    l_low, _, r_low, _ = bounds
    all_integer = reduce(lambda x, y: x & y, [F.col(p).isNotNull() for p in PLAIN_BOUND_COLUMNS])
    kind = (
        F.when((l_low == "") & (r_low == ""), F.lit(SEGMENT_NONE))
        .when(l_low.contains("-") | r_low.contains("-"), F.lit(SEGMENT_COMPOUND))
        .when(all_integer, F.lit(SEGMENT_INTEGER))
        .otherwise(F.lit(SEGMENT_OTHER))
    )
    step2 = [
        kind.alias("s_kind"),
        *[F.col(p) for p in PLAIN_BOUND_COLUMNS],
        *[col.alias(name) for name, col in zero_unless_all_integer(raw).items()],
    ]
    return step1, step2


__all__ = [
    "ALIAS_COLUMNS",
    "BOUNDS",
    "CORNER_COLUMNS",
    "cast_range_bounds",
    "classify_segments",
    "decode_boroughs",
    "distinct_segment_aliases",
    "explode_street_aliases",
    "filter_addressable_segments",
    "normalize_segment_street_names",
    "split_range_bounds",
]

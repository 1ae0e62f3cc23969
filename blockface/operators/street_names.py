"""The closest known street name for each misspelled one.

Two texts at most two edits apart become equal when up to two characters are deleted from
each.  Every name is therefore listed under all texts it turns into by such deletions, and
only names that meet under one of them are compared.  The lists are joined by county and
text, so no county compares all its names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _with_deletions(text: str) -> Column:
    """Hashes of ``text`` and of all texts it becomes by deleting one or two characters."""
    gone = (
        f"transform(sequence(0, length({text}) - 1), i -> concat(left({text}, i), substr({text}, i + 2)))"
    )
    two = (
        f"flatten(transform(sequence(0, length({text}) - 2), i -> transform(sequence(i, length({text}) - 2), "
        f"j -> concat(left({text}, i), substr({text}, i + 2, j - i), substr({text}, j + 3)))))"
    )
    whole = f"array({text})"
    all_ = f"concat({whole}, if(length({text}) > 0, {gone}, array()), if(length({text}) > 1, {two}, array()))"
    return F.expr(f"array_distinct(transform({all_}, v -> xxhash64(v)))")


def named(streets: DataFrame) -> DataFrame:
    """Rows whose street is more than spaces."""
    return streets.where(F.trim("street") != "")


def suggest_street_names(ticketed: DataFrame, names: DataFrame) -> DataFrame:
    """For each ticketed (street, county) that is no name: the closest name at most two edits away.

    ``ticketed`` has street, county and tickets, once per street and county; ``names`` has
    street and county.  Equally close names are taken in binary text order.  An edit
    inserts, deletes or replaces one character.
    """
    names = named(names).select("street", "county").distinct()
    unknown = named(ticketed).join(names, ["street", "county"], "left_anti")
    # Texts that are far longer than any name of their county have many deletions and no match.
    lengths = names.select("county", F.explode(F.expr(f"sequence(length(street) - {MOST_EDITS}, length(street) + {MOST_EDITS})")).alias("chars")).distinct()
    near = unknown.withColumn("chars", F.length("street")).join(lengths, ["county", "chars"], "left_semi")
    listed = near.select("street", "county", "tickets", F.explode(_with_deletions("street")).alias("text"))
    known = names.select(F.col("street").alias("suggestion"), "county", F.explode(_with_deletions("street")).alias("text"))
    distance = F.expr(f"levenshtein(street, suggestion, {MOST_EDITS})")
    return (
        listed.join(known, ["county", "text"])
        .select("street", "county", "tickets", "suggestion", distance.alias("distance"))
        .where("distance >= 0")
        .groupBy("street", "county")
        .agg(F.min(F.struct("distance", "suggestion")).alias("closest"), F.first("tickets").alias("tickets"))
        .select("street", "county", "closest.suggestion", "closest.distance", "tickets")
    )

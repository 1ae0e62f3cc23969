"""Document fingerprints by consistent weighted sampling, in built-in functions only.

A text is a bag of words, each weighted by how often it occurs.  For each of the
fingerprint's samples, every word draws two gamma-distributed numbers and a shift
from its own hash; these turn its weight into a score, and the word with the least
score is the sample, together with the step its weight falls on.  Two texts have
the same sample with a probability equal to the generalised Jaccard similarity of
their bags (the sum of lesser weights over the sum of greater ones), so the share
of equal samples estimates it.

The numbers depend on the word and the sample alone: equal texts have equal
fingerprints everywhere.  Words are lower-cased runs without white space.

Defined results: a null or empty text is the bag of one empty word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32

_UNIT_BITS = 21
# Scores are stored as whole steps in the upper half of a number, the sample below.
_SCORE_SHIFT, _SCORE_STEPS = 80.0, float(1 << 24)
_LOW = (1 << 32) - 1


def _unit(bits: Column, at: int) -> Column:
    """A number between 0 and 1 from 21 of the bits."""
    part = F.shiftrightunsigned(bits, at * _UNIT_BITS).bitwiseAND(F.lit((1 << _UNIT_BITS) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-_UNIT_BITS)


def _sample(word: Column, log_weight: Column, k: int) -> Column:
    """Score and identity of a word's draw for sample ``k``; the least one is the sample."""
    bits = F.xxhash64(word, F.lit(k))
    more = F.xxhash64(bits)
    # The sum of two exponential numbers has a gamma distribution of shape 2.
    scale = -F.log(_unit(bits, 0) * _unit(bits, 1))
    level = -F.log(_unit(more, 0) * _unit(more, 1))
    shift = _unit(bits, 2)
    step = F.floor(log_weight / scale + shift)
    score = F.log(level) - scale * (step - shift + F.lit(1.0))
    place = F.floor((score + F.lit(_SCORE_SHIFT)) * F.lit(_SCORE_STEPS))
    return F.shiftleft(place, 32).bitwiseOR(F.xxhash64(word, step).bitwiseAND(F.lit(_LOW)))


def fingerprints(docs: DataFrame, key: str, texts: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``key`` and, for each column in ``texts``, its fingerprint under the name given there.

    ``key`` is unique.  Words are counted where the rows of ``docs`` lie if these are
    already dealt by ``key``; otherwise the texts are shuffled once, never the words.
    """
    sides = F.array(*[F.struct(F.lit(i).alias("i"), F.coalesce(c, F.lit("")).alias("t")) for i, c in enumerate(texts)])
    words = docs.select(key, F.explode(sides).alias("side")).select(
        key, F.col("side.i").alias("i"), F.explode(F.split(F.lower("side.t"), r"\s+")).alias("word")
    )
    counts = words.select(key, "i", F.xxhash64("word").alias("word")).groupBy(key, "word").agg(
        *[F.count(F.when(F.col("i") == i, 1)).alias(f"n{i}") for i in range(len(texts))]
    )
    weights = counts.select(
        key, "word", *[F.when(F.col(f"n{i}") > 0, F.log(f"n{i}")).alias(f"w{i}") for i in range(len(texts))]
    )
    least = weights.groupBy(key).agg(
        *[
            F.min(_sample(F.col("word"), F.col(f"w{i}"), k)).alias(f"s{i}_{k}")
            for k in range(samples)
            for i in range(len(texts))
        ]
    )
    digits = lambda c: F.lpad(F.lower(F.hex(F.col(c).bitwiseAND(F.lit(_LOW)))), 8, "0")
    return least.select(
        key, *[F.concat(*[digits(f"s{i}_{k}") for k in range(samples)]).alias(n) for i, n in enumerate(texts.values())]
    )


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the texts' similarity."""
    same = [
        (F.substring(a, 8 * k + 1, 8) == F.substring(b, 8 * k + 1, 8)).cast("int") for k in range(samples)
    ]
    return reduce(Column.__add__, same) / F.lit(float(samples))

"""Quality scores by logistic regression over hashed word n-grams.

Each word is read twice: as written, and as its shape (capitals, digits, marks,
or the same word again).  Single words and pairs are hashed into a fixed number
of weights.  Training follows the regularised leader, one labelled document at a
time; a score is a sparse dot product.

Defined results: a null or empty text has no n-grams and gets the score of the
intercept; texts are read whole; equal texts get equal scores.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, in_one_task, labelled_sample, with_fields
from blockface.sources.tables import read_table

BITS = 18
# At most this many labelled documents are trained on.
TRAINING_DOCUMENTS = 8_000
PASSES = 2

_MARKS = re.compile(r"[^\w\s]+$")
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_SAME = np.uint64(zlib.crc32(b"<same>"))


def _shape(word: str) -> str:
    """Case and digits of a word, with the marks that end it."""
    marks = _MARKS.search(word)
    body = word[: marks.start()] if marks else word
    if not body:
        kind = "marks"
    elif body.isdigit():
        kind = "digits"
    elif len(body) > 1 and body.isupper():
        kind = "capitals"
    elif body[0].isupper():
        kind = "name"
    else:
        kind = "word" if body.isalpha() else "mixed"
    return f"<{kind}>{marks.group() if marks else ''}"


def _codes(word: str) -> int:
    return zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(_shape(word).encode())


def _slots(codes: np.ndarray) -> np.ndarray:
    return ((codes * _PAIR) >> np.uint64(64 - BITS)).astype(np.int64)


class Hasher:
    """Weight numbers and values of a text's n-grams."""

    def __init__(self):
        self._cache = WordCache(_codes)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        words = (text or "").split()
        if not words:
            return np.array([0]), np.array([1.0])
        both = np.fromiter(map(self._cache.__getitem__, words), dtype=np.uint64, count=len(words))
        word, shape = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        shape[1:][word[1:] == word[:-1]] = _SAME
        grams = [word, shape + np.uint64(1 << 33)]
        for codes in grams[:]:
            grams.append((codes[:-1] * _PAIR) ^ codes[1:])
        slots, counts = np.unique(np.concatenate([_slots(g) for g in grams]), return_counts=True)
        values = np.sqrt(counts)
        return np.append(slots, 0), np.append(values / np.sqrt((values**2).sum()) * 4, 1.0)


def follow_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    y: np.ndarray,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.5,
    passes: int = PASSES,
) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over ``rows``, in a fixed shuffled order."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(slots):
        lead = z[slots]
        w = -(lead - np.sign(lead) * l1) / ((beta + np.sqrt(n[slots])) / alpha + l2)
        return np.where(np.abs(lead) > l1, w, 0.0)

    for k in range(passes):
        for i in np.random.default_rng(k).permutation(len(rows)):
            slots, values = rows[i]
            w = weights(slots)
            p = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30)))
            g = (p - y[i]) * values
            grown = n[slots] + g * g
            z[slots] += g - (np.sqrt(grown) - np.sqrt(n[slots])) / alpha * w
            n[slots] = grown
    return weights(np.arange(1 << BITS)).astype(np.float32)


def train(sample: DataFrame) -> np.ndarray:
    """Weights learned in one task from a bounded sample with ``text`` and ``y``; zeros without rows."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed, rows, y = Hasher(), [], []
        for batch in batches:
            rows += map(hashed, batch["text"])
            y += list(batch["y"])
        yield pd.DataFrame({"model": [follow_leader(rows, np.array(y, dtype=float)).tobytes()]})

    got = in_one_task(sample).mapInPandas(learn, "model binary").collect()
    return np.frombuffer(bytes(got[0][0]), dtype=np.float32) if got else np.zeros(1 << BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus ``score`` (replacing a column so named)."""
    kept = [c for c in docs.columns if c not in (text, "score")]
    source = docs.select(*kept, F.col(text).alias("_text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = Hasher()
        for batch in batches:
            sums = np.array([weights[s] @ v for s, v in map(hashed, batch.pop("_text"))], dtype=float)
            yield batch.assign(score=1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return source.mapInPandas(run, with_fields(docs.select(*kept).schema, "score double"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; labels of the held-out fifth are never seen."""
    docs, labels = documents(spark, base_dir), read_table(spark, base_dir, "labels")
    known = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    weights = train(labelled_sample(docs, labels, "quality", known, TRAINING_DOCUMENTS))
    return score(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        (F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(1)) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )

"""Mining of phrases whose words belong together, by dynamic itemset counting.

The corpus is dealt to a few shards that are scanned in turn, again and again.  Words
are counted from the first scan on.  A longer phrase becomes active as soon as the two
phrases that it consists of but for one word have both reached the threshold in the
scans so far; from then on it is counted along with the shorter ones, until it has seen
every shard once.  So lengths overlap within one scan, and after about one cycle per
length all frequent phrases have exact counts.

Phrases that have reached the threshold are marked in a filter of fixed size.  Whether a
phrase is counted in a shard follows from the filter as it is now and as it was when the
shard was last scanned, so every phrase is counted in every shard once or never.  Two
phrases with the same mark only cause more counting.  Phrases are counted within each
task, then summed by Spark; of those that stay rare, nothing is kept after their cycle.

A candidate's score relates its count to the counts of its two parts at the cut where
they hold together least.

Defined results: a null text is empty; a null language is ``und``; repeated rows count
each time; languages without frequent phrases, and empty tables, give no rows.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockface.llm.common import documents, keep_keys, stored
from blockface.llm.similarity import mix
from blockface.session import work_dir

LEAST_COUNT = 30
LONGEST = 4
# A phrase goes with a longer one around it that is at least this often there, in per cent.
COVERED = 80
MOST = 2000
SCALE = 2_000_000
SHARDS = 2
# Bits of the filter of phrases that have reached the threshold.  A filter that is too small
# for a corpus lets more phrases be counted, at the cost of time and never of rows.
FILTER_BITS = 1 << 26
# Text that a task gathers before it counts, and places that it looks at together.
BUFFER_BYTES = 4_000_000
PLACES = 1 << 20
# Different words of a task; three of them fit one 64-bit number.
_WORD_BITS = 21

_BREAK = b"."
# Lower-cases A-Z, and makes all marks that part phrases one.
_PLAIN = bytes.maketrans(
    bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + _BREAK * 9
)
COUNTS = "lang string, phrase string, mark long, n long"


def _hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())


class Vocabulary(dict):
    """Numbers of the words met so far, with their hashes; 0 parts phrases."""

    def __init__(self):
        super().__init__()
        self.words: list[bytes] = []
        self._hashes: list[int] = []
        self[_BREAK]

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self.words)
        self.words.append(word)
        self._hashes.append(_hash(word))
        return found

    def numbers(self, texts: list[bytes]) -> np.ndarray:
        text = (b" " + _BREAK + b" ").join(texts).translate(_PLAIN).replace(_BREAK, b" " + _BREAK + b" ")
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def tables(self) -> tuple[pa.Array, np.ndarray]:
        return pa.array(self.words, pa.binary()), np.array(self._hashes, np.uint64)


def _passes(filter_: np.ndarray | None, marks: np.ndarray) -> np.ndarray:
    if filter_ is None:
        return np.zeros(len(marks), bool)
    at = marks & np.uint64(8 * len(filter_) - 1)
    return (filter_[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _distinct(places: np.ndarray, words: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The words of each different phrase of ``size`` words that starts at ``places``, and how often it does.

    Up to three words share one number; of longer phrases, the number of the first three comes first.
    """
    low = (1 << _WORD_BITS) - 1
    if size > 3:
        heads, key = np.unique(_joined(places, words, 3), return_inverse=True)
        tails = [words[places + k] for k in range(3, size)]
        order = np.lexsort([*tails[::-1], key])
        rows = np.stack([key, *tails])[:, order]
        first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0)))
        counts = np.diff(np.append(first, len(places)))
        key, rest = heads[rows[0, first]], list(rows[1:, first])
    else:
        key, counts = np.unique(_joined(places, words, size), return_counts=True)
        rest = []
    return [key >> _WORD_BITS * k & low for k in reversed(range(min(size, 3)))] + rest, counts


def _joined(places: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    key = words[places]
    for k in range(1, size):
        key = key << _WORD_BITS | words[places + k]
    return key


def tally(
    words: np.ndarray, starts: int, hashes: np.ndarray, seed: int, longest: int,
    now: np.ndarray | None, before: np.ndarray | None, first_scan: bool,
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Words, marks and counts of the phrases to count among the first ``starts`` places.

    These are the phrases that the filter ``now`` makes active and ``before`` did not,
    and on the first scan of a shard also all single words.
    """

    def found(places: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        parts, counts = _distinct(places, words, size)
        marks = mix(hashes[parts[0]] ^ np.uint64(seed))
        for part in parts[1:]:
            marks = mix(marks ^ hashes[part])
        return parts, marks, counts

    if first_scan:
        yield found(np.flatnonzero(words[:starts]), 1)
    if now is None:
        return
    own = hashes[words]
    marks = mix(own ^ np.uint64(seed))
    reached = (words > 0) & _passes(now, marks)
    had = reached & _passes(before, marks)
    for size in range(2, longest + 1):
        active, was = reached[:-1] & reached[1:], had[:-1] & had[1:]
        places = np.flatnonzero(active[:starts] & ~was[:starts])
        if len(places):
            yield found(places, size)
        if size < longest:
            marks = mix(marks[:-1] ^ own[size - 1 :])
            at = np.flatnonzero(active)
            reached, had = np.zeros(len(active), bool), np.zeros(len(active), bool)
            reached[at], had[at] = _passes(now, marks[at]), was[at] & _passes(before, marks[at])


def _opened(filter_: bytes | None) -> np.ndarray | None:
    return None if filter_ is None else np.frombuffer(zlib.decompress(filter_), np.uint8)


def scan(shard: DataFrame, longest: int, now: bytes | None, before: bytes | None, first_scan: bool) -> DataFrame:
    """Counts of one shard's phrases (see ``tally``), summed within each task's buffers."""
    names = [c.split()[0] for c in COUNTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held, sizes = Vocabulary(), {}, {}
        active, was_active = _opened(now), _opened(before)

        def count(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal vocabulary
            numbers = vocabulary.numbers(held.pop(lang))
            del sizes[lang]
            text, hashes = vocabulary.tables()
            if first_scan:
                yield batch_of(lang, [""], [0], [int((numbers > 0).sum())])
            for at in range(0, len(numbers), PLACES):
                words = numbers[at : at + PLACES + longest - 1]
                for of_phrase, marks, counts in tally(
                    words, PLACES, hashes, _hash(lang.encode()), longest, active, was_active, first_scan
                ):
                    parts = [text.take(pa.array(n)) for n in of_phrase]
                    phrases = pc.binary_join_element_wise(*parts, b" ") if len(parts) > 1 else parts[0]
                    yield batch_of(lang, phrases.cast(pa.string()), marks.view(np.int64), counts)
            if len(vocabulary) > 1 << _WORD_BITS - 1:
                vocabulary = Vocabulary()

        def batch_of(lang, phrases, marks, counts) -> pa.RecordBatch:
            n = len(phrases)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array(phrases, pa.string()),
                 pa.array(marks, pa.int64()), pa.array(counts, pa.int64())],
                names,
            )

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= BUFFER_BYTES:
                    yield from count(lang)
        for lang in list(held):
            yield from count(lang)

    return shard.select("lang", "text").mapInArrow(run, COUNTS)


def _with_marks(filter_: bytes | None, reached: DataFrame) -> bytes | None:
    """``filter_``, packed for its way to the tasks, with the marks of ``reached`` set as well."""
    bit = F.col("mark").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    # Each row holds 32,768 bits, so their number has a limit.
    rows = (
        reached.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    if not rows:
        return filter_
    found = np.zeros(FILTER_BITS // 8, np.uint8) if filter_ is None else _opened(filter_).copy()
    for r in rows:
        part = np.frombuffer(r["bits"], np.uint8)[: len(found)]
        at = (r["bucket"] - 1) * len(r["bits"])
        found[at : at + len(part)] |= part
    return zlib.compress(found, 1)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """lang, phrase, size and exact count n of all phrases of up to ``longest`` words seen ``least`` times or more.

    The row with the empty phrase counts all words of its language.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "shards")
    docs.where(F.col("text") != "").select(
        F.coalesce("lang", F.lit("und")).alias("lang"),
        "text",
        F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int").alias("shard"),
    ).write.option("compression", "zstd").partitionBy("shard").parquet(path)
    corpus = spark.read.schema("lang string, text string, shard int").parquet(path)

    # Told by the phrase itself, so that the many rare ones need not carry it.
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    filters: list[bytes | None] = [None]
    counting = spark.createDataFrame([], f"{COUNTS}, since int")
    finished = []
    quiet, step = 0, 0
    while quiet < SHARDS:
        now, before = filters[step], filters[step - SHARDS] if step >= SHARDS else None
        if step >= SHARDS and now == before:
            quiet += 1
            filters.append(now)
            step += 1
            continue
        quiet = 0
        # A phrase first seen this many scans ago has met every shard.
        done = F.col("since") <= step - SHARDS + 1
        found = scan(corpus.where(F.col("shard") == step % SHARDS), longest, now, before, step < SHARDS)
        counts = stored(
            counting.unionByName(found.withColumn("since", F.lit(step)))
            .groupBy("lang", "phrase")
            .agg(F.max("mark").alias("mark"), F.sum("n").alias("n"), F.min("since").alias("since"))
            .where(~done | (F.col("n") >= least)),
            "phrase-counts",
        )
        reached = counts.where(F.col("n") >= least).where(words.between(1, longest - 1))
        filters.append(_with_marks(now, reached))
        finished.append(counts.where(done))
        counting = counts.where(~done)
        step += 1
        # Filters older than one cycle are never asked again.
        if step > SHARDS:
            filters[step - SHARDS - 1] = None
    finished.append(counting.where(F.col("n") >= least))
    whole = finished[0]
    for more in finished[1:]:
        whole = whole.unionByName(more)
    return whole.select("lang", "phrase", words.alias("size"), "n")


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, most: int = MOST
) -> DataFrame:
    """The first ``most`` phrases of each language by how firmly their words hold together."""
    phrases = stored(frequent_phrases(docs, least, longest), "phrases")
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("words"))
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    piece = lambda first, n: F.array_join(F.slice("w", first, n), " ")
    cuts = candidates.select("lang", "phrase", "size", "a", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"), piece(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    counts = phrases.where(F.col("size").between(1, longest - 1))
    for part, n in (("left", "l"), ("right", "r")):
        cuts = keep_keys(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part], "inner")
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),"
        " i -> array_join(slice(w, i, m), ' '))))"
    )
    around = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("around")
    )
    kept = (
        weakest.join(around, ["lang", "phrase"], "left")
        .where(F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {COVERED}"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), F.col("score").cast("long").alias("score")
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firmest phrases of two to four words in each language of the documents."""
    return collocations(documents(spark, base_dir))

"""Exact removal of long passages that occur more than once, by suffix arrays.

A passage of ``length`` bytes, or of ``length`` words, counts as repeated when it
starts anywhere else in the corpus, in the same document or another; everything that
a repeated passage covers is removed.  Words are compared as 64-bit codes, whatever
white space parts them.

Texts are dealt to shards so that equal passages meet.  The shard key of a passage
is the least hash among its grams of 16 bytes or 8 words, which depends on the passage alone.
Neighbouring passages mostly share their key, so a document becomes short runs of
passages; runs whose key occurs once cannot repeat and go no further.  Equal runs
are counted by their digest, and one of them stands for all in its shard.  Each shard
builds a suffix array by Larsson-Sadakane refinement and finds common prefixes by
Kasai's lemma.  A key with more text than one shard takes is spread over several;
each shard then sorts the digests of its passages and cuts them into ranges, and
the shards' ranges are merged by binary search.

Defined results: a null text is empty; a text shorter than ``length`` loses nothing; all copies of a repeated text of that length or more are removed whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, keep_keys, numbered, stored, with_fields

LENGTH = 400
# The shortest passage of over 50 words.
WORDS = 51
# Text of one suffix array; it takes about 60 times as many bytes of memory.
SHARD_BYTES = 2_000_000

_P = np.uint64(0x9E3779B97F4A7C15)
_Q = np.uint64(0xD6E8FEB86659FD93)


def _words(text: np.ndarray, order: str = "<") -> np.ndarray:
    """The 8 bytes from each position as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray((len(text),), f"{order}u8", padded, strides=(1,)).astype(np.uint64)


class Bytes:
    """A text as its UTF-8 bytes."""

    kind, gram = np.dtype("u1"), 16

    @staticmethod
    def count(text: str) -> Column:
        return F.octet_length(text)

    def codes(self, text: str) -> np.ndarray:
        return np.frombuffer(text.encode(), np.uint8)

    def grams(self, codes: np.ndarray) -> np.ndarray:
        words, n = _words(codes), len(codes) - self.gram + 1
        return (words[:n] * _P) ^ (words[8 : n + 8] * _Q)

    def without(self, text: str, spans: list[tuple[int, int]]) -> str:
        """A character that is cut in two goes with the passage."""
        return kept_bytes(text.encode(), spans).decode(errors="ignore")


class Words:
    """A text as codes of its words: runs without white space, and single Chinese and Japanese characters."""

    kind, gram = np.dtype("<u8"), 8
    _alone = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
    _pattern = f"[{_alone}]|[^ \t\n\x0b\f\r{_alone}]+"
    _word = re.compile(_pattern)

    def __init__(self):
        self._codes = WordCache(
            lambda w: int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest())
        )

    @classmethod
    def count(cls, text: str) -> Column:
        return F.regexp_count(text, F.lit(cls._pattern))

    def codes(self, text: str) -> np.ndarray:
        found = self._word.findall(text)
        return np.fromiter(map(self._codes.__getitem__, found), np.uint64, len(found))

    def grams(self, codes: np.ndarray) -> np.ndarray:
        n = len(codes) - self.gram + 1
        found = codes[:n] * _P
        for k in range(1, self.gram):
            found = ((found ^ (found >> np.uint64(29))) * _Q) ^ codes[k : n + k]
        return found

    def without(self, text: str, spans: list[tuple[int, int]]) -> str:
        """The white space after a word goes with it."""
        places = [*(m.start() for m in self._word.finditer(text)), len(text)]
        edges = [0, *(places[x] for s in spans for x in s), len(text)]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks."""
    n = len(values)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    table = padded.reshape(blocks, width)
    upto = np.minimum.accumulate(table, axis=1).ravel()
    onward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[: n - width + 1], upto[width - 1 : n])


def runs(codes: np.ndarray, length: int, units: Bytes | Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one key: first start, number of starts, key, and places of the key's gram."""
    grams = units.grams(codes)
    grams = (grams ^ (grams >> np.uint64(31))) * _P
    grams ^= grams >> np.uint64(29)
    width = length - units.gram + 1
    keys = least_in_windows(grams, width)
    # The least hash of a passage lies above this once in 100,000 times.
    usual = np.uint64(min((1 << 64) // width * 12, (1 << 64) - 1))
    first = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    key = keys[first]
    # Least hashes are small; the few that are not count as occurring twice, which only costs a look.
    small = key <= usual
    found, counts = np.unique(grams[grams <= usual], return_counts=True)
    places = np.full(len(key), 2)
    places[small] = counts[np.searchsorted(found, key[small])]
    return first, np.diff(np.append(first, len(keys))), key, places


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order: groups with equal prefixes are refined by the rank
    of what follows the prefix, whose length doubles, until no group is left."""
    n = len(text)
    key, depth = (_words(text, ">"), 8) if text.dtype == np.uint8 else (text, 1)
    order = np.argsort(key, kind="stable")
    key = key[order]
    open_ = np.arange(n)
    rank = np.empty(n, np.int64)
    while len(open_):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.maximum.accumulate(np.where(new, open_, 0))
        rank[order[open_]] = group
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
        starts = order[open_]
        after = starts + depth
        # A suffix that ends before its group parts is less than longer ones.
        follow = np.where(after < n, rank[np.minimum(after, n - 1)], n - 1 - after) + depth + 1
        key = rank[starts] * np.int64(2 * n + 2 * depth + 2) + follow
        moved = np.argsort(key, kind="stable")
        order[open_], key = starts[moved], key[moved]
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``.

    By Kasai's lemma it is one less than for the suffix one place earlier, if the code there
    equals the one before the neighbour; only the other suffixes are compared.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    at = np.arange(n)
    differs = (before < 1) | (at == 0)
    differs[1:] |= text[at[1:] - 1] != text[np.maximum(before[1:], 1) - 1]
    # The suffix after the one without neighbour starts anew as well.
    differs[np.minimum(order[0] + 1, n - 1)] = True
    seeds = np.flatnonzero(differs)
    shared = np.zeros(n, np.int64)
    steps = ((8, _words(text)), (1, text)) if text.dtype == np.uint8 else ((1, text),)
    left = seeds[before[seeds] >= 0]
    same = np.zeros(len(left), np.int64)
    for step, source in steps:
        live = np.arange(len(left))
        while len(live):
            x, y = left[live] + same[live], before[left[live]] + same[live]
            inside = np.maximum(x, y) + step <= n
            live, x, y = live[inside], x[inside], y[inside]
            live = live[source[x] == source[y]]
            same[live] += step
    shared[left] = same
    origin = np.maximum.accumulate(np.where(differs, at, 0))
    return np.maximum(shared[origin] - (at - origin), 0)[order]


def repeated_starts(
    parts: list[bytes], counts: list[int], length: int, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """For the passages of all ``parts`` (distinct runs, seen ``counts`` times): whether each is
    repeated, and whether it is the first of its equals."""
    sizes = np.array([len(p) for p in parts]) // kind.itemsize
    text = np.frombuffer(b"".join(parts), kind)
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order) < length)
    ends = np.cumsum(sizes)
    within = np.arange(len(text)) - np.repeat(ends - sizes, sizes)
    starts = within <= np.repeat(sizes, sizes) - length
    times = np.where(starts, np.repeat(counts, sizes), 0)[order]
    total = np.bincount(group, weights=times)[group]
    chosen = np.flatnonzero(starts[order])
    first = np.zeros(len(text), bool)
    first[order[chosen[np.unique(group[chosen], return_index=True)[1]]]] = True
    repeated = np.empty(len(text), bool)
    repeated[order] = total > 1
    return repeated[starts], first[starts]


def _spans(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


FOUND = "key long, run long, first long, last long, part long, marks binary, runs binary, places binary"


# Digest of a passage, the digest of its run and its start there.
ENTRY = [("mark", "S16"), ("run", "<i8"), ("place", "<i8")]


def _search_shards(length: int, kind: np.dtype):
    """Repeated passages of each shard's runs, as spans of starts within the run.

    Of a key that is spread over shards, the digests of all distinct passages follow,
    in sorted ranges; passages that are repeated here have no place.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [bytes(text) for text in rows["passages"]]
        repeated, first = repeated_starts(texts, rows["times"].tolist(), length, kind)
        marked: dict[tuple[int, int], list[tuple]] = {}
        found, at = [], 0
        for text, key, run, pieces in zip(texts, *(rows[c].tolist() for c in ("key", "run", "pieces"))):
            n = len(text) // kind.itemsize - length + 1
            found += [(key, run, a, b, *[None] * 4) for a, b in _spans(repeated[at : at + n])]
            if pieces > 1:
                for k in np.flatnonzero(first[at : at + n]).tolist():
                    passage = text[k * kind.itemsize : (k + length) * kind.itemsize]
                    mark = hashlib.blake2b(passage, digest_size=16).digest()
                    marked.setdefault((key, pieces), []).append((mark, run, -1 if repeated[at + k] else k))
            at += n
        for (key, parts), entries in marked.items():
            table = np.sort(np.array(entries, dtype=ENTRY), order="mark")
            part = np.array([int.from_bytes(m[:4].ljust(4, b"\0")) * parts >> 32 for m in table["mark"].tolist()])
            for k in np.unique(part).tolist():
                columns = (table[c][part == k].tobytes() for c in ("mark", "run", "place"))
                found.append((key, None, None, None, k, *columns))
        names = [f.split()[0] for f in FOUND.split(", ")]
        columns = zip(*found) if found else [()] * len(names)
        # Keys use all 64 bits, which a column of floats with gaps would round.
        kinds = ["Int64"] * 5 + [object] * 3
        return pd.DataFrame({n: pd.array(list(c), dtype=k) for n, c, k in zip(names, columns, kinds)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            key = batch["key"].to_numpy() * 31 + batch["piece"].to_numpy()
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                rows = batch.iloc[a:b]
                new = not held or rows["key"].iloc[0] != held[-1]["key"].iloc[0] or (
                    rows["piece"].iloc[0] != held[-1]["piece"].iloc[0]
                )
                if new and size >= SHARD_BYTES:
                    yield search(pd.concat(held))
                    held, size = [], 0
                held.append(rows)
                size += int(rows["passages"].map(len).sum())
        if held:
            yield search(pd.concat(held))

    return run


def _merge_shards(ranges: pd.DataFrame) -> pd.DataFrame:
    """Passages of one range of digests that several shards have, as spans of starts."""
    marks, runs_, places = (
        np.concatenate([np.frombuffer(x, kind) for x in ranges[c]])
        for c, kind in (("marks", "S16"), ("runs", "<i8"), ("places", "<i8"))
    )
    ordered = np.sort(marks)
    several = np.searchsorted(ordered, marks, "right") - np.searchsorted(ordered, marks, "left") > 1
    chosen = np.flatnonzero(several & (places >= 0))
    chosen = chosen[np.lexsort((places[chosen], runs_[chosen]))]
    runs_, places = runs_[chosen], places[chosen]
    new = np.ones(len(chosen) + 1, bool)
    new[1:-1] = (runs_[1:] != runs_[:-1]) | (places[1:] != places[:-1] + 1)
    return pd.DataFrame(
        {"key": ranges["key"].iloc[0], "run": runs_[new[:-1]], "first": places[new[:-1]], "last": places[new[1:]]}
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, kind: type[Bytes | Words] = Bytes) -> DataFrame:
    """``row`` and ``spans`` (first byte or word, the one after the last) to remove, of the rows that lose any.

    ``docs`` has ``row`` and ``text``, and gives the same rows each time it is read.
    """
    size = kind.count("text")
    long_ = docs.where(size >= length)
    keyed = stored(long_.select("row", F.md5("text").alias("copy"), size.alias("size")), "copies")
    several = keyed.groupBy("copy").agg(F.min("row").alias("one"), F.count("*").alias("n")).where("n > 1")
    copied = stored(keyed.join(several, "copy").select("row", "one", "size"), "copied")
    # One copy stands for all.
    single = keep_keys(long_, stored(copied.where("row <> one").select("row"), "others"), "row", "left_anti")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = kind()
        for batch in batches:
            rows = []
            for row, text in zip(batch["row"], batch["text"]):
                codes = units.codes(text)
                for start, n, key, places in zip(*(x.tolist() for x in runs(codes, length, units))):
                    part = codes[start : start + n + length - 1].tobytes()
                    digest = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), signed=True)
                    rows.append((row, start, n, key, places, digest))
            yield pd.DataFrame(rows, columns=["row", "start", "n", "key", "places", "run"]).astype({"key": np.uint64}).assign(
                key=lambda d: d["key"].to_numpy().view(np.int64)
            )

    cuts = "row long, start long, n long, key long, places long, run long"
    found = stored(single.select("row", "text").mapInPandas(cut, cuts), "runs")
    distinct = stored(
        found.groupBy("key", "run").agg(
            F.count("*").alias("times"), F.sum("places").alias("places"), F.min(F.struct("row", "start", "n")).alias("one")
        ),
        "distinct-runs",
    )
    keys = distinct.groupBy("key").agg(
        F.sum("places").alias("places"), F.sum((F.col("one.n") + length - 1) * kind.kind.itemsize).alias("bytes")
    ).where("places > 1")
    pieces = F.ceil(F.col("bytes") / SHARD_BYTES).alias("pieces")
    wanted = stored(
        distinct.join(keys.select("key", pieces), "key")
        .groupBy("one.row")
        .agg(F.collect_list(F.struct("one.start", "one.n", "key", "run", "times", "pieces")).alias("runs")),
        "wanted",
    )

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = kind()
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"], batch["runs"]):
                codes = units.codes(text)
                for r in own:
                    part = codes[r["start"] : r["start"] + r["n"] + length - 1].tobytes()
                    rows.append((r["key"], r["run"], r["times"], r["pieces"], r["run"] % r["pieces"], part))
            yield pd.DataFrame(rows, columns=["key", "run", "times", "pieces", "piece", "passages"])

    passages = keep_keys(docs, stored(wanted.select("row"), "rows"), "row").join(wanted, "row").mapInPandas(
        take, "key long, run long, times long, pieces long, piece long, passages binary"
    )
    shards = passages.repartition("key", "piece").sortWithinPartitions("key", "piece")
    local = stored(shards.mapInPandas(_search_shards(length, kind.kind), FOUND), "repeats")
    merged = (
        local.where("marks is not null")
        .groupBy("key", "part")
        .applyInPandas(_merge_shards, "key long, run long, first long, last long")
    )
    within = stored(
        local.where("marks is null").select("key", "run", "first", "last").unionAll(merged)
        .groupBy("key", "run").agg(F.collect_list(F.struct("first", "last")).alias("within")),
        "within",
    )
    # Every row that holds a run loses the same spans of it.
    spans = keep_keys(found.select("key", "run", "row", "start"), within, ["key", "run"], "inner").select(
        "row", "start", F.explode("within").alias("of")
    ).select("row", (F.col("start") + F.col("of.first")).alias("first"), (F.col("start") + F.col("of.last")).alias("last"))
    return (
        spans.select("row", F.struct("first", (F.col("last") + length).alias("end")).alias("span"))
        .unionAll(copied.select("row", F.struct(F.lit(0).cast("long").alias("first"), F.col("size").cast("long").alias("end"))))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def joined(spans) -> list[tuple[int, int]]:
    """Sorted spans, with those that touch or overlap made one."""
    found: list[tuple[int, int]] = []
    for first, end in ((s["first"], s["end"]) for s in spans):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for s in spans for x in s), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def removed_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is repeated, and the digest of what is left."""
    docs = numbered(documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    spans = stored(repeated_spans(docs), "spans")
    rows = stored(spans.select("row"), "rows")
    whole = keep_keys(docs, rows, "row", "left_anti").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, own in zip(batch["text"], batch["spans"]):
                text, own = text.encode(), joined(own)
                left = kept_bytes(text, own)
                found.append((len(text), len(text) - len(left), len(own), hashlib.sha256(left).hexdigest()))
            columns = dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256"), zip(*found)))
            yield batch[["doc_id"]].assign(**columns)

    cut = keep_keys(docs, rows, "row").join(spans, "row").select("doc_id", "text", "spans")
    return whole.unionAll(cut.mapInPandas(measure, with_fields(whole.schema)))


def without_repeats(docs: DataFrame, length: int = WORDS, kind: type[Bytes | Words] = Words) -> DataFrame:
    """``docs`` without repeated passages, by default those of over 50 words; ``n_chars`` follows the text."""
    source = numbered(docs, "_row")
    spans = stored(repeated_spans(source.select(F.col("_row").alias("row"), "text"), length, kind), "spans")
    spans = spans.select(F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    rows = stored(spans.select("_row"), "rows")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = kind()
        for batch in batches:
            own = batch.pop("_spans")
            texts = [units.without(t, joined(s)) for t, s in zip(batch["text"], own)]
            yield batch.assign(text=texts)

    changed = keep_keys(source, rows, "_row").join(spans, "_row").drop("_row")
    changed = changed.select(*docs.columns, "_spans").mapInPandas(cut, with_fields(docs.schema))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return keep_keys(source, rows, "_row", "left_anti").select(*docs.columns).unionAll(changed)

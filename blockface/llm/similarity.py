"""Set-similarity join of documents over word n-grams, with small and large sets treated apart.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Linked sets share most of their elements, which gives two ways to
find them without comparing all pairs:

* a small set lists its subsets of every size that a partner may have in common
  with it; linked small sets meet in at least one subset;
* a large set is cut into blocks by element hash, and inverted lists hold the
  sets that have the same block.  With more blocks than linked sets can have
  differing elements, linked sets meet in at least one list.

A set counts as small while its subsets are no more than its blocks would be.

Lists are not expanded into pairs.  First every set is compared with the most
connected set that it meets, and the links found form components.  Only lists
that still hold several components are then searched for pairs across them, which
finds every remaining link between components.  Lists with the same smallest set are
searched as one, so texts that share many blocks without being linked meet once.

Element sets and the marks of their blocks take more room than the texts, so none are
stored: they are made again from the texts where they are listed or compared.

Defined results: a text without words has an empty set and links with nothing;
equal sets are one node and always link; repeated rows are kept.  Elements are
64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb, exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, keep_keys, numbered, stored, with_fields
from blockface.llm.components import components

# Members of a list that are compared in one task; longer lists are cut into blocks.
LIST_MEMBERS = 4096
# Parts of a block in the outline by which pairs are judged before their sets are compared.
FINE = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD2
    return (x ^ (x >> np.uint64(29))) * _ODD


class Shingler:
    """Sorted distinct shingle hashes of a text.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words than a shingle has its whole word sequence as only element.
    """

    def __init__(self, width: int):
        self.width = width
        self._codes = WordCache(lambda w: int.from_bytes(hashlib.blake2b(w, digest_size=8).digest()))

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        n = len(words)
        codes = np.fromiter(map(self._codes.__getitem__, words), np.uint64, n)
        width = min(self.width, n)
        if not n:
            return codes
        found = np.full(n - width + 1, width, np.uint64)
        for k in range(width):
            found = mix(found ^ codes[k : n - width + 1 + k])
        return np.unique(found)


class Threshold:
    """Jaccard similarity of at least ``a / b``, and what follows from it for set sizes."""

    def __init__(self, a: int, b: int):
        self.a, self.b = a, b
        self._classes = [(1, b // a)]
        self.small = next(n for n in range(1, 10_000) if self.subsets(n + 1) > self.lists(n + 1))

    def holds(self, shared: int, n: int, m: int) -> bool:
        return self.b * shared >= self.a * (n + m - shared)

    def differing(self, n: int, m: int) -> int:
        """Most elements in which linked sets of these sizes differ."""
        return (self.b - self.a) * (n + m) // (self.b + self.a)

    def least(self, n: int) -> int:
        """Fewest elements that a linked set shares with a set of ``n``."""
        return -(-self.a * n // self.b)

    def subsets(self, n: int) -> int:
        return sum(comb(n, k) for k in range(self.least(n), n + 1))

    def size_class(self, n: int) -> int:
        """Sizes fall into classes so that linked sets lie in the same or in neighbouring classes."""
        while self._classes[-1][1] < n:
            low = self._classes[-1][1] + 1
            self._classes.append((low, low * self.b // self.a))
        return next(i for i, (_, high) in enumerate(self._classes) if n <= high)

    @lru_cache(maxsize=None)
    def blocks(self, label: int) -> tuple[int, int]:
        """Blocks for sets of class ``label`` and the one before, and how many may be empty."""
        self.size_class(self._classes[-1][1] + 1) if label >= len(self._classes) else None
        high, low = self._classes[label][1], self._classes[max(0, label - 1)][0]
        fewest = self.differing(high, high) + 1
        spare = 2 + ceil(2 * fewest * exp(-low / fewest))
        return fewest + spare, spare

    def lists(self, n: int) -> int:
        label = self.size_class(n)
        return self.blocks(label)[0] + self.blocks(label + 1)[0]

    def block_marks(self, s: np.ndarray, label: int) -> np.ndarray:
        """The content mark of each block of ``s``: odd, or even for an empty block."""
        k, _ = self.blocks(label)
        where = ((s >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
        ends = np.searchsorted(where, np.arange(k + 1).astype(np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(s), dtype=np.uint64)])
        names = mix(np.uint64(label << 32) + np.arange(k).astype(np.uint64))
        marks = mix((sums[ends[1:]] - sums[ends[:-1]]) ^ names) | np.uint64(1)
        return marks - (ends[1:] == ends[:-1])

    def outlines(self, s: np.ndarray) -> tuple[bytes, bytes]:
        """The outlines of a set for both of its labels, empty for a small set."""
        label = self.size_class(len(s))
        return (self.outline(s, label), self.outline(s, label + 1)) if len(s) > self.small else (b"", b"")

    def outline(self, s: np.ndarray, label: int) -> bytes:
        """Four bits for each of ``FINE`` times as many blocks: linked sets differ in few of them."""
        parts = np.uint64(FINE * self.blocks(label)[0])
        where = ((s >> np.uint64(32)) * parts) >> np.uint64(32)
        ends = np.searchsorted(where, np.arange(int(parts) + 1).astype(np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(s), dtype=np.uint64)])
        bits = ((sums[ends[1:]] - sums[ends[:-1]]) >> np.uint64(60)).astype(np.uint8)
        return (bits[::2] << 4 | bits[1::2]).tobytes()

    def marks(self, s: np.ndarray) -> tuple[np.ndarray, int, int]:
        """Marks that a set is listed under: its blocks for the first label, those for the
        second, and its subsets; also where the second label and the subsets begin.

        Linked sets agree in more blocks than may be empty, so only a set with more
        empty blocks than that has to list these too.
        """
        n, subsets, blocks = len(s), s[:0], [s[:0], s[:0]]
        if n and self.least(n) <= self.small:
            sizes = range(self.least(n), min(n, self.small) + 1)
            chosen = [(size, sum(map(int, c))) for size in sizes for c in combinations(mix(s), size)]
            subsets = mix(np.array([(total ^ size) & (1 << 64) - 1 for size, total in chosen], np.uint64))
        if n > self.small:
            label = self.size_class(n)
            blocks = [self.block_marks(s, label), self.block_marks(s, label + 1)]
            filled = [m % np.uint64(2) == 1 for m in blocks]
            if all((~f).sum() <= self.blocks(label + i)[1] for i, f in enumerate(filled)):
                blocks = [m[f] for m, f in zip(blocks, filled)]
        return np.concatenate([*blocks, subsets]), len(blocks[0]), len(blocks[0]) + len(blocks[1])


def word_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row of the numbered ``docs``: its number, doc_id, set size and the set's node."""
    source = docs.select("doc_id", "text", "row")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            sets = [
                (len(s), int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), signed=True))
                for s in map(shingles, batch.pop("text"))
            ]
            yield batch.assign(**dict(zip(("size", "node"), zip(*sets))))

    return stored(source.mapInPandas(run, with_fields(source.drop("text").schema, "size long, node long")), "sets")


def _lists(docs: DataFrame, firsts: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """``mark``, ``node`` and ``label`` (2 for subsets) of every list that a set is in."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            rows = [(m.view(np.int64), *ends) for m, *ends in map(threshold.marks, map(shingles, batch["text"]))]
            yield batch[["node"]].assign(**dict(zip(("marks", "second", "subsets"), zip(*rows))))

    texts = keep_keys(docs.select("text", "row"), firsts, "row", "inner").select("node", "text")
    listed = texts.mapInPandas(run, "node long, marks array<long>, second int, subsets int")
    label = F.when(F.col("at") < F.col("second"), 0).when(F.col("at") < F.col("subsets"), 1).otherwise(2)
    return listed.select("node", "second", "subsets", F.posexplode("marks").alias("at", "mark")).select(
        "mark", "node", label.alias("label")
    )


def _texts(docs: DataFrame, firsts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the distinct ``nodes``; ``firsts`` has the row that stands for each."""
    rows = stored(firsts.join(nodes, "node"), "nodes")
    return keep_keys(docs.select("text", "row"), rows, "row", "inner").select("node", "text")


def _linked(pairs: DataFrame, docs: DataFrame, firsts: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose sets reach the threshold."""
    pairs = stored(pairs.join(firsts.select(F.col("node").alias("a"), "row"), "a"), "pairs")
    # A text meets its pairs where it is read, so it moves once, to the other text.
    first = keep_keys(docs.select(F.col("text").alias("text_a"), "row"), pairs, "row", "inner").select("a", "b", "text_a")
    second = _texts(docs, firsts, pairs.select(F.col("b").alias("node")).distinct()).select(
        F.col("node").alias("b"), F.col("text").alias("text_b")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Many pairs have the same centre.
        shingles = lru_cache(maxsize=64)(Shingler(width))
        for batch in batches:
            keep = []
            for x, y in zip(map(shingles, batch["text_a"]), map(shingles, batch["text_b"])):
                both = np.intersect1d(x, y, assume_unique=True)
                keep.append(threshold.holds(len(both), len(x), len(y)))
            yield batch.loc[keep, ["a", "b"]]

    return first.join(second, "b").mapInPandas(run, "a long, b long")


def _pairs_across(threshold: Threshold):
    """Pairs of different components within each list, if their outlines differ in few enough parts."""
    a, b = threshold.a, threshold.b

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        size, node, component, side = (rows[c].to_numpy() for c in ("size", "node", "component", "side"))
        outline = np.stack([np.frombuffer(o, np.uint8) for o in rows["outline"]])
        for i in range(len(rows) - 1):
            other = np.arange(i + 1, len(rows))
            other = other[(component[other] != component[i]) & ((side[other] != side[i]) | (side[i] < 0))]
            n, m = np.minimum(size[other], size[i]), np.maximum(size[other], size[i])
            other = other[n * b >= m * a]
            most = (b - a) * (size[other] + size[i]) // (b + a)
            unlike = outline[other] ^ outline[i]
            other = other[(unlike > 15).sum(1) + (unlike & 15 > 0).sum(1) <= most]
            if len(other):
                yield pd.DataFrame({"a": node[i], "b": node[other]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            keys = rows[["home", "kind", "block"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for first, last in zip([0, *cuts], cuts):
                yield from compare(rows.iloc[first:last])
            held = rows.iloc[cuts[-1] if len(cuts) else 0 :]
        if held is not None:
            yield from compare(held)

    return run


def linked_nodes(docs: DataFrame, sets: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """``node`` and ``component`` of all sets that link with another one."""
    # Equal sets would be listed under the same marks; the first stands for all.
    firsts = stored(sets.where("size > 0").groupBy("node").agg(F.min("row").alias("row")), "firsts")
    # One shuffle serves both the aggregation and the join, as both read the same columns.
    lists = _lists(docs, firsts, width, threshold).repartition("mark")
    shared = lists.groupBy("mark").agg(
        F.min("node").alias("x"), F.max("node").alias("y"), F.max("label").alias("label")
    ).where("x <> y and label >= 0")
    lists = stored(lists.join(shared.select("mark"), "mark").distinct(), "lists")

    # The most connected set of each list is its centre; each set tries the centre it meets most.
    members = lists.groupBy("mark").agg(F.count("*").alias("members"))
    weight = lists.join(members, "mark").groupBy("node").agg(F.sum("members").alias("weight"))
    centres = lists.join(weight, "node").groupBy("mark").agg(F.max(F.struct("weight", "node")).alias("centre"))
    tries = (
        lists.join(centres, "mark")
        .select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
        .where("a <> b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"))
        .groupBy("a")
        .agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    )
    links = stored(_linked(tries, docs, firsts, width, threshold), "links")
    found = components(links)

    placed = stored(
        lists.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed"
    )
    # The smallest set of a list and its label there, which tells the sizes that the list is for.
    mixed = placed.groupBy("mark").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min(F.struct("node", "label")).alias("home")
    ).where("x <> y").select("mark", F.col("home.node").alias("home"), F.col("home.label").alias("kind"))
    home = ["home", "kind"]
    mixed = stored(placed.join(mixed, "mark").select(*home, "node", "label", "component").distinct(), "mixed")
    members = mixed.groupBy(*home).agg(F.count("*").alias("members"))
    # A long list becomes blocks of two parts each, which together hold all its pairs.
    parts = F.ceil(F.col("members") / LIST_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda j: F.struct(
            (F.least(own, j) * parts + F.greatest(own, j)).alias("block"),
            F.when(own == j, -1).otherwise(own).alias("side"),
        ),
    )

    def outline_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            found_sets = list(map(shingles, batch["text"]))
            first, second = zip(*map(threshold.outlines, found_sets)) if found_sets else ((), ())
            yield batch[["node"]].assign(size=list(map(len, found_sets)), first=first, second=second)

    outlines = _texts(docs, firsts, mixed.select("node").distinct()).mapInPandas(
        outline_of, "node long, size long, first binary, second binary"
    )
    outline = F.when(F.col("label") == 0, F.col("first")).when(F.col("label") == 1, F.col("second")).otherwise(F.lit(b""))
    fields = [*home, "node", "component", "size"]
    pairs = (
        mixed.join(members, home)
        .join(outlines, "node")
        .select(*fields, outline.alias("outline"), F.explode(blocks).alias("in"))
        .select(*fields, "outline", "in.block", "in.side")
        .repartition(*home, "block")
        .sortWithinPartitions(*home, "block")
        .mapInPandas(_pairs_across(threshold), "a long, b long")
    )
    across = _linked(pairs.distinct(), docs, firsts, width, threshold)
    return components(links.unionAll(across))


def linked_documents(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """row, doc_id, set size and ``group`` of every row of ``docs``; linked documents share a group."""
    return _grouped(numbered(docs.select("doc_id", "text")), width, threshold)


def _grouped(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """``linked_documents`` of documents that have their ``row``."""
    sets = word_sets(docs, width)
    found = linked_nodes(docs, sets, width, threshold)
    alone = F.when(F.col("size") == 0, F.struct(F.lit(1).alias("kind"), F.col("row").alias("id")))
    return sets.select("row", "doc_id", "size", "node").join(found, "node", "left").select(
        "row",
        "doc_id",
        "size",
        F.coalesce(alone, F.struct(F.lit(0).alias("kind"), F.coalesce("component", "node").alias("id"))).alias("group"),
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word shingles."""
    rows = stored(linked_documents(documents(spark, base_dir), 3, Threshold(9, 10)), "groups")
    first = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "group").select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def without_near_copies(
    docs: DataFrame, width: int = 5, threshold: Threshold | None = None
) -> DataFrame:
    """``docs`` with one document, the first by doc_id, of each group of near copies."""
    source = numbered(docs, "_row")
    own = source.select("doc_id", "text", F.col("_row").alias("row"))
    rows = stored(_grouped(own, width, threshold or Threshold(4, 5)), "groups")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = stored(rows.groupBy("group").agg(F.min(place).alias("first")).select("first.row"), "kept")
    return keep_keys(source, first.withColumnRenamed("row", "_row"), "_row").select(*docs.columns)

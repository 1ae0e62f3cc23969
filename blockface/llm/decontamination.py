"""Benchmark decontamination: find training passages that repeat test items.

The test items form an inverted index with BM25 impacts; its terms are pairs of
neighbouring words, which ordinary text seldom shares with an item.  Every document is read
as overlapping passages, and each passage is a query: block-max WAND returns all
items whose score reaches a share of the score the item gives itself.  A match
counts once the item's question and its answer both overlap with the passage.

An item longer than a passage is indexed as overlapping parts of a passage's length;
question and answer are always those of the whole item.  Impacts are divided by the
part's own score, so one threshold fits items of any length.  Large item tables are
indexed in parts of bounded size, each searched by all documents; what the impacts rest
on (how many parts of items hold a pair, and their mean length) is counted over all
items, so a document matches the same items however many there are in one index.

Defined results: null or empty texts, and items of fewer than two words, match nothing; repeated documents
each give their matches; items repeated under one id match once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, stored
from blockface.sources.tables import read_table

# A passage and the step to the next one, in words.
PASSAGE, STEP = 64, 32
# Share of an item's own score that a passage must reach.
THRESHOLD = 0.5
# Share of the word trigrams of question and of answer that the document must hold.
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.6, 0.5
K1, B = 1.2, 0.75
BLOCK = 16
# Parts of items in one index; an index is sent to every task.
ITEMS_PER_INDEX = 20_000

MATCH = "item_id long, score double, question_overlap double, answer_overlap double, first_word int"

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def words(text: str | None) -> list[str]:
    return [w for w in (_EDGES.sub("", w.lower()) for w in (text or "").split()) if w]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's last sentence is its answer; an item of one sentence ends in a quarter of answer."""
    *head, tail = _SENTENCE.split(text.strip())
    question, answer = words(" ".join(head)), words(tail)
    if len(question) < 3 or len(answer) < 3:
        both = question + answer
        cut = len(both) - max(3, len(both) // 4)
        return (both[:cut], both[cut:]) if cut >= 3 else (both, both)
    return question, answer


def passages(n: int) -> np.ndarray:
    """Where the passages of a text of ``n`` words begin."""
    return np.arange(0, max(1, n - PASSAGE + STEP), STEP)


def trigrams(ws: list[str]) -> set[tuple[str, ...]]:
    return {tuple(ws[i : i + 3]) for i in range(max(1, len(ws) - 2))}


def pair_bags(ws: list[str]) -> list[Counter]:
    """The pairs of neighbouring words in each indexed part of an item."""
    cuts = [ws[i : i + PASSAGE] for i in passages(len(ws)).tolist()]
    return [Counter(zip(cut, cut[1:])) for cut in cuts]


class Figures(NamedTuple):
    """What BM25 needs to know of all items: their parts, the parts' mean length, and how many hold a pair."""

    parts: int
    mean: float
    holders: dict[tuple[str, str], int]

    @classmethod
    def of(cls, bags: list[Counter]) -> Figures:
        uses = sum(sum(b.values()) for b in bags)
        return cls(len(bags), uses / max(1, len(bags)), Counter(pair for bag in bags for pair in bag))


class Postings:
    """Parts of items that hold a term, by number, with impacts and the greatest impact of each block."""

    def __init__(self, items: list[int], impacts: list[float]):
        self.items, self.impacts = items, impacts
        self.tops = [max(impacts[i : i + BLOCK]) for i in range(0, len(impacts), BLOCK)]
        self.top = max(impacts)


class Index:
    """BM25 inverted index of test items, by the ``figures`` of all items (by default these are all)."""

    def __init__(self, items: list[tuple[int, str]], figures: Figures | None = None):
        self.ids = [i for i, _ in items]
        self.parts = [tuple(map(trigrams, question_and_answer(t))) for _, t in items]
        texts = [words(t) for _, t in items]
        self.lengths = list(map(len, texts))
        # Each indexed part's item.
        self.owners = [k for k, ws in enumerate(texts) for _ in passages(len(ws))]
        self.words = {w: i + 1 for i, w in enumerate(sorted({w for ws in texts for w in ws}))}
        bags = [bag for ws in texts for bag in pair_bags(ws)]
        parts, mean, holders = figures or Figures.of(bags)
        found: dict[int, tuple[list[int], list[float]]] = {}
        for k, bag in enumerate(bags):
            length = K1 * (1 - B + B * sum(bag.values()) / mean)
            impact = {
                self.pair(*pair): np.log(1 + (parts - holders[pair] + 0.5) / (holders[pair] + 0.5)) * n * (K1 + 1) / (n + length)
                for pair, n in bag.items()
            }
            own = sum(impact.values())
            for w, x in impact.items():
                at = found.setdefault(w, ([], []))
                at[0].append(k)
                at[1].append(float(x / own))
        self.terms = np.array(sorted(found), dtype=np.int64)
        self.postings = [Postings(*found[t]) for t in sorted(found)]
        # The last entry stands for pairs that no item holds.
        self.tops = np.array([p.top for p in self.postings] + [0.0])

    def pair(self, first: str, second: str) -> int:
        return self.words[first] * (len(self.words) + 1) + self.words[second]

    def numbers(self, known: np.ndarray) -> np.ndarray:
        """The term that starts at each word of a text, given the words' numbers (0: in no item)."""
        terms = np.full(len(known), len(self.postings), dtype=np.int64)
        at = np.flatnonzero((known[:-1] > 0) & (known[1:] > 0))
        pairs = known[at] * (len(self.words) + 1) + known[at + 1]
        places = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        same = self.terms[places] == pairs
        terms[at[same]] = places[same]
        return terms

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Parts of items whose summed impacts over ``terms`` reach ``threshold``, by block-max WAND."""
        lists = [[0, self.postings[t]] for t in terms]
        found = []
        while lists:
            lists.sort(key=lambda c: c[1].items[c[0]])
            upto, pivot = 0.0, None
            for k, (_, p) in enumerate(lists):
                upto += p.top
                if upto >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = lists[pivot][1].items[lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1].items[lists[pivot + 1][0]] == item:
                pivot += 1
            ahead = lists[: pivot + 1]
            for c in ahead:  # to the block that may hold the item
                while c[0] // BLOCK + 1 < len(c[1].tops) and c[1].items[(c[0] // BLOCK + 1) * BLOCK] <= item:
                    c[0] = (c[0] // BLOCK + 1) * BLOCK
            if sum(c[1].tops[c[0] // BLOCK] for c in ahead) < threshold:
                # No item up to the nearest block end can reach the threshold.
                ends = [c[1].items[min(len(c[1].items), (c[0] // BLOCK + 1) * BLOCK) - 1] for c in ahead]
                target = max(item, min(ends)) + 1
                if pivot + 1 < len(lists):
                    target = max(item + 1, min(target, lists[pivot + 1][1].items[lists[pivot + 1][0]]))
            else:
                score, target = 0.0, item + 1
                for c in ahead:
                    while c[0] < len(c[1].items) and c[1].items[c[0]] < item:
                        c[0] += 1
                    if c[0] < len(c[1].items) and c[1].items[c[0]] == item:
                        score += c[1].impacts[c[0]]
                if score >= threshold:
                    found.append((item, score))
            for c in ahead:
                while c[0] < len(c[1].items) and c[1].items[c[0]] < target:
                    c[0] += 1
            lists = [c for c in lists if c[0] < len(c[1].items)]
        return found


class Matcher:
    """Finds an index's items in texts."""

    def __init__(self, index: Index):
        self.index = index
        # -1: only marks, no word at all; 0: a word that no item holds.
        self._words = WordCache(lambda w: index.words.get(n, 0) if (n := _EDGES.sub("", w.lower())) else -1)

    def __call__(self, text: str | None) -> list[tuple]:
        raw = (text or "").split()
        known = np.fromiter(map(self._words.__getitem__, raw), np.int64, len(raw))
        places = np.flatnonzero(known >= 0)
        if not len(places) or not self.index.ids:
            return []
        if len(places) < len(raw):
            known, raw = known[places], [raw[i] for i in places.tolist()]
        terms = self.index.numbers(known)
        # No passage scores more than the sum of its terms' greatest impacts.
        upto = np.concatenate([[0.0], np.cumsum(self.index.tops[terms])])
        starts = passages(len(raw))
        likely = upto[np.minimum(starts + PASSAGE, len(raw))] - upto[starts] >= THRESHOLD - 1e-9
        scores: dict[int, dict[int, float]] = {}
        for start in starts[likely].tolist():
            own = set(terms[start : start + PASSAGE].tolist()) - {len(self.index.postings)}
            for part, score in self.index.search(sorted(own), THRESHOLD):
                at = scores.setdefault(self.index.owners[part], {})
                at[start] = max(score, at.get(start, 0.0))
        found = []
        for item, at in sorted(scores.items()):
            question, answer = self.index.parts[item]
            reach = PASSAGE + self.index.lengths[item]
            # A part may be quoted alone at one place and the whole item stand at another.
            for start, score in sorted(at.items(), key=lambda x: (-x[1], x[0])):
                near = trigrams(words(" ".join(raw[max(0, start - reach) : start + PASSAGE + reach])))
                q, a = len(question & near) / len(question), len(answer & near) / len(answer)
                if q >= QUESTION_OVERLAP and a >= ANSWER_OVERLAP:
                    found.append((self.index.ids[item], min(1.0, score), q, a, int(places[start])))
                    break
        return found


def item_indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes of all ``items`` (item_id, text), each over a bounded number of them."""
    rows = items.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long"), "text"
    ).distinct()
    own = F.greatest(F.lit(1), F.ceil((F.size(F.split("text", r"\s+")) - PASSAGE) / STEP) + 1)
    parts = -(-(rows.agg(F.sum(own)).first()[0] or 0) * 5 // (4 * ITEMS_PER_INDEX)) or 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("int")
    figures = item_figures(rows.select(number.alias("index"), "text")) if parts > 1 else lambda k: None
    for k in range(parts):
        part = rows.where(number == k).orderBy("item_id", "text")
        yield Index([(i, t) for i, t in part.collect() if len(words(t)) > 1], figures(k))


def item_figures(items: DataFrame) -> Callable[[int], Figures]:
    """The figures of all ``items`` (index, text), for the pairs that one index needs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for index, text in zip(batch["index"], batch["text"]):
                for bag in pair_bags(ws) if len(ws := words(text)) > 1 else []:
                    # The row without a pair stands for the part itself.
                    rows += [(index, None, 1, sum(bag.values())), *((index, " ".join(p), 1, 0) for p in bag)]
            yield pd.DataFrame(rows, columns=["index", "pair", "holders", "uses"])

    counts = items.mapInPandas(count, "index int, pair string, holders long, uses long")
    per_index = stored(
        counts.groupBy("index", "pair").agg(F.sum("holders").alias("holders"), F.sum("uses").alias("uses")), "item-pairs"
    )
    parts, uses = per_index.where("pair is null").agg(F.sum("holders"), F.sum("uses")).first()
    totals = stored(per_index.where("pair is not null").groupBy("pair").agg(F.sum("holders").alias("n")), "pair-holders")

    def of(index: int) -> Figures:
        own = totals.join(per_index.where(F.col("index") == index), "pair", "left_semi").collect()
        return Figures(parts or 0, (uses or 0) / max(1, parts or 0), {tuple(r["pair"].split(" ")): r["n"] for r in own})

    return of


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id and item of every test item that a document repeats, with scores and place."""
    source = docs.select("doc_id", "text")
    names = ["doc_id", *(part.split()[0] for part in MATCH.split(", "))]
    kind = source.schema["doc_id"].dataType.simpleString()

    def finder(index: Index):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            match = Matcher(index)
            for batch in batches:
                rows = [(d, *m) for d, t in zip(batch["doc_id"], batch["text"]) for m in match(t)]
                yield pd.DataFrame(rows, columns=names)

        return run

    found = None
    for index in item_indexes(items):
        part = source.mapInPandas(finder(index), f"doc_id {kind}, {MATCH}")
        found = part if found is None else found.unionAll(part)
    return found


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it repeats."""
    return contaminated(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item."""
    kept = docs
    for index in item_indexes(read_table(spark, base_dir, "benchmark")):

        def run(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            match = Matcher(index)
            for batch in batches:
                yield batch[[not match(t) for t in batch["text"]]]

        kept = kept.mapInPandas(run, docs.schema)
    return kept

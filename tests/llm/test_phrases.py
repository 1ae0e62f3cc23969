"""Phrase mining against counting every phrase of every text.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from blockface.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n int, phrase string"


def plain_collocations(rows, least, longest, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, longest + 1):
                    if i + k <= len(words):
                        counts[lang or "und"][tuple(words[i : i + k])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("seed, places, most", [(1, 1 << 20, 2000), (2, 37, 2000), (3, 1 << 20, 5)])
def test_phrases_equal_counting_everything(spark, scratch, monkeypatch, seed, places, most):
    monkeypatch.setattr(phrases, "PLACES", places)
    monkeypatch.setattr(phrases, "BUFFER_BYTES", 3000)
    rnd = random.Random(seed)
    words = ["the", "The", "of", "tree", "élan", "ÉLAN", "x\xa0y", "東京", "a\0b", "red", "blue", "\x1c"]
    fixed = ["new york city hall", "red blue red blue", "as well as", "of the of the of"]
    rows = []
    for i in range(400):
        parts = [rnd.choice(fixed) if rnd.random() < 0.3 else rnd.choice(words) for _ in range(rnd.randint(0, 25))]
        text = "".join(p + rnd.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!"]) for p in parts)
        rows.append((i, text, rnd.choice(["en", "en", "en", "fr", None, "und"]), 1, "x"))
    rows += [(900, None, "en", 1, "x"), (901, "", None, 1, "x"), (902, " \n. ", "de", 1, "x"), *rows[:5]]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/docs")
    found = phrases.collocations(spark.read.parquet(f"{scratch}/docs"), 30, 4, most)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 30, 4, most)


def test_full_filter_changes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 15)
    rnd = random.Random(9)
    rows = [(i, " ".join(f"w{int(rnd.paretovariate(0.6))}" for _ in range(300)), "en", 1, "x") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/docs")
    found = phrases.collocations(spark.read.parquet(f"{scratch}/docs"))
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 30, 4, 2000)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []

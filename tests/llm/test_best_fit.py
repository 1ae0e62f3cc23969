"""Best-fit packing against a packing document by document, and ids against the tokenizer itself.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blockface.llm import best_fit

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], best_fit.VOCABULARY)


def sequences_one_by_one(sizes, length):
    """Number of sequences when each document in turn takes the tightest room."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        room = min(fitting, default=length)
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    return len(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_packing_one_by_one(seed):
    rnd = random.Random(seed)
    length = rnd.choice([7, 32, 100])
    counts = {rnd.randint(1, length): rnd.choice([1, 2, 9, 60]) for _ in range(rnd.randint(0, 25))}
    slots = best_fit.plan_slots(counts, length)
    fill = {}
    for size, n in counts.items():
        own = slots[slots["size"] == size]
        for rank in range(n):
            s = own[own["rank"] <= rank].iloc[-1]
            turn, within = divmod(rank - s["rank"], s["each"])
            fill.setdefault(s["sequence"] + turn, []).append((s["offset"] + within * size, size))
    for pieces in fill.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= length
    assert len(fill) == sequences_one_by_one([s for s, n in counts.items() for _ in range(n)], length)


def test_documents_are_packed_whole(spark, scratch):
    rnd = random.Random(3)
    words = ["Tree", "naïve", "don't", "東京", "x9", " ", "a\x1cb", "ét", "<|endoftext|>", "ΣΑΣ", "İx", "½²", "it'll.", "a\0b", "ÅNGSTRÖM", "Ωmega", "\t", "\n\n", "--"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n ", "z" * 300, "same words", "same words", "y " * 70]
    rows = [(None if i == 5 else i, t, 9, 9) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, part int, length int").repartition(4).write.parquet(f"{scratch}/docs")
    length = 64
    found = best_fit.pack_best_fit(spark.read.parquet(f"{scratch}/docs"), VOCABULARY, length).collect()

    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {}
    for key, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), length)):
            expected[key, piece] = (at, len(ids[at : at + length]), ids[at : at + length].tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids) for r in found} == expected
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in found)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= length
    assert len(sequences) == sequences_one_by_one([n for _, n, _ in expected.values()], length)


def test_empty_table_packs_to_nothing(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_best_fit(docs, VOCABULARY).collect() == []

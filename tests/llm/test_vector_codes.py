"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from blockface.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, part int, code string"


def plain_codes(rows, parts, entries, rounds):
    kept = [
        (key, [math.floor(256 * float(np.float32(x))) for x in v])
        for key, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort()
    width = len(kept[0][1]) // parts
    part_of = lambda v, p: v[p * width : (p + 1) * width]
    codebooks = [[part_of(v, p) for _, v in kept[:entries]] for p in range(parts)]

    def choose(v, p):
        squares = [sum((a - b) ** 2 for a, b in zip(part_of(v, p), e)) for e in codebooks[p]]
        return squares.index(min(squares)), min(squares)

    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for _, v in kept:
                own[choose(v, p)[0]].append(part_of(v, p))
            for i, found in own.items():
                codebooks[p][i] = [sum(c) // len(found) for c in zip(*found)]
    chosen = [(key, [choose(v, p) for p in range(parts)]) for key, v in kept]
    return sorted(
        (key, "".join(f"{i:02x}" for i, _ in found), sum(e for _, e in found)) for key, found in chosen
    ), codebooks


@pytest.mark.parametrize("chunk_bytes, spread", [(4_000_000, 0.4), (16_000, 0.4), (4_000_000, 0.01)])
def test_codes_equal_plain_version(spark, scratch, monkeypatch, chunk_bytes, spread):
    monkeypatch.setattr(vector_codes, "CHUNK_BYTES", chunk_bytes)
    rnd = random.Random(5)
    centres = [[rnd.uniform(-1, 1) for _ in range(12)] for _ in range(9)]
    vectors = [[rnd.gauss(c, spread) for c in rnd.choice(centres)] for _ in range(900)]
    vectors += [vectors[0]] * 300 + [None, [None, *vectors[1][1:]], [math.nan] * 12, [*vectors[1][1:], -math.inf]]
    rows = [(i, None if i % 7 == 0 else i % 3, v, 1, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/vectors")
    found, codebooks = vector_codes.compress(spark.read.parquet(f"{scratch}/vectors"), parts=4, entries=20)
    expected, plain = plain_codes([(r[0], r[2]) for r in rows], 4, 20, vector_codes.ROUNDS)
    assert codebooks.tolist() == plain
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == expected


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.array(list(product(range(8), repeat=3)))
    order = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, 1, None, 1, "x"), (2, 1, [], 1, "x"), (3, None, [math.inf] * 4, 1, "x")]):
        found, codebooks = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
        assert found.collect() == [] and codebooks.size == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, None, [1.0, 2.0], 1, "x")] * 3 + [(None, 4, [0.5, 0.5], 1, "x")]
    found, codebooks = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=2)
    codes = sorted((r.vec_id or 0, r.label, r.code, r.error) for r in found.collect())
    # Both entries start alike; the first one takes all parts, then keeps the vector without an id.
    assert codes == [(0, 4, "0000", 0)] + [(1, None, "0101", 0)] * 3
    assert codebooks.tolist() == [[[128], [256]], [[128], [512]]]

"""The summary of most-ticketed addresses keeps its size and its stated error."""

from __future__ import annotations

import random
from collections import Counter

from blockface.streaming.sources import TICKET_STREAM_SCHEMA, ticket_stream
from blockface.streaming.top_addresses import (
    ADDRESS, LATEST, add_to_summary, capacity_for, count_addresses, read_top_addresses, top_address_stream,
)
from blockface.sources.versions import read_part

SHARE = 1 / 10


def batch(spark, houses):
    rows = [("s", "01/02/2016", "NY", h, "a st", "f", None) for h in houses]
    return spark.createDataFrame(rows, TICKET_STREAM_SCHEMA)


def test_summary_keeps_its_bounds(spark):
    rng = random.Random(3)
    summary, exact, capacity = None, Counter(), 8
    for _ in range(4):
        houses = [str(min(int(rng.paretovariate(0.7)), 500)) for _ in range(300)]
        exact.update(houses)
        summary = add_to_summary(summary, count_addresses(batch(spark, houses + ["", "  "])), capacity).checkpoint()
        rows = {r["house_number"]: r for r in summary.collect()}
        totals = rows.pop(None)
        assert totals["tickets"] == sum(exact.values())
        assert 0 < totals["short"] <= totals["tickets"] / capacity
        assert len(rows) <= capacity
        for house, n in exact.items():
            held = rows[house]["tickets"] if house in rows else 0
            assert n - totals["short"] <= held <= n


def test_stream_reports_frequent_addresses_after_restarts(spark, scratch):
    rng = random.Random(4)
    exact = Counter()
    for wave in range(3):
        houses = ["7"] * 40 + ["9"] * 25 + [str(rng.randrange(100, 900)) for _ in range(100)]
        exact.update(houses)
        batch(spark, houses).coalesce(1).write.parquet(f"{scratch}/arrivals/{wave}")
        top_address_stream(ticket_stream(spark, f"{scratch}/arrivals/*"), f"{scratch}/t", f"{scratch}/c", SHARE)
    total = sum(exact.values())
    assert read_part(spark, f"{scratch}/t", LATEST).count() <= capacity_for(SHARE) + 1
    got = {r["house_number"]: r["tickets"] for r in read_top_addresses(spark, f"{scratch}/t", SHARE).collect()}
    assert {h for h, n in exact.items() if n > SHARE * total} <= set(got)
    assert all(exact[h] >= SHARE * total / 2 and abs(exact[h] - n) <= SHARE * total / 2 for h, n in got.items())


def test_replayed_batch_counts_once(spark, scratch, monkeypatch):
    """A batch that fails after its summary was stored is run again from the summary before it."""
    from blockface.streaming import top_addresses

    batch(spark, ["1"] * 5).coalesce(1).write.parquet(f"{scratch}/arrivals/0")
    run = lambda: top_address_stream(ticket_stream(spark, f"{scratch}/arrivals/*"), f"{scratch}/t", f"{scratch}/c")
    run()
    batch(spark, ["1"] * 3 + ["2"]).coalesce(1).write.parquet(f"{scratch}/arrivals/1")
    commit = top_addresses.commit_parts

    def commit_and_fail(*args):
        commit(*args)
        raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(top_addresses, "commit_parts", commit_and_fail)
    try:
        run()
    except Exception as stopped:
        assert "stopped after the commit" in str(stopped)
    else:
        raise AssertionError("the stream should have stopped")
    monkeypatch.setattr(top_addresses, "commit_parts", commit)
    run()
    got = read_top_addresses(spark, f"{scratch}/t")
    assert {(r["house_number"], r["tickets"]) for r in got.collect()} == {("1", 8), ("2", 1)}
    assert got.columns == [*ADDRESS, "tickets"]

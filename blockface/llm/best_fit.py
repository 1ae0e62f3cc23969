"""Best-fit packing of whole documents into as few training sequences as possible.

Documents of equal length are interchangeable, so the packing is planned over the
histogram of lengths instead of over documents.  From the longest length down, each
length fills the sequences whose free room fits it most tightly; sequences with the
same room are handled as one range.  The plan's size depends on the sequence length,
never on the number of documents.  Documents then take the planned slots by their
rank within their length, which comes from counts per task and length.

Only documents longer than a sequence are cut: into full sequences and a last piece
that is packed like a document.

Defined results: a null or empty text is its closing id alone; repeated rows are
packed once each; rows without a doc_id are packed too; an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from itertools import count
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, keep_keys, stored, visible_bytes, with_fields

SEQUENCE_LENGTH = 2048
CLOSING_ID = 0
VOCABULARY = "word_bpe_49k.json"
# Longer words are encoded anew each time they occur, so that the cache stays small.
CACHED_CHARS = 40
CACHED_WORDS = 600_000

PIECE = "piece int, start long, length long, ids_crc32 long, part int, place long, ids binary"


def word_encoder(path: str) -> Callable[[str], bytes]:
    """The vocabulary file as an encoder of one word to little-endian 32-bit ids.

    Words of Latin letters, digits and marks are merged by the faster of two libraries,
    in which a zero byte stands for the end of a word.  All others, and those that may
    hold a special token, go to the library that the file is made for.
    """
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    byte_of = visible_bytes()
    ranks = {}
    for token, i in described["model"]["vocab"].items():
        word = token.removesuffix("</w>")
        ranks.setdefault(bytes(byte_of[c] for c in word) + b"\0" * (word != token), i)
    merged = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
    pieces = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    # Without the dotted capital I, whose lower case is two characters.
    latin = re.compile(r"[!-~\u00a1-\u012f\u0131-\u024f]+").fullmatch

    def encode(word: str) -> bytes:
        if latin(word) and "<|" not in word:
            parts = [word.lower()] if word.isalpha() else pieces.findall(word.lower())
            ids = merged.encode_ordinary("\0".join(parts) + "\0")
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    return encode


def encoder(path: str) -> Callable[[str], bytes]:
    """An encoder of whole texts.

    The vocabulary drops white space and never merges across it, so a word has the
    same ids wherever it stands.
    """
    ids = word_encoder(path)
    short = WordCache(ids, CACHED_WORDS)

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if max(map(len, words)) <= CACHED_CHARS:
            return b"".join(map(short.__getitem__, words))
        return b"".join([short[w] if len(w) <= CACHED_CHARS else ids(w) for w in words])

    return encode


def tokenize(docs: DataFrame, vocabulary: str, length: int, keep_ids: bool) -> DataFrame:
    """The pieces of all documents, each with its place among the task's pieces of equal length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(vocabulary), TaskContext.get().partitionId()
        places = [count() for _ in range(length + 1)]
        closing = np.array([CLOSING_ID], "<u4").tobytes()
        for batch in batches:
            owners, rows = [], []
            for owner, text in enumerate(batch["text"]):
                ids = encode(text.as_py() or "") + closing
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    size = len(own) // 4
                    owners.append(owner)
                    rows.append((piece, at // 4, size, zlib.crc32(own), part, next(places[size]), own if keep_ids else None))
            columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), fields)] if rows else [
                pa.array([], type=f.type) for f in fields
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owners, pa.int64())), *columns], ["doc_id", *(f.name for f in fields)]
            )

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [pa.field(n, kinds[k]) for n, k in (p.split() for p in PIECE.split(", "))]
    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, with_fields(source.drop("text").schema, PIECE))


def plan_slots(counts: dict[int, int], length: int) -> pd.DataFrame:
    """Slots for ``counts[size]`` pieces of each size, in sequences of ``length``.

    Each row places the ranks from ``rank`` on, up to the next row of the same size:
    ``each`` of them per sequence, from ``sequence`` on, one after another from ``offset``.
    """
    slots = []
    # Ranges (first sequence, number of sequences) by the room left in each, and the rooms in use.
    ranges: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    used = 0

    def free(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in ranges:
                ranges[room] = []
                insort(rooms, room)
            ranges[room].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            tightest = bisect_left(rooms, size)
            if tightest < len(rooms):
                room = rooms[tightest]
                first, n = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[tightest]
            else:
                room, first, n = length, used, -(-left // (length // size))
                used += n
            each = room // size
            full = min(n, left // each)
            if full:
                slots.append((size, rank, each, first, length - room))
                free(room - each * size, first, full)
                rank, left, first, n = rank + full * each, left - full * each, first + full, n - full
            if left and n:
                slots.append((size, rank, left, first, length - room))
                free(room - left * size, first, 1)
                left, first, n = 0, first + 1, n - 1
            free(room, first, n)
    return pd.DataFrame(slots, columns=["size", "rank", "each", "sequence", "offset"], dtype=np.int64).sort_values(
        ["size", "rank"], ignore_index=True
    )


def pack_best_fit(
    docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = True
) -> DataFrame:
    """Pieces of all documents with the sequence and offset where each one lies.

    ``ids`` holds the piece's ids as little-endian 32-bit numbers, or null unless ``keep_ids``.
    """
    pieces = stored(tokenize(docs, vocabulary, length, keep_ids), "pieces")
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "lengths")
    # At most one row per length.
    slots = plan_slots({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, length)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(
        counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "ranks"
    )

    @F.pandas_udf("sequence_id long, offset long")
    def slot(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts = np.searchsorted(slots["size"].to_numpy(), size.to_numpy())
        ends = np.searchsorted(slots["size"].to_numpy(), size.to_numpy(), "right")
        at, ranks = starts.copy(), slots["rank"].to_numpy()
        # All rows look for the last slot that starts at their rank or before it, by halving.
        while (ends - at > 1).any():
            middle = (at + ends) // 2
            below = ranks[middle] <= rank.to_numpy()
            at, ends = np.where(below, middle, at), np.where(below, ends, middle)
        own = slots.iloc[at].reset_index(drop=True)
        turn, within = np.divmod(rank.to_numpy() - own["rank"], own["each"])
        return pd.DataFrame({"sequence_id": own["sequence"] + turn, "offset": own["offset"] + within * size.to_numpy()})

    placed = keep_keys(pieces, firsts, ["part", "length"], "inner").withColumn(
        "slot", slot("length", F.col("first") + F.col("place"))
    )
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset", "ids")


def best_fit_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies, in nearly the fewest possible sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_best_fit(documents(spark, base_dir), vocabulary, keep_ids=False).drop("ids")

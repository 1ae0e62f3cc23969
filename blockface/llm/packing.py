"""Packing of tokenized documents into fixed-length training sequences.

All documents form one long run of token ids, cut every ``length`` ids.  The
first pass tokenizes, stores the ids and notes where each document starts within
its partition.  Prefix sums over the partitions' totals - one row per partition -
turn these starts into global offsets.  The second pass cuts each document where
a sequence ends; a document across a boundary yields one record on either side.
Only the last sequence can be short.

Defined results: a null or empty text is its closing id alone; repeated rows are
packed once each; a document of any length is cut into as many pieces as it spans.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockface.llm.common import WordCache, documents, stored

SEQUENCE_LENGTH = 2048
CLOSING_ID = 1
VOCABULARY = "byte_bpe_50k.json"
# How this byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def encoder(path: str):
    """The byte-level vocabulary file as an encoder of text to an array of ids.

    A byte-level file writes each byte as a visible character: printable ones
    stand for themselves, the others for code points from 256 on.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
    ranks = {
        bytes(byte_of[c] for c in token): i
        for token, i in described["model"]["vocab"].items()
        if token not in special
    }
    made = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    same = cache(lambda: Tokenizer.from_file(path))

    def whole(text: str) -> bytes:
        try:
            return made.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            # A run of some 100,000 white spaces is too long for this encoder's pattern; the other takes any.
            return np.array(same().encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    # No merge crosses a single space, so words repeat with the same ids; a word that
    # touches other white space (None) has its text encoded in one go.
    after_space = WordCache(lambda word: whole(" " + word) if word and word == word.strip() else None)

    def encode(text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        ids = list(map(after_space.__getitem__, rest))
        if None in ids or first != first.strip() or (rest and not first):
            return np.frombuffer(whole(text), "<u4")
        return np.frombuffer(b"".join([whole(first), *ids]), "<u4")

    return encode


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its id, the ids as bytes, and its start within its partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, at, part = encoder(vocabulary), 0, TaskContext.get().partitionId()
        for batch in batches:
            ids = [np.append(encode(t or ""), CLOSING_ID).astype("<u4") for t in batch["text"]]
            sizes = np.array([len(i) for i in ids], dtype=np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "part": part,
                    "part_start": starts,
                    "size": sizes,
                    "ids": [i.astype("<u2").tobytes() if i.max() < 1 << 16 else i.tobytes() for i in ids],
                }
            )

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInPandas(run, f"doc_id {kind}, part int, part_start long, size long, ids binary")


def pack(
    docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = True
) -> DataFrame:
    """Pieces of all documents, with the sequence and offset where each one lies.

    ``ids`` holds the piece's ids as little-endian 32-bit numbers, or null unless ``keep_ids``.
    """
    tokens = stored(tokenize(docs, vocabulary), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("size").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset"))
    # One row per partition of the first pass.
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", "size", "ids", (F.col("part_offset") + F.col("part_start")).alias("at")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, size, raw, at in zip(batch["doc_id"], batch["size"], batch["ids"], batch["at"]):
                ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * size else "<u4").astype("<u4")
                start = 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    n = min(size - start, length - offset)
                    piece = ids[start : start + n].tobytes()
                    rows.append((key, start, n, zlib.crc32(piece), size, sequence, offset, piece if keep_ids else None))
                    start += n
            yield pd.DataFrame(
                {
                    name: pd.Series(column, dtype="Int64" if name != "ids" else object)
                    for name, column in zip(names, zip(*rows))
                }
                if rows
                else {name: [] for name in names}
            )

    kind = placed.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(p.split()[0] for p in PIECE.split(", "))]
    return placed.mapInPandas(cut, f"doc_id {kind}, {PIECE}")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(documents(spark, base_dir), vocabulary_path(), keep_ids=False).drop("ids")

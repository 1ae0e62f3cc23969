"""Compression of vectors to short codes, by one exact integer codebook per part of the vector.

Components become whole numbers, ``floor(256 * x)``, and vectors are cut into equal
parts.  Each part position has a codebook that starts as the parts of the first
vectors and is refined in rounds: every part goes to its nearest entry, and each
entry moves to the mean of its parts.  A vector's code is the index of its nearest
entry in each codebook.

Vectors are stored once, in chunks.  Within a chunk the parts of each position are
sorted along a Hilbert curve and laid out in flat blocks of neighbours, each with the
box around its parts and their sum.  In every round, the distances between a box and
the entries leave a shortlist: an entry whose least distance to the box is above some
other entry's greatest one is nearest to nothing inside.  A block with one entry on
its shortlist goes there whole, by its sum; only the others have distances computed,
all in whole numbers.

Defined results: vectors that are null, or hold null or non-finite components, are
left out, and so are those whose number of components differs from the first
vector's.  Equal ids are ordered by their vectors, null ids come last.  Fewer
vectors than entries give a smaller codebook, none give no rows.
Components beyond ``LARGEST`` end the job with an error, as their squares would not fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockface.llm.common import keep_keys, prepare, stored, with_fields
from blockface.sources.tables import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Parts of one block, and bytes of one chunk of vectors.
BLOCK = 64
CHUNK_BYTES = 4_000_000
# Largest size of a scaled component.
LARGEST = 1 << 24
_KEY_BITS = 60


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each point (rows of whole numbers) along a Hilbert curve through their box.

    Of points with more dimensions than a key has bits, the widest ones are used.
    """
    spread = points.max(0) - points.min(0)
    chosen = np.sort(np.argsort(-spread, kind="stable")[:_KEY_BITS])
    points, dims = points[:, chosen] - points[:, chosen].min(0), len(chosen)
    bits = max(1, min(_KEY_BITS // dims, int(spread.max()).bit_length()))
    axes = list((points >> max(0, int(spread.max()).bit_length() - bits)).T.copy())
    # From the coarsest cell down: each cell's curve is a turned or mirrored copy of its parent's.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(dims):
            upper = (axes[axis] >> level) & 1
            swapped = (axes[0] ^ axes[axis]) & np.where(upper, 0, below)
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
            if axis:
                axes[axis] = axes[axis] ^ swapped
    # Neighbouring cells differ in one bit, so the bits are a Gray code of the place.
    keys = np.zeros(len(points), np.int64)
    bit = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            bit = bit ^ ((axes[axis] >> level) & 1)
            keys = keys << 1 | bit
    return keys


def _blocks(n: int) -> np.ndarray:
    return np.arange(0, n, BLOCK)


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, codebook: np.ndarray) -> tuple:
    """Blocks that go to one entry whole, that entry, and for the parts of all other blocks
    their place, nearest entry and squared distance."""
    near = np.zeros((len(low), len(codebook)), np.int64)
    far = np.zeros_like(near)
    for d in range(points.shape[1]):
        entry = codebook[:, d]
        under, over = low[:, d, None] - entry, entry - high[:, d, None]
        near += np.maximum(np.maximum(under, over), 0) ** 2
        far += np.maximum(np.abs(under), np.abs(over)) ** 2
    shortlist = near <= far.min(1, keepdims=True)
    whole = shortlist.sum(1) == 1
    block, entry = np.nonzero(shortlist & ~whole[:, None])
    at = np.minimum(block[:, None] * BLOCK + np.arange(BLOCK), len(points) - 1)
    distance = np.zeros(at.shape, np.int64)
    for d in range(points.shape[1]):
        distance += (points[at, d] - codebook[entry, d, None]) ** 2
    # The entry's index below the distance lets the lower one win a tie.
    ranked = distance * len(codebook) + entry[:, None]
    first = np.flatnonzero(np.diff(block, prepend=-1))
    best = np.minimum.reduceat(ranked, first, axis=0) if len(first) else ranked
    places = (block[first][:, None] * BLOCK + np.arange(BLOCK)).ravel()
    inside = places < len(points)
    squared, index = np.divmod(best.ravel()[inside], len(codebook))
    return np.flatnonzero(whole), shortlist[whole].argmax(1), places[inside], index, squared


class Chunk:
    """Vectors as whole numbers, with the parts of each position in Hilbert order."""

    FIELDS = "points binary, places binary, low binary, high binary, sums binary"

    @staticmethod
    def pack(vectors: np.ndarray, parts: int) -> list[list[bytes]]:
        """The columns of ``FIELDS`` for a chunk of ``vectors``."""
        columns = [[] for _ in range(5)]
        for points in np.split(vectors, parts, axis=1):
            places = np.argsort(hilbert_keys(points), kind="stable")
            points, starts = points[places], _blocks(len(points))
            found = points, places, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
            for column, values in zip(columns, (*found, np.add.reduceat(points, starts))):
                column.append(values)
        kinds = ("<i4", "<i4", "<i4", "<i4", "<i8")
        return [[np.stack(c).astype(k).tobytes()] for c, k in zip(columns, kinds)]

    def __init__(self, row: dict, parts: int, width: int):
        read = lambda name, kind: np.frombuffer(row[name], kind).astype(np.int64).reshape(parts, -1)
        self.places = read("places", "<i4")
        self.points, self.low, self.high, self.sums = (
            read(name, kind).reshape(parts, -1, width)
            for name, kind in (("points", "<i4"), ("low", "<i4"), ("high", "<i4"), ("sums", "<i8"))
        )

    def totals(self, part: int, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the parts that are nearest to each entry."""
        points = self.points[part]
        blocks, to, places, index, _ = nearest(points, self.low[part], self.high[part], codebook)
        sums, counts = np.zeros_like(codebook), np.bincount(index, minlength=len(codebook))
        np.add.at(sums, index, points[places])
        np.add.at(sums, to, self.sums[part][blocks])
        np.add.at(counts, to, np.minimum(BLOCK, len(points) - blocks * BLOCK))
        return sums, counts

    def codes(self, part: int, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance for each vector's part, in the order of the vectors."""
        points = self.points[part]
        blocks, to, places, index, squared = nearest(points, self.low[part], self.high[part], codebook)
        code, error = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
        code[places], error[places] = index, squared
        for block, entry in zip(blocks.tolist(), to.tolist()):
            own = slice(block * BLOCK, (block + 1) * BLOCK)
            code[own], error[own] = entry, ((points[own] - codebook[entry]) ** 2).sum(1)
        order = np.argsort(self.places[part])
        return code[order], error[order]


def whole_vectors(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which ``vectors`` are usable, and these as whole numbers."""
    sizes = np.array([-1 if v is None else v for v in vectors.value_lengths().to_pylist()], np.int64)
    values = vectors.flatten()
    flat = values.to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(np.maximum(sizes, 0))
    broken = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    usable = (sizes > 0) & (broken[ends] == broken[ends - np.maximum(sizes, 0)])
    if width is not None:
        usable &= sizes == width
    if not usable.any():
        return usable, np.zeros((0, width or 0), np.int64)
    scaled = np.floor(flat[np.repeat(usable, np.maximum(sizes, 0))] * SCALE)
    if np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components reach {np.abs(scaled).max() / SCALE:g}; at most {LARGEST / SCALE:g} is possible")
    return usable, scaled.astype(np.int64).reshape(int(usable.sum()), -1)


def store_chunks(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """``vectors`` (vec_id, label, embedding) as rows of many vectors each, stored in Hilbert blocks."""
    most = max(BLOCK, CHUNK_BYTES // (4 * width) // BLOCK * BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, points, size = [], [], 0

        def chunk() -> pa.RecordBatch:
            keys = pa.Table.from_batches(held).combine_chunks()
            lists = [
                pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), keys[c].combine_chunks())
                for c in keys.column_names
            ]
            binary = [pa.array(c, pa.binary()) for c in Chunk.pack(np.concatenate(points), parts)]
            return pa.RecordBatch.from_arrays([*lists, *binary], [*keys.column_names, *names])

        for batch in batches:
            usable, found = whole_vectors(batch["embedding"], width)
            keys = batch.select(["vec_id", "label"]).filter(pa.array(usable))
            at = 0
            while at < len(found):
                n = min(most - size, len(found) - at)
                held.append(keys.slice(at, n))
                points.append(found[at : at + n])
                at, size = at + n, size + n
                if size == most:
                    yield chunk()
                    held, points, size = [], [], 0
        if size:
            yield chunk()

    names = [f.split()[0] for f in Chunk.FIELDS.split(", ")]
    source = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    schema = f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, {Chunk.FIELDS}"
    return stored(source.mapInArrow(run, schema), "chunks")


def refined(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` (part, entry, component) with each entry moved to the floored mean of its parts."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row, parts, width)
                for part in range(parts):
                    more, n = chunk.totals(part, codebooks[part])
                    sums[part] += more
                    counts[part] += n
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], list(sums[part, entry])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))],
            ["part", "entry", "n", "sums"],
        )

    names = [f.split()[0] for f in Chunk.FIELDS.split(", ")]
    found = chunks.select(*names).mapInArrow(run, "part int, entry int, n long, sums array<long>")
    total = lambda c: F.sum(c.cast("decimal(38,0)"))
    # One row per entry and part, whatever the number of vectors.
    rows = found.groupBy("part", "entry").agg(
        total(F.col("n")).alias("n"), F.array(*[total(F.col("sums")[d]) for d in range(width)]).alias("sums")
    ).collect()
    moved = codebooks.copy()
    for r in rows:
        moved[r["part"], r["entry"]] = [int(s) // int(r["n"]) for s in r["sums"]]
    return moved


def coded(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits per part) and error of every vector."""
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(names).to_pylist()):
                chunk = Chunk(row, parts, width)
                codes, errors = zip(*(chunk.codes(p, codebooks[p]) for p in range(parts)))
                text = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                digits = [text[k : k + 2 * parts] for k in range(0, len(text), 2 * parts)]
                keys = [batch[c].slice(i, 1).flatten() for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(digits), pa.array(np.sum(errors, axis=0))], ["vec_id", "label", "code", "error"]
                )

    names = [f.split()[0] for f in Chunk.FIELDS.split(", ")]
    kinds = [chunks.schema[c].dataType.elementType.simpleString() for c in ("vec_id", "label")]
    return chunks.mapInArrow(run, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long")


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, label, embedding), and the codebooks to read them with.

    The number of components must be a multiple of ``parts``, and ``entries`` at most 256.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    sound = F.size("embedding") > 0
    sound &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    # As many rows as a codebook has entries.
    first = vectors.where(F.col("embedding").isNotNull() & sound).orderBy(*order).limit(entries).select("embedding").collect()
    width = len(first[0]["embedding"]) if first else parts
    if width % parts:
        raise ValueError(f"{width} components do not make {parts} equal parts")
    start = pa.array([r["embedding"] for r in first if len(r["embedding"]) == width], pa.list_(pa.float64()))
    _, points = whole_vectors(start, width)
    codebooks = points.reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()
    chunks = store_chunks(vectors if first else vectors.limit(0), width, parts)
    for _ in range(rounds if first else 0):
        codebooks = refined(chunks, codebooks)
    return coded(chunks, codebooks), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code and error of every embedding, with the error of all embeddings of its label."""
    found, codebooks = compress(read_table(prepare(spark), base_dir, "embeddings"))
    none = F.col("label").isNull().alias("unlabelled")
    label = F.coalesce("label", F.lit(0)).alias("label")
    rows = stored(found.select("vec_id", "code", "error", none, label), "codes")
    by_label = stored(rows.groupBy("unlabelled", "label").agg(F.sum("error").alias("label_error")), "label-errors")
    return keep_keys(rows, by_label, ["unlabelled", "label"], "inner").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )

"""Compress vectors to one short code for each part, by codebooks of whole numbers that are learned exactly.

The nearest codebook entry is found after an integer Walsh-Hadamard transform of parts and entries, which
multiplies every squared distance by the same power of two. Its first coefficients, in
order of sign changes, hold most of a smooth vector's size. Squared differences are summed in that order, and an
entry is out as soon as its sum passes the whole distance of another one. All arithmetic is on 64-bit whole numbers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Coefficients summed for every entry before the first ones are ruled out, and vectors compared at once.
_FIRST, _BLOCK = 4, 4096


def sequency_order(width: int) -> np.ndarray:
    """The rows of the natural Hadamard matrix of a power of two, sorted by their number of sign changes."""
    bits = width.bit_length() - 1
    gray = np.arange(width) ^ np.arange(width) >> 1
    return sum((gray >> b & 1) << (bits - 1 - b) for b in range(bits)) + np.zeros(width, np.int64)


def transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, filled up with zeros to a power of two, in sequency order."""
    n, given = rows.shape
    width = 1 << max(given - 1, 0).bit_length()
    out = np.zeros((n, width), np.int64)
    out[:, :given] = rows
    half = 1
    while half < width:
        pairs = out.reshape(n, width // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return out[:, sequency_order(width)]


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed row the nearest transformed entry, the first of equals, and the squared distance."""
    n, width = rows.shape
    sums = np.zeros((n, len(entries)), np.int64)
    for at in range(min(_FIRST, width)):
        sums += (rows[:, at, None] - entries[None, :, at]) ** 2
    guess = sums.argmin(axis=1)
    most = ((rows - entries[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= most[:, None])
    left = sums[row, entry]
    at, step = _FIRST, _FIRST
    while at < width:
        left = left + ((rows[row, at : at + step] - entries[entry, at : at + step]) ** 2).sum(axis=1)
        alive = left <= most[row]
        row, entry, left = row[alive], entry[alive], left[alive]
        at, step = at + step, 2 * step
    starts = np.searchsorted(row, np.arange(n))
    least = np.minimum.reduceat(left, starts) if n else left
    best = np.flatnonzero(left == least[row])
    chosen = entry[best[np.searchsorted(row[best], np.arange(n))]]
    return chosen, least // width


@dataclass(frozen=True)
class Codebooks:
    """Learned entries: whole numbers by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, scale: int, parts: int) -> DataFrame:
    """The usable vectors as whole numbers ``vector``, each filled up with zeros to a multiple of ``parts``."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    usable = vectors.where(x.isNotNull() & finite)
    width = usable.agg(F.coalesce(F.max(F.size(x)), F.lit(0))).first()[0]
    width += -width % parts
    # Squared distances of larger numbers would not fit into 64 bits.
    limit = (1 << 30) // max(1 << max(width // parts - 1, 0).bit_length(), 1)
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(limit)), F.lit(-limit)))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x)))
    return usable.withColumn("vector", filled)


def _matrix(column: pa.ListArray, parts: int) -> np.ndarray:
    """A column of equally long vectors as rows, parts and positions."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _assigned(vectors: np.ndarray, books: list[np.ndarray]):
    """The chosen entries and distances of some vectors, part by part, for one block after another."""
    for at in range(0, len(vectors), _BLOCK):
        some = vectors[at : at + _BLOCK]
        for part, book in enumerate(books):
            yield at, part, some[:, part], *nearest_entries(transform(some[:, part]), book)


def refined(table: DataFrame, books: Codebooks) -> Codebooks:
    """One round: assign all parts, and replace each used entry by the floor of its parts' mean.

    Tasks sum their own vectors first. What reaches the Spark driver has the size of the codebooks.
    """
    parts, entries, width = books.entries.shape
    shared = table.sparkSession.sparkContext.broadcast([transform(book) for book in books.entries])

    def sum_up(batches):
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, part, rows, chosen, _ in _assigned(_matrix(batch.column(0), parts), shared.value):
                np.add.at(sums[part], chosen, np.c_[rows, np.ones(len(rows), np.int64)])
        place = np.flatnonzero(np.repeat(sums[:, :, -1].ravel() > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    totals = table.select("vector").mapInArrow(sum_up, "place long, total long")
    rows = totals.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[rows.column("place").to_numpy()] = rows.column("total").to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    shared.unpersist()
    return Codebooks(np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books.entries))


def vector_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, Codebooks]:
    """Learn a codebook for each part position from all vectors, and code every vector with it.

    ``vectors`` has vec_id and embedding; each component x becomes the whole
    number floor(scale * x). Returns the rows with columns ``codes`` (the chosen entry of
    each part) and ``error`` (their squared distances, summed) in place of the embedding, and
    the codebooks. They start as the vectors of the smallest ids; ``entries`` is 256 at most.
    Vectors that are null or have a null or non-finite component are left out. A vector shorter than the longest
    counts as filled up with zeros. Whole numbers are held to a limit of 2^30 by the part's width (2^26 for 16 components).
    Repeated rows count each; rows without an id come last at the start. An empty table gives no rows and empty codebooks.
    """
    usable = whole_vectors(vectors, scale, parts).drop("embedding", "codes", "error")
    table = stored(usable, "whole-vectors")
    first = table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
    start = _matrix(first.column(0).combine_chunks(), parts) if first.num_rows else np.zeros((0, parts, 0), np.int64)
    books = Codebooks(start.transpose(1, 0, 2))
    for _ in range(rounds if first.num_rows else 0):
        books = refined(table, books)
    shared = table.sparkSession.sparkContext.broadcast([transform(book) for book in books.entries])

    @F.arrow_udf("struct<codes:array<int>, error:bigint>")
    def code(column: pa.Array) -> pa.Array:
        rows = _matrix(column, parts)
        codes, errors = np.zeros((len(rows), parts), np.int32), np.zeros(len(rows), np.int64)
        for at, part, some, chosen, distance in _assigned(rows, shared.value):
            codes[at : at + len(some), part] = chosen
            errors[at : at + len(some)] += distance
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * parts, pa.int32()), pa.array(codes.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(errors)], ["codes", "error"])

    coded = table.withColumn("_code", code("vector"))
    return coded.select(*[c for c in table.columns if c != "vector"], "_code.codes", "_code.error"), books

"""Remove passages that documents with a smaller id already have, found by anchors at difference-cover positions.

A difference cover of a period holds two numbers for every difference, so
whatever the places of a shared window in two documents, some short shift
leads from both to positions of the cover. Only the word sequences at such
positions, the anchors, are hashed and compared. Two anchors in a row that a
document shares with the same earlier one, at the same distance, overlap, so
everything between their ends is a copy. Only the windows at the edges
of such copies, and those of the earliest document, are then compared one by one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.llm.common import WHITE_SPACE, stored_step, word_blocks

WINDOW_WORDS = 50
# Every remainder by 21 is the difference of exactly one pair of these numbers.
PERIOD, COVER = 21, np.array([3, 6, 7, 12, 14])

_SEPARATED = bytes(0x20 if byte in WHITE_SPACE else byte for byte in range(256))
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_START = (1 << 32) - 1


def word_digests(data: bytes | None) -> np.ndarray:
    """Two independent 64-bit numbers for each word of a text."""
    parts = [b"".join(map(xxhash.xxh3_128_digest, words)) for words in word_blocks(data, _SEPARATED)]
    return np.frombuffer(b"".join(parts), "<u8").reshape(-1, 2)


def sequence_hashes(digests: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` words at each start: a polynomial of their numbers, from running sums over the text."""
    powers = np.full(len(digests) + 1, _MULTIPLIER, np.uint64)
    inverses = np.full(len(digests) + 1, _INVERSE, np.uint64)
    powers[:1] = inverses[:1] = 1
    sums = np.zeros(len(digests) + 1, np.uint64)
    np.cumsum(digests * np.cumprod(powers)[:-1], out=sums[1:])
    return (sums[starts + length] - sums[starts]) * np.cumprod(inverses)[starts]


def text_tag(data: bytes | None) -> int:
    """A number added to a text's word positions, so that rows that share a doc_id are told apart."""
    return zlib.crc32(data or b"") >> 1 << 32


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """The anchors that several documents have: doc_id, place, and the place of one in the earliest such document known.

    Each batch of documents compares its own anchors first, and then
    sends one document's for each hash, so that a passage in a large part of
    all documents does not send as many rows to one task.
    """

    def find(batches):
        for batch in batches:
            hashes, ids, places = [], [], []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
                digests = word_digests(data)
                starts = (np.arange(0, len(digests), PERIOD)[:, None] + COVER).ravel()
                starts = starts[starts + length <= len(digests)]
                hashes.append(sequence_hashes(digests[:, 0], starts, length).view(np.int64))
                ids.append(np.full(len(starts), doc_id))
                places.append(starts + text_tag(data))
            if not hashes:
                continue
            hashes, ids, places = np.concatenate(hashes), np.concatenate(ids), np.concatenate(places)
            order = np.lexsort((places, ids, hashes))
            hashes, ids, places = hashes[order], ids[order], places[order]
            group = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
            sizes = np.diff(np.r_[group, len(hashes)])
            first = np.repeat(group, sizes)
            shared = np.repeat(ids[group] != ids[group + sizes - 1], sizes)
            later = ids != ids[first]
            # Settled rows need no partner from elsewhere; a key of their own spreads them.
            keys = np.where(later, hashes ^ (ids * 31 + places) * np.int64(_MULTIPLIER >> 1), hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(ids), pa.array(places), pa.array(ids[first], mask=~later),
                 pa.array(places[first], mask=~later), pa.array(shared)],
                ["anchor", "doc_id", "place", "partner", "partner_place", "shared"],
            )

    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "anchor long, doc_id long, place long, partner long, partner_place long, shared boolean"
    )
    same = Window.partitionBy("anchor")
    first = F.min(F.struct("doc_id", "place")).over(same)
    shared = F.max("shared").over(same) | (F.max("doc_id").over(same) > first["doc_id"])
    return found.select(
        "doc_id", "place", F.coalesce("partner", first["doc_id"]).alias("partner"),
        F.coalesce("partner_place", first["place"]).alias("partner_place"), shared.alias("shared"),
    ).where("shared").drop("shared")


def copied_starts(starts, partners, shifts, doc_id: int, window: int, length: int, n_words: int) -> np.ndarray:
    """Which windows of a document lie in an unbroken row of anchors shared with one earlier document."""
    earlier = partners < doc_id
    starts, partners, shifts = starts[earlier], partners[earlier], shifts[earlier]
    order = np.lexsort((starts, shifts, partners))
    starts, partners, shifts = starts[order], partners[order], shifts[order]
    parted = (np.diff(partners) != 0) | (np.diff(shifts) != 0) | (np.diff(starts) > length)
    firsts = starts[np.r_[True, parted][: len(starts)]]
    pasts = starts[np.r_[parted, True][: len(starts)]] + length - window + 1
    return marked(firsts, pasts, n_words - window + 1)


def marked(firsts: np.ndarray, pasts: np.ndarray, size: int) -> np.ndarray:
    """A mask of the numbers below ``size`` that lie in one of the ranges; empty ranges mark nothing."""
    some = pasts > firsts
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.clip(firsts[some], 0, size), 1)
    np.add.at(steps, np.clip(pasts[some], 0, size), -1)
    return np.cumsum(steps[:-1]) > 0


def repeated_windows(docs: DataFrame, shared: DataFrame, window: int, length: int) -> DataFrame:
    """Runs of windows that start in an earlier document too: doc_id, place and the number of windows in the run."""

    def compare(batches):
        for batch in batches:
            lists = batch.column(2)
            edges = lists.offsets.to_numpy()
            places, partners, partner_places = (
                field.to_numpy(zero_copy_only=False) for field in lists.values.flatten()
            )
            out = []
            for i, data in enumerate(batch.column(1).cast(pa.large_binary()).to_pylist()):
                doc_id, tag, mine = batch.column(0)[i].as_py(), text_tag(data), slice(edges[i], edges[i + 1])
                own = places[mine] & ~_START == tag
                starts, shifts = places[mine][own] - tag, (places[mine] - partner_places[mine])[own]
                digests = word_digests(data)
                size = len(digests) - window + 1
                if size <= 0 or not len(starts):
                    continue
                copied = copied_starts(starts, partners[mine][own], shifts, doc_id, window, length, len(digests))
                runs = np.flatnonzero(np.diff(np.r_[False, copied, False])).reshape(-1, 2)
                single = np.flatnonzero(marked(starts - (window - length), starts + 1, size) & ~copied)
                hashes = np.stack([sequence_hashes(digests[:, j], single, window) for j in (0, 1)], axis=1)
                out.append((
                    np.r_[np.zeros((len(runs), 2), np.int64), hashes.view(np.int64)],
                    np.full(len(runs) + len(single), doc_id), np.r_[runs[:, 0], single] + tag,
                    np.r_[runs[:, 1] - runs[:, 0], np.zeros(len(single), np.int64)],
                ))
            if out:
                hashes, ids, places_out, sizes = (np.concatenate(column) for column in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(ids), pa.array(places_out), pa.array(sizes)],
                    ["hash", "check", "doc_id", "place", "windows"],
                )

    lists = shared.groupBy("doc_id").agg(F.collect_list(F.struct("place", "partner", "partner_place")).alias("anchors"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    compared = stored_step(
        texts.join(lists, "doc_id").mapInArrow(
            compare, "hash long, check long, doc_id long, place long, windows long"
        ), "windows",
    )
    known, open_ones = compared.where("windows > 0"), compared.where("windows = 0")
    # Stored, so that both sides of the join are plain shuffles, which Spark splits where one window is hot.
    firsts = stored_step(
        open_ones.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").drop("last"), "first-windows",
    )
    later = open_ones.join(firsts, ["hash", "check"]).where("doc_id > first")
    return known.select("doc_id", "place", "windows").unionByName(
        later.select("doc_id", "place", F.lit(1).cast("long").alias("windows"))
    )


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from every document the words of each ``window``-word sequence that also starts in an earlier one.

    Earlier means a smaller doc_id. Adds a struct column ``kept`` with
    ``n_words``, ``removed`` (ranges of words, ``first`` and ``past`` the last) and ``text``, the other words joined by
    single spaces; a column of that name is replaced. All windows are judged on the texts as given.
    A null text has no words, and texts of fewer words than a window stay whole. Rows without a doc_id stay whole and
    count for no other row. Rows that share a doc_id are not compared with each other, and each is cleaned for itself.
    ``window`` must be at least twice the period less one, so that neighbouring anchors overlap.
    """
    if window < 2 * PERIOD - 1:
        raise ValueError(f"a window needs at least {2 * PERIOD - 1} words")
    length = window - PERIOD + 1
    found = repeated_windows(docs, stored_step(anchors(docs, length), "shared-anchors"), window, length)
    runs = stored_step(found.groupBy("doc_id").agg(F.collect_list(F.struct("place", "windows")).alias("_runs")), "repeats")
    span = pa.struct([("first", pa.int64()), ("past", pa.int64())])
    result = pa.struct([("n_words", pa.int64()), ("removed", pa.list_(span)), ("text", pa.string())])

    @F.arrow_udf("struct<n_words:bigint, removed:array<struct<first:bigint, past:bigint>>, text:string>")
    def clean(texts: pa.Array, all_runs: pa.Array) -> pa.Array:
        out = []
        for data, runs in zip(texts.cast(pa.large_binary()).to_pylist(), all_runs.to_pylist()):
            words = (data or b"").split()
            tag = text_tag(data)
            own = [(r["place"] - tag, r["windows"]) for r in runs or () if r["place"] & ~_START == tag]
            firsts, counts = np.array(own, np.int64).reshape(-1, 2).T
            gone = marked(firsts, firsts + counts + window - 1, len(words))
            spans = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).tolist()
            kept, at = [], 0
            for first, past in spans:
                kept += words[at:first]
                at = past
            out.append({
                "n_words": len(words), "removed": [{"first": a, "past": b} for a, b in spans],
                "text": b" ".join(kept + words[at:]).decode(),
            })
        return pa.array(out, result)

    names = [c for c in docs.columns if c != "kept"]
    runs = runs.withColumnRenamed("doc_id", "_doc_id")
    joined = docs.join(runs, docs["doc_id"] == runs["_doc_id"], "left")
    return joined.select(*[docs[c] for c in names], clean(docs["text"], runs["_runs"]).alias("kept"))

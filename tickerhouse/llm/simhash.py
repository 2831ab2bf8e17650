"""Near-duplicate documents by SimHash fingerprints and a grid join over segment bit counts.

A fingerprint is cut into segments of two bits. The vector of their bit
counts moves by at most one for each bit that differs, so the Manhattan
distance of two vectors never exceeds the number of differing bits. The
vectors' coordinates form groups; fingerprints within ``max_bits`` bits must
agree in all but ``max_bits`` groups, so each choice of that many groups is
a grid whose cells bring every linked pair together at least once. In a cell
the Manhattan distance rules pairs out first and the exact bit distance decides.

A count vector is held in one 64-bit number by sorting the two bits of each
segment (00, 01, 11). The Manhattan distance of two vectors is then the
number of bits in which these numbers differ.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import WHITE_SPACE, stored, word_blocks, word_table
from tickerhouse.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# One more group gives finer cells (fewer chance meetings) and more copies of each fingerprint.
GRID_GROUPS = MAX_BITS + 4

_WORDS = word_table(WHITE_SPACE)
_LOW_BITS = np.uint64(0x5555555555555555)


def text_fingerprint(data: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned number; 0 for a text without words.

    Repeated shingles count each time. A bit is 1 if it is set in over half
    of the shingles' hashes. A text shorter than a shingle is one shingle.
    """
    total, ones = 0, np.zeros(64, np.int64)
    for words in word_blocks(data, _WORDS, overlap=shingle_words - 1):
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += len(hashes)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each row's whole text."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t, shingle_words) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def bit_counts(prints: np.ndarray) -> np.ndarray:
    """The two-bit segments' counts of each fingerprint, each written as 00, 01 or 11."""
    low, high = prints & _LOW_BITS, (prints >> np.uint64(1)) & _LOW_BITS
    return (low | high) | ((low & high) << np.uint64(1))


def grid_masks(max_bits: int, groups: int) -> np.ndarray:
    """For each choice of ``groups - max_bits`` coordinate groups, the bits that they cover."""
    cuts = [2 * (32 * i // groups) for i in range(groups + 1)]
    covers = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return np.array([sum(c) for c in itertools.combinations(covers, groups - max_bits)], np.uint64)


def linked_in_cell(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one cell exactly as all its pairs within ``max_bits`` would.

    A search from a fingerprint takes its neighbours out of the cell, so a
    large group of copies costs a few passes over the cell and one link for
    each member, not all its pairs.
    """
    rest = np.unique(prints)
    counts = bit_counts(rest)
    links = []
    while len(rest) > 1:
        root, waiting = rest[0], [(rest[0], counts[0])]
        rest, counts = rest[1:], counts[1:]
        while waiting and len(rest):
            current, current_counts = waiting.pop()
            near = np.bitwise_count(counts ^ current_counts) <= max_bits
            near[near] = np.bitwise_count(rest[near] ^ current) <= max_bits
            if near.any():
                links += [(int(root), int(x)) for x in rest[near]]
                waiting += zip(rest[near], counts[near])
                rest, counts = rest[~near], counts[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, groups: int = GRID_GROUPS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints as all pairs within ``max_bits`` bits do."""
    masks = grid_masks(max_bits, groups)
    tags = (np.arange(1, len(masks) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def to_cells(batches):
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            cells = (bit_counts(found)[:, None] & masks) ^ tags
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.ravel().view(np.int64)), pa.array(np.repeat(found, len(masks)).view(np.int64))],
                ["cell", "fingerprint"],
            )

    def to_links(batches):
        held: list[pa.RecordBatch] = []

        def links_of(table_batches):
            cells = np.concatenate([b.column(0).to_numpy() for b in table_batches])
            found = np.concatenate([b.column(1).to_numpy() for b in table_batches]).view(np.uint64)
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            ends = np.r_[starts[1:], len(cells)]
            several = ends - starts > 1
            links = [x for s, e in zip(starts[several], ends[several]) for x in linked_in_cell(found[s:e], max_bits)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # A cell may go on in the next batch, so the last one of a batch waits.
            cells = batch.column(0).to_numpy()
            last = int(np.searchsorted(cells, cells[-1]))
            if last:
                yield links_of([*held, batch.slice(0, last)])
                held = [batch.slice(last)]
            elif held and held[-1].column(0)[0].as_py() != cells[0]:
                yield links_of(held)
                held = [batch]
            else:
                held.append(batch)
        if held:
            yield links_of(held)

    cells = prints.select("fingerprint").mapInArrow(to_cells, "cell long, fingerprint long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(to_links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, groups: int = GRID_GROUPS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest doc_id of its group.
    Texts that are null or have no words get fingerprint 0 and are
    grouped like any others. Rows with a null doc_id take part but never name
    a group, unless no member has an id; the component_id is then null.
    Repeated rows stay. Columns other than doc_id and text are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits, groups))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that both sides of the last join are plain shuffles, which Spark splits where one key is hot.
    components = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays, all columns kept.

    A row without a doc_id is always kept. Rows that share a doc_id stay or go together.
    """
    grouped = near_duplicate_groups(docs, shingle_words, max_bits)
    return docs.join(grouped.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")

"""A language model whose word and word-pair counts live in a Bloom filter.

A count is kept as its logarithm, rounded down to a level. For level j the
filter holds the entries (n-gram, 1) to (n-gram, j), so a count is read by probing
level after level until one is missing. Rare n-grams, which are most of
them, need one entry each.

Every n-gram of the learned texts is counted and kept. The counts are shuffled by n-gram to
blocks that each make a piece of the filter. A step parts the counts among at most ``MOST_WAYS`` receivers, so
that what is sent grows as the texts do and not as texts times blocks. Each further step sends
all counts again, so there is only one up to about 100 GB of text. Up to ``SHARED_BYTES`` the joined
pieces are sent to all tasks. A larger filter stays in its blocks, and the n-grams
of the texts are sent to them and the answers back; the scores are the same.

Beside the model's score, each text gets a plain one from exact word counts.
The most frequent words' counts are sent to all tasks, the others are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import WHITE_SPACE, stored_step, word_blocks, word_table

# The largest filter that is sent to all tasks.
SHARED_BYTES = 320 << 20
BITS_PER_ENTRY = 10
PROBES = 4
# Each level stands for counts half as large again as the level below.
LEVEL_BASE = 1.5
# How many tokens of evidence after a word outweigh the word-alone estimate.
SMOOTHING = 50.0
# Tokens counted together by a task, n-grams merged together, and tokens scored together.
CHUNK_TOKENS = 1_000_000
SCORED_TOKENS = 200_000
# Receivers that one packet of counts is parted among in a step. Each still gets about a hundred n-grams.
MOST_WAYS = 1 << 14
# Words whose exact counts are sent to all tasks.
FREQUENT_WORDS = 1 << 20

_WORDS = word_table(WHITE_SPACE)
_END = np.uint64(xxhash.xxh64_intdigest(b""))
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _ODD[1]
    values = (values ^ (values >> np.uint64(27))) * _ODD[2]
    return values ^ (values >> np.uint64(31))


def token_hashes(data: bytes | None) -> np.ndarray:
    """The 64-bit hashes that stand for a text's words and its end."""
    parts = [
        np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_blocks(data, _WORDS)
    ]
    return np.concatenate([*parts, np.array([_END])])


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """One hash for each token with the token before it; before the first comes an end."""
    before = np.r_[_END, tokens[:-1]]
    return _mixed(before * _ODD[0] + tokens)


def _block_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _positions(grams: np.ndarray, level: int | np.ndarray, probe: int, sizes: np.ndarray) -> np.ndarray:
    seed = np.asarray(level, np.uint64) * _ODD[0] + np.uint64(probe) * _ODD[1]
    return (_mixed(grams + seed) % sizes.astype(np.uint64)).astype(np.int64)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def counts_of_levels(levels: np.ndarray) -> np.ndarray:
    """The middle of each level's counts, 0 for level 0."""
    low = np.ceil(LEVEL_BASE ** (levels - 1.0) - 1e-9)
    high = np.maximum(np.ceil(LEVEL_BASE ** (levels + 0.0) - 1e-9) - 1, low)
    return np.where(levels > 0, (low + high) / 2, 0.0)


def filter_block(grams: np.ndarray, counts: np.ndarray) -> tuple[bytes, int]:
    """The packed bits of one block's n-grams, and their number."""
    levels = levels_of(counts)
    size = max(64, int(levels.sum()) * BITS_PER_ENTRY)
    bits = np.zeros(size, bool)
    level = 1
    while len(grams):
        for probe in range(PROBES):
            bits[_positions(grams, level, probe, np.array(size))] = True
        level += 1
        grams, levels = grams[levels >= level], levels[levels >= level]
    return np.packbits(bits).tobytes(), size


@dataclass
class CountFilter:
    """All blocks' bits, with each block's first byte and its number of bits."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 if it is not in the filter."""
        block = _block_of(grams, len(self.sizes))
        starts, sizes = self.starts[block], self.sizes[block]
        levels = np.zeros(len(grams), np.int64)
        live = np.arange(len(grams))
        level = 1
        while len(live):
            for probe in range(PROBES):
                at = _positions(grams[live], level, probe, sizes[live])
                live = live[(self.bits[starts[live] + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
            levels[live] = level
            level += 1
        return levels

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The estimated count of each n-gram."""
        return counts_of_levels(self.levels(grams))


@dataclass
class AnsweredCounts:
    """The levels of some n-grams, sorted by hash, as the filter's blocks answered them."""

    grams: np.ndarray
    levels: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return counts_of_levels(self.levels[np.searchsorted(self.grams, grams)])


def steps_to_blocks(wanted: int) -> tuple[int, int]:
    """The number of steps, and of ways at each, that lead to at least ``wanted`` blocks."""
    steps = 1
    while MOST_WAYS**steps < wanted:
        steps += 1
    ways = next(n for n in range(1, MOST_WAYS + 1) if n**steps >= wanted)
    return steps, ways


def _merged(grams: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams and counts of several packets as one, each n-gram once."""
    grams = np.concatenate([np.frombuffer(g, "<u8") for g in grams.to_pylist()])
    counts = np.concatenate([np.frombuffer(c, "<i8") for c in counts.to_pylist()])
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def count_ngrams(texts: DataFrame, steps: int, ways: int) -> DataFrame:
    """Count all words and word pairs of column ``text``, and build the filter's ``ways ** steps`` blocks.

    Returns one row per block: its filter ``bits`` and ``n_bits``, and its
    ``words`` (sorted hashes) with their exact ``counts``, as packed numbers.
    """
    n_blocks = ways**steps
    schema = "packet long, part long, w binary, wn binary, p binary, pn binary"

    def parted(packet: int, part: int, step: int, *counted: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        """One row for each of the ``ways`` parts that ``part`` has after this step."""
        parts = part * ways + np.arange(ways + 1)
        columns = []
        for grams, counts in counted:
            cuts = np.searchsorted(_block_of(grams, ways**step), parts)
            columns += [[c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for c in (grams, counts.astype("<i8"))]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(ways, packet)), pa.array(parts[:-1]), *(pa.array(c, pa.binary()) for c in columns)],
            ["packet", "part", "w", "wn", "p", "pn"],
        )

    def count(batches):
        packet = TaskContext.get().partitionId() << 32

        def emit(held):
            pairs = np.concatenate([pair_hashes(t) for t in held])
            return parted(packet, 0, 1, *(np.unique(g, return_counts=True) for g in (np.concatenate(held), pairs)))

        held, size = [], 0
        for batch in batches:
            for data in batch.column(0).cast(pa.large_binary()):
                held.append(token_hashes(data.as_py()))
                size += len(held[-1])
                if size >= CHUNK_TOKENS:
                    yield emit(held)
                    held, size, packet = [], 0, packet + 1
        if held:
            yield emit(held)

    def part_again(step: int):
        def again(key: tuple, rows: pa.Table) -> pa.Table:
            part, packet = (k.as_py() for k in key)
            counted = _merged(rows["w"], rows["wn"]), _merged(rows["p"], rows["pn"])
            return pa.Table.from_batches([parted(packet, part, step, *counted)])

        return again

    def build(block: pa.Table) -> pa.Table:
        words, word_counts = _merged(block["w"], block["wn"])
        pairs, pair_counts = _merged(block["p"], block["pn"])
        bits, size = filter_block(np.r_[words, pairs], np.r_[word_counts, pair_counts])
        return pa.table({
            "block": block["part"][:1], "bits": pa.array([bits], pa.binary()), "n_bits": pa.array([size]),
            "words": pa.array([words.tobytes()], pa.binary()), "counts": pa.array([word_counts.tobytes()], pa.binary()),
        })

    packets = texts.select("text").mapInArrow(count, schema)
    for step in range(2, steps + 1):
        # Packets of one part are merged in bundles, each about as large as one packet was before it was parted.
        bundle = F.pmod(F.xxhash64("packet", F.lit(step)), F.lit(n_blocks // ways ** (step - 1)))
        packets = packets.groupBy("part", bundle.alias("bundle")).applyInArrow(part_again(step), schema)
    return packets.groupBy("part").applyInArrow(
        build, "block long, bits binary, n_bits long, words binary, counts binary"
    )


def _hashed(texts: pa.ChunkedArray) -> list[np.ndarray]:
    return [token_hashes(data) for data in texts.cast(pa.large_binary()).to_pylist()]


def _different_grams(held: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([*held, *map(pair_hashes, held)]))


def ask_blocks(texts: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Look up the n-grams of ``texts`` (``chunk``, ``text``) where they are kept, without gathering the filter.

    Returns one row per chunk and block that share n-grams, with the ``levels`` of the chunk's different n-grams
    in that block, one byte each in the order of their hashes. So there are never more rows than n-grams.
    """

    def ask(chunk: pa.Table) -> pa.Table:
        grams = _different_grams(_hashed(chunk["text"]))
        blocks, firsts = np.unique(_block_of(grams, n_blocks), return_index=True)
        return pa.table({
            "chunk": np.full(len(blocks), chunk["chunk"][0].as_py()), "block": blocks,
            "grams": pa.array([part.tobytes() for part in np.split(grams, firsts[1:])], pa.binary()),
        })

    def answer(asked: pa.Table, block: pa.Table) -> pa.Table:
        grams = asked["grams"].to_pylist()
        bits = np.frombuffer(block["bits"][0].as_py(), np.uint8)
        kept = CountFilter(bits, np.array([0]), np.array([block["n_bits"][0].as_py()]))
        levels = kept.levels(np.frombuffer(b"".join(grams), "<u8")).astype(np.uint8)
        ends = np.cumsum([len(g) // 8 for g in grams])
        parts = [levels[a:b].tobytes() for a, b in zip(np.r_[0, ends], ends)]
        return pa.table({"chunk": asked["chunk"], "block": asked["block"], "levels": pa.array(parts, pa.binary())})

    asked = texts.groupBy("chunk").applyInArrow(ask, "chunk long, block long, grams binary")
    return asked.groupBy("block").cogroup(blocks.select("block", "bits", "n_bits").groupBy("block")).applyInArrow(
        answer, "chunk long, block long, levels binary"
    )


def word_count_rows(blocks: DataFrame, wanted=None) -> DataFrame:
    """The exact counts as rows ``word`` (signed hash) and ``n``; ``wanted`` picks by an array of counts."""

    def unpack(batches):
        for batch in batches:
            for words, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, counts = np.frombuffer(words, "<i8"), np.frombuffer(counts, "<i8")
                chosen = np.ones(len(words), bool) if wanted is None else wanted(counts)
                yield pa.RecordBatch.from_arrays([pa.array(words[chosen]), pa.array(counts[chosen])], ["word", "n"])

    return blocks.select("words", "counts").mapInArrow(unpack, "word long, n long")


def frequent_from(blocks: DataFrame, limit: int) -> float:
    """The smallest count from which on there are at most ``limit`` different words."""
    step = F.floor(F.log2("n") * 8).cast("int")
    groups = word_count_rows(blocks).groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()
    least, words = math.inf, 0
    for row in sorted(groups, reverse=True):
        words += row.words
        if words > limit:
            break
        least = 2 ** (row.step / 8) - 1e-6
    return least


def _joined(blocks: DataFrame) -> CountFilter:
    pieces = sorted(blocks.select("block", "bits", "n_bits").toLocalIterator(), key=lambda row: row.block)
    sizes = np.array([p.n_bits for p in pieces] or [64], np.int64)
    bits = np.frombuffer(b"".join(p.bits for p in pieces) or bytes(8), np.uint8)
    return CountFilter(bits, np.r_[0, np.cumsum((sizes + 7) // 8)][:-1], sizes)


def score_documents(docs: DataFrame, in_training: Column) -> DataFrame:
    """Learn from the documents that meet ``in_training`` (a condition on doc_id) and score all of them.

    Words are runs without white space, A-Z in lower case; each text ends with
    an end token. Returns one row per input row: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that the learned texts have), ``train_tokens``,
    ``base_score`` (sum over tokens of log10((c + 1) / (N + 1 + V)) with exact
    counts c, N tokens and V different ones) and ``score``, the model's log10 probability. Null and
    empty texts are their end token. A row whose condition is null is scored, not learned
    from. Repeated rows count each. Without texts to learn from every count is 0.
    """
    learned = docs.where(in_training)
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    all_tokens, n_tokens = (
        int(n or 0) for n in docs.agg(F.sum(n_words + 1), F.sum(F.when(in_training, n_words + 1))).first()
    )
    steps, ways = steps_to_blocks(-(-all_tokens // CHUNK_TOKENS))
    blocks = stored_step(count_ngrams(learned, steps, ways), "ngram-counts")
    limit = frequent_from(blocks, FREQUENT_WORDS)
    n_types, n_bits = blocks.agg(F.sum(F.length("words") / 8), F.sum("n_bits")).first()
    total = n_tokens + int(n_types or 0) + 1

    is_shared = (n_bits or 0) <= 8 * SHARED_BYTES
    whole = _joined(blocks) if is_shared else None
    frequent = word_count_rows(blocks, lambda counts: counts >= limit).toArrow()
    words, counts = (frequent.column(c).to_numpy() for c in ("word", "n"))
    words = words.view(np.uint64)
    order = np.argsort(words)
    shared = docs.sparkSession.sparkContext.broadcast(
        (whole, np.r_[words[order], np.uint64(2**64 - 1)], np.r_[counts[order], 0])
    )
    del whole

    def score_batch(ids, held, first_row, answered=None):
        whole, words, exact = shared.value
        counts_of = answered or whole
        lengths = np.array([len(t) for t in held])
        firsts = np.r_[0, np.cumsum(lengths)][:-1]
        tokens, place = np.unique(np.concatenate(held), return_inverse=True)
        estimate = counts_of.counts(tokens)
        alone = ((estimate + 1) / total)[place]
        # The word before each token; before a text's first one comes an end.
        before = np.r_[0, place[:-1]]
        before[firsts] = np.searchsorted(tokens, _END)
        context = estimate[before]
        together = np.minimum(counts_of.counts(np.concatenate([pair_hashes(t) for t in held])), context)
        chance = np.minimum((together + SMOOTHING * alone) / (context + SMOOTHING), 1.0)

        at = np.searchsorted(words, tokens)
        known = np.where(words[at] == tokens, exact[at], 0)[place]
        ends = np.r_[0, np.cumsum(np.add.reduceat(known == 0, firsts, dtype=np.int64))]
        rest = tokens[place][known == 0].view(np.int64)
        sums = [np.add.reduceat(x, firsts) for x in (np.log10(chance), np.log10(known + 1.0))]
        n_known = np.add.reduceat(known > 0, firsts, dtype=np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array(first_row + np.arange(len(held))), pa.array(ids, pa.int64()), pa.array(lengths), pa.array(n_known),
            pa.array(sums[1]), pa.array(sums[0]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rest)),
        ], ["row", "doc_id", "n_tokens", "n_frequent", "log_counts", "score", "rare"])

    def score(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, held, size = [], [], 0
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                ids.append(doc_id)
                held.append(token_hashes(data.as_py()))
                size += len(held[-1])
                if size >= SCORED_TOKENS:
                    yield score_batch(ids, held, row)
                    row += len(ids)
                    ids, held, size = [], [], 0
            if ids:
                yield score_batch(ids, held, row)
                row += len(ids)

    def score_chunk(texts: pa.Table, answers: pa.Table) -> pa.Table:
        held = _hashed(texts["text"])
        levels = np.frombuffer(b"".join(answers.sort_by("block")["levels"].to_pylist()), np.uint8)
        answered = AnsweredCounts(_different_grams(held), levels)
        first_row = texts["chunk"][0].as_py() << 40
        return pa.Table.from_batches([score_batch(texts["doc_id"].to_pylist(), held, first_row, answered)])

    schema = "row long, doc_id long, n_tokens long, n_frequent long, log_counts double, score double, rare array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if is_shared:
        scored = texts.mapInArrow(score, schema)
    else:
        chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-all_tokens // SCORED_TOKENS)))
        texts = texts.withColumn("chunk", chunk)
        answers = ask_blocks(texts.select("chunk", "text"), blocks, ways**steps)
        scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score_chunk, schema)
    scored = stored_step(scored, "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word"))
    rare_counts = word_count_rows(blocks, lambda counts: counts < limit)
    more = rare.join(rare_counts, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    base = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0)) - F.col("n_tokens") * math.log10(total)
    return scored.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )

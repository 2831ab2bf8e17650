"""Find benchmark passages inside documents by a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words. A document can
contain a window only if it has the window's rarest word, so that word is
the window's necessary prefix. Documents are searched for these words alone;
where one occurs, its place in the window fixes where the window would begin,
bounds on position and length rule out places that do not fit, and the words
there are compared with the window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import word_blocks, word_table

WINDOW_WORDS = 10
# Benchmark words held in memory at once; a larger benchmark is matched in several blocks.
BLOCK_WORDS = 2_000_000

# Words are runs of digits, a-z and non-ASCII characters.
_WORDS = word_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def item_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[dict[bytes, set]]:
    """The items' windows, joined by spaces, with the ids of the items that have them, one bounded block at a time."""
    windows: dict[bytes, set] = defaultdict(set)
    held = 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        for words in word_blocks((row.text or "").encode(), _WORDS, overlap=window - 1):
            held += len(words)
            for i in range(max(len(words) - window, 0) + 1):
                windows[b" ".join(words[i : i + window])].add(row.item_id)
            if held >= block_words:
                yield dict(windows)
                windows.clear()
                held = 0
    if windows:
        yield dict(windows)


def word_counts(docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """How often each word of a bounded vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for data in batch.column(0).cast(pa.large_binary()).to_pylist():
                for words in word_blocks(data, _WORDS):
                    counts.update(filter(shared.value.__contains__, words))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    rows = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r.word): r.n for r in rows.toLocalIterator()})


def prefix_index(windows: dict[bytes, set], counts: Counter) -> dict[bytes, list[tuple[int, int]]]:
    """For each window's rarest word: the places (offset, window length) that it takes in windows."""
    index = defaultdict(set)
    for window in windows:
        words = window.split()
        offset = min(range(len(words)), key=lambda i: (counts[words[i]], words[i], i))
        index[words[offset]].add((offset, len(words)))
    return {word: sorted(places) for word, places in index.items()}


def match_text(data, windows, index, window, hits: bytearray) -> tuple[int, set]:
    """Mark in ``hits`` the words of a text that lie in a window; return the number of words and the items found."""
    items: set = set()
    n_words = 0
    for words in word_blocks(data, _WORDS, overlap=window - 1):
        first = n_words - (window - 1) if n_words >= window - 1 else 0
        n_words = first + len(words)
        hits.extend(bytes(max(n_words - len(hits), 0)))
        for at in [i for i, word in enumerate(words) if word in index]:
            for offset, length in index[words[at]]:
                start = at - offset
                if start >= 0 and start + length <= len(words):
                    found = windows.get(b" ".join(words[start : start + length]))
                    if found:
                        items |= found
                        hits[first + start : first + start + length] = b"\1" * length
    return n_words, items


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add to every document what it shares with the benchmark (item_id, text), as struct column ``contamination``.

    ``n_words`` counts the document's words; ``spans`` lists the ranges of
    words (``first``, and ``past`` the last) that lie in an occurring window;
    ``items`` are the ids of the items with an occurring window. An item of fewer words than a
    window is one window; one without words matches nothing. A null
    text has no words. An item without an id still marks words but is not listed.
    Items that share an id count once. Repeated documents are each reported. A
    column of ``docs`` already named ``contamination`` is replaced.
    """
    result = (
        "struct<n_words:bigint, spans:array<struct<first:bigint, past:bigint>>, items:array<bigint>>"
    )
    context = docs.sparkSession.sparkContext

    def matcher(windows, index):
        shared = context.broadcast((windows, index))

        @F.arrow_udf(result)
        def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
            windows, index = shared.value
            found = []
            for data, before in zip(texts.cast(pa.large_binary()).to_pylist(), earlier.to_pylist()):
                hits, items = bytearray(), set()
                if before:
                    hits.extend(bytes(before["n_words"]))
                    items.update(before["items"])
                    for span in before["spans"]:
                        hits[span["first"] : span["past"]] = b"\1" * (span["past"] - span["first"])
                n_words, more = match_text(data, windows, index, window, hits)
                edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + hits + b"\0", np.int8))).reshape(-1, 2)
                items = sorted((items | more) - {None})
                spans = [{"first": int(a), "past": int(b)} for a, b in edges]
                found.append({"n_words": n_words, "spans": spans, "items": items})
            span = pa.struct([("first", pa.int64()), ("past", pa.int64())])
            return pa.array(found, pa.struct(
                [("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.int64()))]
            ))

        return match

    blocks = 0
    matched = F.lit(None).cast(result)
    for windows in item_blocks(benchmark, window, block_words):
        vocabulary = {word for key in windows for word in key.split()}
        matched = matcher(windows, prefix_index(windows, word_counts(docs, vocabulary)))(F.col("text"), matched)
        blocks += 1
    if not blocks:
        matched = matcher({}, {})(F.col("text"), matched)
    return docs.withColumn("contamination", matched)

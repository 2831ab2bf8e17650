"""Pack tokenised documents into sequences of fixed length, best fit first, longest piece first.

Only documents longer than a sequence are cut. The pieces are dealt by hash
into groups of a bounded size, and each group is packed on its own. With
thousands of pieces in a group, its few unfilled sequences hardly count.
"""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.tokens import text_encoder

SEQUENCE_TOKENS = 4096
# A group has about so many documents, or fewer if they are long: its texts have about so many bytes at most.
GROUP_DOCUMENTS = 8_000
GROUP_BYTES = 48 << 20
# Documents tokenised before their pieces are passed on.
TOKENISED_AT_ONCE = 256


class OpenBins:
    """Bins by room left, with a segment tree that finds the tightest bin with enough room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) for the smallest room of at least ``length``; None if no bin has it."""
        node, tree = length + self.leaves, self.tree
        if not tree[node]:
            # Climb until a right-hand neighbour has bins, then go down to its leftmost one.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.bins[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it for each length, which must be in falling order and at most ``capacity``."""
    bins = np.empty(len(lengths), np.int64)
    places = np.empty(len(lengths), np.int64)
    open_bins = OpenBins(capacity)
    used = 0
    for i, length in enumerate(lengths.tolist()):
        found = open_bins.take_tightest(length)
        if found is None:
            found = capacity, used
            used += 1
        room, number = found
        bins[i], places[i] = number, capacity - room
        if room > length:
            open_bins.add(room - length, number)
    return bins, places


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` to each, and cut those longer than ``capacity`` into pieces.

    Returns doc_id, piece, start, length and ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), and the ids themselves if asked for.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches):
        encode = text_encoder(tokenizer_json)
        for batch in (b.slice(at, TOKENISED_AT_ONCE) for b in batches for at in range(0, b.num_rows, TOKENISED_AT_ONCE)):
            rows, kept = [], []
            for doc_id, text_ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids = text_ids + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if keep_ids:
                        kept.append(part)
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                offsets = np.r_[0, np.cumsum([len(p) // 4 for p in kept])].astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(kept), "<i4"))
                arrays.append(pa.ListArray.from_arrays(pa.array(offsets), values))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS, keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece, as :func:`token_pieces` does, with its
    ``sequence_id`` and its ``offset`` there; the pieces of a sequence follow
    each other without gaps from 0. A null or empty text is its end
    token alone. Repeated rows are packed once each; a null doc_id stays null.
    No documents give no rows. Other columns of ``docs`` are ignored.
    """
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-count // group_documents), -(-size // GROUP_BYTES))
    pieces = token_pieces(docs, tokenizer, end_id, capacity, keep_ids)
    dealt = pieces.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack_group(group: pa.Table) -> pa.Table:
        number = group.column("bin_group")[0].as_py()
        order = pc.sort_indices(group.select(["length", "doc_id", "piece", "ids_crc32"]), sort_keys=[
            ("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")
        ]).to_numpy()
        # The rows stay as they came, so that long columns of ids are not copied.
        placed = np.empty((2, len(order)), np.int64)
        placed[:, order] = best_fit(group.column("length").to_numpy()[order], capacity)
        group = group.drop_columns(["bin_group"]).append_column("sequence_id", pa.array(placed[0] + (number << 32)))
        return group.append_column("offset", pa.array(placed[1]))

    return dealt.groupBy("bin_group").applyInArrow(pack_group, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves: ``sequence_id`` and ``ids``, from pieces packed with ``keep_ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda piece: piece["ids"])).alias("ids"))

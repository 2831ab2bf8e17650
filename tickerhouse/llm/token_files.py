"""Token ids of documents in ORC files, in document order.

ORC stores runs and small steps of integers compactly, keeps statistics for
every stripe and row group, and here a Bloom filter of the document ids. A
read of some documents skips files, stripes and row groups without them, and
several tasks can read the stripes of one file.
"""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.llm.tokens import text_encoder

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX_ENTRY = 1_000
# Texts whose ids a task holds at once.
TEXTS_AT_ONCE = 1_000
_SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenise whole texts, add ``end_id`` to each, and write the ids to ``path`` in ascending doc_id order.

    Each file holds a range of doc_ids. Null and empty texts are their end
    token. Rows without a doc_id come first; rows that share one are ordered
    by their text. Other columns of ``docs`` are ignored.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([
        ("part", pa.int32()), ("doc_id", pa.int64()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
        ("ids", pa.list_(pa.int32())),
    ])

    def encode(batches):
        encoder = text_encoder(tokenizer_json)
        part, before = TaskContext.get().partitionId(), 0
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            ids = [text_ids + end for text_ids in encoder(batch.column(1).to_pylist())]
            ends = np.cumsum([0] + [len(i) // 4 for i in ids])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), part, np.int32)), batch.column(0), pa.array(before + ends[:-1]),
                pa.array(np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
            ], schema=schema)
            before += int(ends[-1])

    keys = ["doc_id", "order_in_id"]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("order_in_id"))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(encode, _SCHEMA).write.options(**{
        "orc.stripe.size": stripe_bytes, "orc.row.index.stride": ROWS_PER_INDEX_ENTRY, "orc.create.index": "true",
        "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": 0.01, "compression": "lz4",
    }).orc(path)


def read_token_files(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Read documents' ids: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``where`` is a condition on doc_id; parts of the files that cannot meet it are not read.
    """
    files = spark.read.schema(_SCHEMA).orc(path)
    # One row for each file that was written.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total")).orderBy("part").collect()
    before = np.cumsum([0] + [row.total for row in totals]).tolist()
    starts = spark.createDataFrame([(row.part, at) for row, at in zip(totals, before)], "part int, part_start long")
    chosen = files if where is None else files.where(where)
    return chosen.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def ids_crc32(ids: Column) -> Column:
    """The unsigned crc32 of each row's ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("long")
    def crc(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc(ids)

"""Helpers shared by the corpus operators: reading tables, storing intermediate results, splitting words."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.warehouse import ensure_checkpoint_dir, scratch_root

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = b" \t\n\v\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name that the Spark driver and all executors can reach.

    It lies under ``spark.checkpoint.dir``. Only a local session may leave
    that setting out; it then gets a temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    ensure_checkpoint_dir(spark)
    return scratch_root(spark, purpose)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a shared folder and read it back.

    Later steps then start from files that survive a lost executor, and a
    result used twice is computed once.
    """
    path = shared_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_step(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`stored`, and the shuffle files behind ``df`` are deleted once it is written.

    Spark otherwise keeps them until its driver collects garbage, so that a
    chain of large steps would need disk for all of them at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf = df.sparkSession.conf
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return stored(df, purpose)
    finally:
        conf.set(setting, before)


def may_be_drawn(column: str, size: int, total: int | Column) -> Column:
    """Whether a row can be among the ``size`` smallest hashes of a mostly unique column with ``total`` rows.

    It leaves about twice ``size`` rows, however large the table, so the
    one task that then ranks them has little to do. Small tables pass whole.
    """
    place = F.xxhash64(column) / F.lit(2.0**64) + 0.5
    return place * total < 2 * size + 100


def word_table(separators: bytes) -> bytes:
    """A ``bytes.translate`` table that lower-cases A-Z and turns every separator into a space."""
    table = bytearray(range(256))
    for upper, lower in zip(UPPER, LOWER):
        table[upper] = lower
    for byte in separators:
        table[byte] = 0x20
    return bytes(table)


def word_blocks(data: bytes | None, table: bytes, overlap: int = 0, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """Split a whole text into words, about ``block`` bytes at a time.

    Each list after the first begins with the last ``overlap`` words of the
    text before it, so that word sequences across a cut are seen once. A list has more than ``overlap``
    words, however long they are, unless the whole text has no more. Null and wordless texts give no list.
    """
    data = (data or b"").translate(table)
    words: list[bytes] = []
    start, waiting = 0, False
    while start < len(data):
        end = len(data) if len(data) - start <= block else data.find(b" ", start + block)
        end = len(data) if end < 0 else end
        new = data[start:end].split()
        start = end
        if new:
            words = words + new
            waiting = len(words) <= overlap
            if not waiting:
                yield words
                words = words[-overlap:] if overlap else []
    if waiting:
        yield words

"""Shared pieces of the streaming jobs: file-stream sources and running a query to completion.

Sources are folders where landed files arrive (vendor answers, fetched
documents, the request log). Progress lives in the query's checkpoint
folder, so a restarted query resumes after the last committed batch. Each
batch writes with an operation that is safe to repeat (an append of rows not stored yet
or a full replace), so a batch re-run after a failure stores nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickerhouse.operators.keyed import one_per_key
from tickerhouse.sinks.tables import ensure_table
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes every file available now, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def new_arrivals(
    wh: Warehouse, name: str, batch: DataFrame, keys: Sequence[str], arrival: Sequence[str], bound_by: str | None = None,
) -> DataFrame:
    """The batch's first arrival of each key, unless one that came no later is stored: the rows to append to ``name``.

    ``arrival`` orders the rows of a key. Files may land out of order, so a
    key's first arrival can come in a later batch; it is then appended too, and
    :func:`first_arrivals` picks it. Stored rows never change, and a repeated
    batch appends nothing. ``bound_by`` names a key column whose range in the
    batch limits the stored rows that are read.
    """
    ensure_table(wh, name)
    ensure_checkpoint_dir(wh.spark)
    first = one_per_key(batch.dropna(subset=list(keys)), keys, first=list(arrival)).checkpoint(eager=True)
    stored = wh.read(name)
    if bound_by:
        low, high = first.agg(F.min(bound_by), F.max(bound_by)).first()
        stored = stored.where(F.col(bound_by).between(F.lit(low), F.lit(high)))
    known = stored.groupBy(*keys).agg(F.min(F.struct(*arrival)).alias("_known"))
    new = F.col("_known").isNull() | (F.struct(*arrival) < F.col("_known"))
    return first.join(known, list(keys), "left").where(new).drop("_known")


def first_arrivals(wh: Warehouse, name: str, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """Of each key the stored row that arrived first: the same rows, however the stream was cut into batches."""
    stored = wh.read(name)
    first = stored.groupBy(*keys).agg(F.min(F.struct(*arrival)).alias("_first")).select(*keys, "_first.*")
    return stored.join(first, [*keys, *arrival], "left_semi")

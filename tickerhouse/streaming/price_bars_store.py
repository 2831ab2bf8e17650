"""Store landed vendor bars continuously, keyed by (ticker, date), first arrival kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse import schemas
from tickerhouse.plans.prices import landed_answers
from tickerhouse.sinks.tables import append_rows
from tickerhouse.sources.landed import landed_pattern
from tickerhouse.streaming.common import file_stream, first_arrivals, new_arrivals, run_available
from tickerhouse.warehouse import Warehouse, new_warehouse


ARRIVAL = ("fetched_at", "fetch_id")


def store_bars(wh: Warehouse, batch: DataFrame) -> None:
    """Append a batch of landed answers to ``price_arrivals``: per (ticker, date) the earliest answer not stored yet."""
    new = new_arrivals(wh, "price_arrivals", landed_answers(batch), schemas.RAW_PRICE_KEY, ARRIVAL, bound_by="date")
    append_rows(wh, "price_arrivals", new, sort_by=schemas.RAW_PRICE_KEY)


def streamed_prices(wh: Warehouse) -> DataFrame:
    """raw_price as the stream has it: the bar of each (ticker, date) that arrived first."""
    first = first_arrivals(wh, "price_arrivals", schemas.RAW_PRICE_KEY, ARRIVAL)
    return first.select(*schemas.RAW_PRICE.fieldNames())


def start_bar_store(
    spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, glob: str | None = None, files_per_batch=None
):
    """Run the bar store over every file available in ``source``; resumes from ``checkpoint``."""
    stream = file_stream(spark, source, schemas.PRICE_BARS, glob=glob, files_per_batch=files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda batch, _id: store_bars(wh, batch))
    return run_available(writer, checkpoint)


def price_bars_stream_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed bars of ``folder`` into the store; the first arrivals."""
    wh = new_warehouse(spark, "bar-stream")
    start_bar_store(spark, landed_pattern(folder, "price_bars"), wh, wh.path("_checkpoints/price_bars"))
    return streamed_prices(wh)

"""Parse fetched index documents continuously and append new keyed index rows.

There is no quarter watermark here: every document is parsed when it lands,
so late documents of old quarters are not lost. Readable documents without
a header line are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.sinks.tables import append_new, append_rows
from tickerhouse.sources.landed import landed_pattern
from tickerhouse.sources.master_index import parsed_with_documents, readable_documents, with_header
from tickerhouse.streaming.common import file_stream, first_arrivals, new_arrivals, run_available
from tickerhouse.warehouse import Warehouse, new_warehouse

# Among rows sharing a key, the one from the earliest document wins.
EARLIEST_DOCUMENT = ("fetched_at", "page_id", "line_no")


def parse_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Quarantine headerless documents and append the batch's new index keys."""
    docs = readable_documents(batch)
    headerless = with_header(docs).where(F.col("header_at") == 0).select(
        "page_id", "year", "quarter", "page_no", "fetched_at", F.lit("no_header").alias("reason")
    )
    append_new(wh, "index_quarantine", headerless, ["page_id"])
    new = new_arrivals(
        wh, "index_arrivals", parsed_with_documents(docs), schemas.RAW_FILING_INDEX_KEY, EARLIEST_DOCUMENT, "date_filed"
    )
    append_rows(wh, "index_arrivals", new, sort_by=("date_filed", "cik"))


def streamed_index(wh: Warehouse) -> DataFrame:
    """raw_filing_index as the stream has it: the row of each key from the earliest document."""
    first = first_arrivals(wh, "index_arrivals", schemas.RAW_FILING_INDEX_KEY, EARLIEST_DOCUMENT)
    return first.select(*schemas.RAW_FILING_INDEX.fieldNames())


def start_index_parser(
    spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, glob: str | None = None, files_per_batch=None
):
    stream = file_stream(spark, source, schemas.INDEX_PAGES, glob=glob, files_per_batch=files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda batch, _id: parse_batch(wh, batch))
    return run_available(writer, checkpoint)


def index_pages_stream_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed index documents of ``folder`` into the store; the rows of the earliest documents."""
    wh = new_warehouse(spark, "index-stream")
    start_index_parser(spark, landed_pattern(folder, "index_pages"), wh, wh.path("_checkpoints/index_pages"))
    return streamed_index(wh)

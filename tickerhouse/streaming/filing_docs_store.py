"""Store filing texts continuously as fetches land, for queued filings, first good text kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.functions import accession_from_filename
from tickerhouse.operators.filings import good_fetches
from tickerhouse.plans.filing_jobs import first_run_queue
from tickerhouse.sinks.tables import append_rows, replace_table
from tickerhouse.sources.landed import landed_pattern
from tickerhouse.streaming.common import file_stream, first_arrivals, new_arrivals, run_available
from tickerhouse.warehouse import Warehouse, new_warehouse


ARRIVAL = ("downloaded_at", "fetch_id")


def store_texts(wh: Warehouse, batch: DataFrame) -> None:
    """Append records of the batch's good fetches to ``filing_arrivals``, for every queue row of their filename.

    ``downloaded_at`` is the fetch's arrival time. The records are chosen by
    key and fetch id; only those that are appended get their text.
    """
    queue = wh.read("stg_filing_download_queue").select("ticker", "cik", "form_type", "date_filed", "filename")
    fetched = good_fetches(batch)
    records = queue.join(fetched.select("filename", "fetch_id", "fetched_at"), "filename").select(
        "ticker",
        "cik",
        accession_from_filename(F.col("filename")).alias("accession"),
        "form_type",
        F.col("date_filed").alias("filing_date"),
        F.col("fetched_at").alias("downloaded_at"),
        "fetch_id",
    )
    new = new_arrivals(wh, "filing_arrivals", records, schemas.RAW_FILING_KEY, ARRIVAL)
    texts = fetched.select("fetch_id", F.col("body").alias("content")).dropDuplicates(["fetch_id"])
    append_rows(wh, "filing_arrivals", new.join(texts, "fetch_id"), sort_by=schemas.RAW_FILING_KEY)


def streamed_filings(wh: Warehouse) -> DataFrame:
    """raw_filing as the stream has it: the text of each (ticker, accession) that arrived first."""
    first = first_arrivals(wh, "filing_arrivals", schemas.RAW_FILING_KEY, ARRIVAL)
    return first.select(*schemas.RAW_FILING.fieldNames())


def start_text_store(
    spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, glob: str | None = None, files_per_batch=None
):
    """Run the text store over every fetch file available in ``source``; needs the stored queue."""
    stream = file_stream(spark, source, schemas.FILING_DOCS, glob=glob, files_per_batch=files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda batch, _id: store_texts(wh, batch))
    return run_available(writer, checkpoint)


def filing_docs_stream_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the first-run queue, then stream the landed fetches of ``folder`` into the store; the first arrivals."""
    wh = new_warehouse(spark, "text-stream")
    replace_table(wh, "stg_filing_download_queue", first_run_queue(spark, folder))
    start_text_store(spark, landed_pattern(folder, "filing_docs"), wh, wh.path("_checkpoints/filing_docs"))
    return streamed_filings(wh)

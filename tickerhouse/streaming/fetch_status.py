"""Monitor the price vendor continuously: requests per hour by outcome from the request log.

Windows never close: without a watermark every arrival, however late,
updates its hour. Requests are a streaming count; distinct tickers come
from a de-duplication on (hour, status, ticker) followed by a count, whose
state is bounded by the tickers asked in each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.sources.landed import landed_pattern
from tickerhouse.streaming.common import file_stream, run_available
from tickerhouse.streaming.price_profile import upsert
from tickerhouse.warehouse import Warehouse, new_warehouse

GROUP = ["hour_start", "status"]


def start_fetch_status(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, glob=None, files_per_batch=None):
    log = file_stream(spark, source, schemas.PRICE_FETCHES, glob=glob, files_per_batch=files_per_batch)
    hourly = log.select(
        F.date_trunc("hour", F.col("fetched_at")).cast("timestamp_ntz").alias("hour_start"), "status", "ticker"
    )
    requests = hourly.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("requests"))
    tickers = hourly.dropDuplicates([*GROUP, "ticker"]).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("tickers"))
    run_available(
        requests.writeStream.outputMode("update").foreachBatch(
            lambda batch, _id: upsert(wh, "fetch_status_requests", batch, GROUP)
        ),
        f"{checkpoint}/requests",
    )
    run_available(
        tickers.writeStream.outputMode("update").foreachBatch(
            lambda batch, _id: upsert(wh, "fetch_status_tickers", batch, GROUP)
        ),
        f"{checkpoint}/tickers",
    )


def current_status(wh: Warehouse) -> DataFrame:
    requests = wh.read("fetch_status_requests", missing_ok=True)
    tickers = wh.read("fetch_status_tickers", missing_ok=True)
    return requests.join(tickers, GROUP).select("hour_start", "status", "requests", "tickers")


def fetch_status_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed request log of ``folder``; requests and tickers per hour and outcome."""
    wh = new_warehouse(spark, "fetch-status")
    start_fetch_status(spark, landed_pattern(folder, "price_fetches"), wh, wh.path("_checkpoints/fetch_status"))
    return current_status(wh)

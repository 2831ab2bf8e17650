"""Streaming jobs across several batches and a restart; live fetching with failures; sketches; sinks."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tickerhouse import schemas
from tickerhouse.plans.common import landed
from tickerhouse.sinks.tables import replace_table
from tickerhouse.sources import providers
from tickerhouse.sources.landed import LANDED, landed_path
from tickerhouse.streaming.fetch_status import current_status, fetch_status_by_hour_stream, start_fetch_status
from tickerhouse.streaming.filing_docs_store import filing_docs_stream_store, start_text_store, streamed_filings
from tickerhouse.streaming.index_pages_parse import index_pages_stream_parse, start_index_parser, streamed_index
from tickerhouse.streaming.price_bars_store import price_bars_stream_store, start_bar_store, streamed_prices
from tickerhouse.streaming.price_profile import price_profile_stream
from tickerhouse.streaming.vendor_watch import vendor_failure_watch
from tickerhouse.warehouse import new_warehouse

D = dt.date
T = dt.datetime


def _bars(spark, rows_):
    return spark.createDataFrame(rows_, schemas.PRICE_BARS)


def _bar(ticker, day, close, fetch_id, fetched):
    return (ticker, T(day.year, day.month, day.day), close, close, close, close, 10, 0.0, 0.0, fetch_id, fetched)


def test_bar_store_keeps_first_arrival_across_batches_and_restart(spark):
    wh = new_warehouse(spark, "stream")
    landing = wh.path("landing")
    checkpoint = wh.path("_checkpoints/bars")
    # Invented answers: two fetches re-send the same day at different prices.
    first = [_bar("A", D(2024, 1, 2), 1.0, 1, T(2024, 1, 3)), _bar("A", D(2024, 1, 3), 2.0, 1, T(2024, 1, 3))]
    second = [_bar("A", D(2024, 1, 3), 9.0, 2, T(2024, 1, 4)), _bar("A", D(2024, 1, 4), 3.0, 2, T(2024, 1, 4))]
    _bars(spark, first).coalesce(1).write.mode("append").parquet(landing)
    start_bar_store(spark, landing, wh, checkpoint, files_per_batch=1)
    _bars(spark, second).coalesce(1).write.mode("append").parquet(landing)
    start_bar_store(spark, landing, wh, checkpoint, files_per_batch=1)
    start_bar_store(spark, landing, wh, checkpoint, files_per_batch=1)
    got = rows(streamed_prices(wh), "date", "close")
    assert got == [(D(2024, 1, 2), 1.0), (D(2024, 1, 3), 2.0), (D(2024, 1, 4), 3.0)]


def test_bar_store_takes_files_in_any_order(spark):
    early = [_bar("A", D(2024, 1, 2), 1.0, 1, T(2024, 1, 3))]
    late = [_bar("A", D(2024, 1, 2), 9.0, 2, T(2024, 1, 4)), _bar("A", D(2024, 1, 3), 9.0, 2, T(2024, 1, 4))]
    for files_per_batch in (None, 1):
        wh = new_warehouse(spark, "stream-order")
        for bars in (late, early, late):
            _bars(spark, bars).coalesce(1).write.mode("append").parquet(wh.path("landing"))
            if files_per_batch:
                start_bar_store(spark, wh.path("landing"), wh, wh.path("_checkpoints/bars"), files_per_batch=1)
        start_bar_store(spark, wh.path("landing"), wh, wh.path("_checkpoints/bars"), files_per_batch=files_per_batch)
        assert rows(streamed_prices(wh), "date", "close") == [(D(2024, 1, 2), 1.0), (D(2024, 1, 3), 9.0)]


def test_index_and_text_stores_take_files_in_any_order(spark):
    head = "CIK|Company Name|Form Type|Date Filed|Filename\n---\n"
    line = "7|{}|10-K|2024-02-01|edgar/data/7/7-1.txt\n"
    pages = [(2, 2024, 1, 1, 200, T(2024, 3, 2), head + line.format("LATER")), (1, 2024, 1, 1, 200, T(2024, 3, 1), head + line.format("First"))]
    docs = [(2, "edgar/data/7/7-1.txt", 200, T(2024, 3, 2), "later"), (1, "edgar/data/7/7-1.txt", 200, T(2024, 3, 1), "first")]
    queue = [("A", "0000000007", "10-K", D(2024, 2, 1), 2024, 1, "edgar/data/7/7-1.txt", "u")]
    for together in (True, False):
        wh = new_warehouse(spark, "stream-stores")
        replace_table(wh, "stg_filing_download_queue", spark.createDataFrame(queue, schemas.FILING_QUEUE))
        for i in range(2):
            page = spark.createDataFrame(pages if together else pages[i : i + 1], schemas.INDEX_PAGES.fieldNames())
            text = spark.createDataFrame(docs if together else docs[i : i + 1], schemas.FILING_DOCS.fieldNames())
            for frame, schema, name in ((page, schemas.INDEX_PAGES, "pages"), (text, schemas.FILING_DOCS, "docs")):
                cast = frame.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
                cast.coalesce(1).write.mode("append").parquet(wh.path(name))
            start_index_parser(spark, wh.path("pages"), wh, wh.path("_checkpoints/pages"))
            start_text_store(spark, wh.path("docs"), wh, wh.path("_checkpoints/docs"))
        assert rows(streamed_index(wh), "cik", "company_name") == [("0000000007", "First")]
        assert rows(streamed_filings(wh), "ticker", "content") == [("A", "first")]


def _land(spark, folder, name, rows_):
    """A landed table as a folder with a file for each row."""
    for row in rows_:
        frame = spark.createDataFrame([row], LANDED[name])
        frame.coalesce(1).write.mode("append").parquet(landed_path(folder, name))


def test_bar_streams_read_a_table_of_several_files(spark, tmp_path):
    bars = [_bar("A", D(2024, 1, 2), 1.0, 1, T(2024, 1, 3)), _bar("A", D(2024, 1, 3), 2.0, 2, T(2024, 1, 4))]
    _land(spark, str(tmp_path), "price_bars", bars)
    assert rows(price_bars_stream_store(spark, str(tmp_path)), "date", "close") == [(D(2024, 1, 2), 1.0), (D(2024, 1, 3), 2.0)]
    assert rows(price_profile_stream(spark, str(tmp_path)), "ticker", "num_data_points") == [("A", 2)]


HEAD = "CIK|Company Name|Form Type|Date Filed|Filename\n---\n"
PAGES = [
    (i, 2024, 1, i, 200, T(2024, 3, i), HEAD + f"{i}|Made up {i}|10-K|2024-02-0{i}|edgar/data/{i}/{i}-1.txt\n") for i in (1, 2)
]


def test_index_stream_reads_a_table_of_several_files(spark, tmp_path):
    _land(spark, str(tmp_path), "index_pages", PAGES)
    assert rows(index_pages_stream_parse(spark, str(tmp_path)), "cik") == [("0000000001",), ("0000000002",)]


def test_text_stream_reads_a_table_of_several_files(spark, tmp_path):
    _land(spark, str(tmp_path), "index_pages", PAGES)
    _land(spark, str(tmp_path), "company_entries", [("0", 1, "A", "Made up 1"), ("1", 2, "B", "Made up 2")])
    docs = [(i, f"edgar/data/{i}/{i}-1.txt", 200, T(2024, 3, i), f"text {i}") for i in (1, 2)]
    _land(spark, str(tmp_path), "filing_docs", docs)
    assert rows(filing_docs_stream_store(spark, str(tmp_path)), "ticker", "content") == [("A", "text 1"), ("B", "text 2")]


def test_request_log_streams_read_a_table_of_several_files(spark, tmp_path):
    # Made-up failures.
    log = [(i, "A", None, D(2024, 1, 2), T(2024, 1, 3, 6, i), "error", "boom") for i in (1, 2, 3)]
    _land(spark, str(tmp_path), "price_fetches", log)
    alert = ("A", "repeated", T(2024, 1, 3, 6, 1), T(2024, 1, 3, 6, 3))
    assert rows(vendor_failure_watch(spark, str(tmp_path))) == [alert]
    assert rows(fetch_status_by_hour_stream(spark, str(tmp_path))) == [(T(2024, 1, 3, 6), "error", 3, 1)]


def test_fetch_status_counts_late_arrivals(spark):
    wh = new_warehouse(spark, "status")
    landing = wh.path("landing")
    log = [
        (1, "A", None, D(2024, 1, 2), T(2024, 1, 3, 6, 5), "ok", None),
        (2, "B", None, D(2024, 1, 2), T(2024, 1, 3, 6, 50), "error", "boom"),
    ]
    late = [(3, "A", None, D(2024, 1, 2), T(2024, 1, 3, 6, 30), "ok", None)]
    spark.createDataFrame(log, schemas.PRICE_FETCHES).write.parquet(landing)
    start_fetch_status(spark, landing, wh, wh.path("_checkpoints/status"))
    spark.createDataFrame(late, schemas.PRICE_FETCHES).write.mode("append").parquet(landing)
    start_fetch_status(spark, landing, wh, wh.path("_checkpoints/status"))
    got = rows(current_status(wh))
    assert got == [(T(2024, 1, 3, 6), "error", 1, 1), (T(2024, 1, 3, 6), "ok", 2, 1)]


def test_live_price_fetch_returns_failures_as_rows(spark):
    plan = spark.createDataFrame(
        [("OK", "full", None, D(2024, 1, 3)), ("BAD", "full", None, D(2024, 1, 3)), ("NONE", "full", None, D(2024, 1, 3)),
         ("COLS", "full", None, D(2024, 1, 3)), ("SKIP", "up_to_date", None, None)],
        "ticker string, action string, range_start date, range_end date",
    )

    def vendor(ticker, start, end):
        if ticker == "BAD":
            raise RuntimeError("vendor down")
        if ticker == "NONE":
            return pd.DataFrame()
        if ticker == "COLS":
            return pd.DataFrame({"Date": ["2024-01-02"], "Close": [1.0]})
        return pd.DataFrame(
            {"Open": [1.0, 2.0], "High": [1.0, 2.0], "Low": [1.0, 2.0], "Close": [1.0, 2.0], "Volume": [5, 6]},
            index=pd.Index(pd.to_datetime(["2024-01-02", "2024-01-03"]), name="Date"),
        )

    out = providers.fetch_price_bars_live(plan, vendor, concurrency=2)
    status = {(r["ticker"], r["status"]) for r in out.collect()}
    assert status == {("OK", "ok"), ("BAD", "error"), ("NONE", "empty"), ("COLS", "missing_columns")}
    assert out.where("ticker = 'OK'").count() == 2


def test_live_text_fetch_returns_failures_as_rows(spark):
    urls = spark.createDataFrame([("u1",), ("u2",), ("u1",)], "url string")

    def fetcher(url):
        if url == "u2":
            raise TimeoutError("slow")
        return 200, "text"

    out = {r["url"]: (r["http_status"], r["body"], r["message"]) for r in providers.fetch_texts_live(urls, fetcher).collect()}
    assert out["u1"] == (200, "text", None)
    assert out["u2"][0] is None and "slow" in out["u2"][2]


def test_failed_replace_keeps_the_old_table(spark, warehouse):
    good = spark.createDataFrame([("AAA",)], "symbol string")
    replace_table(warehouse, "dim_ticker", good)
    broken = spark.createDataFrame([("x",)], "symbol string").select(
        F.when(F.raise_error(F.lit("broken input")).isNull(), "never").alias("symbol")
    )
    with pytest.raises(Exception, match="broken input"):
        replace_table(warehouse, "dim_ticker", broken)
    assert [r["symbol"] for r in warehouse.read("dim_ticker").collect()] == ["AAA"]


def test_missing_table_reads_as_empty_only_when_asked(spark, warehouse):
    assert warehouse.read("raw_filing", missing_ok=True).count() == 0
    with pytest.raises(Exception):
        warehouse.read("raw_filing")

"""Fixed schemas of the stored tables.

Every stored table has an explicit schema so that an empty or missing table
still reads with the right column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_TICKER = T.StructType([T.StructField("symbol", T.StringType())])

DIM_CIK = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

DIM_TICKER_CIK = DIM_CIK

RAW_PRICE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
RAW_PRICE_KEY = ("ticker", "date")

# A bar with the answer that brought it.
CURRENT_PRICE = T.StructType(
    [*RAW_PRICE.fields, T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType())]
)

# Prices and volumes in today's shares, with the factor that they were changed by.
RESTATED_PRICE = T.StructType(
    [
        *RAW_PRICE.fields[:6],
        T.StructField("volume", T.DoubleType()),
        T.StructField("split_factor", T.DoubleType()),
    ]
)

RAW_FILING_INDEX = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("form_type", T.StringType()),
        T.StructField("date_filed", T.DateType()),
        T.StructField("filename", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)
RAW_FILING_INDEX_KEY = ("cik", "form_type", "date_filed", "filename")

RAW_FILING = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("accession", T.StringType()),
        T.StructField("form_type", T.StringType()),
        T.StructField("filing_date", T.DateType()),
        T.StructField("content", T.StringType()),
        T.StructField("downloaded_at", T.TimestampNTZType()),
    ]
)
RAW_FILING_KEY = ("ticker", "accession")

FILING_QUEUE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("form_type", T.StringType()),
        T.StructField("date_filed", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("filename", T.StringType()),
        T.StructField("full_url", T.StringType()),
    ]
)

TICKER_DATA_QUALITY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("data_duration_days", T.IntegerType()),
        T.StructField("num_data_points", T.LongType()),
        T.StructField("completeness_ratio", T.DoubleType()),
        T.StructField("largest_gap_days", T.IntegerType()),
        T.StructField("num_gaps_gt_3_days", T.LongType()),
        T.StructField("num_gaps_gt_5_days", T.LongType()),
        T.StructField("std_close", T.DoubleType()),
        T.StructField("num_zero_close", T.LongType()),
        T.StructField("weekday_coverage", T.DoubleType()),
        T.StructField("has_recent_data", T.BooleanType()),
        T.StructField("num_duplicate_dates", T.LongType()),
    ]
)

# The report as it was after each load that touched a ticker.
QUALITY_HISTORY = T.StructType([T.StructField("load_date", T.DateType()), *TICKER_DATA_QUALITY.fields])

# What the report needs to know of a ticker's earlier prices; day_bits has one bit for each day from first_day on.
QUALITY_STATE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("first_day", T.LongType()),
        T.StructField("day_bits", T.BinaryType()),
        T.StructField("points", T.LongType()),
        T.StructField("zeros", T.LongType()),
        T.StructField("lowest", T.DoubleType()),
        T.StructField("highest", T.DoubleType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("offsets", T.DoubleType()),
        T.StructField("squares", T.DoubleType()),
    ]
)

TRADING_DAY = T.StructType([T.StructField("date", T.DateType())])

LOAD_SKETCH = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("missing_count", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)

# Each passage of filing texts once, with the report that it was first stored for.
FILING_PASSAGE = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        T.StructField("passage", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("accession", T.StringType()),
    ]
)

FILING_PASSAGE_LIST = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("accession", T.StringType()),
        T.StructField("passages", T.ArrayType(T.BinaryType())),
    ]
)

FORECAST_MODEL = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("learned_from", T.LongType()),
    ]
)

VENDOR_ALERT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("since", T.TimestampNTZType()),
        T.StructField("alerted_at", T.TimestampNTZType()),
    ]
)

# Where each ticker stands between two batches of the request log.
VENDOR_WATCH = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("quiet_since", T.TimestampNTZType()),
        T.StructField("failures", T.LongType()),
        T.StructField("failing_since", T.TimestampNTZType()),
        T.StructField("latest", T.TimestampNTZType()),
        T.StructField("batch", T.LongType()),
    ]
)

# Landed inputs: what the vendor, the archive and the listing files deliver.
PRICE_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

PRICE_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("range_start", T.DateType()),
        T.StructField("range_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

CORPORATE_ACTIONS = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("announced_at", T.TimestampNTZType()),
    ]
)

INDEX_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

FILING_DOCS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SYMBOL_LISTING = T.StructType(
    [
        T.StructField("listing", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("security_name", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("test_issue", T.StringType()),
        T.StructField("etf", T.StringType()),
        T.StructField("round_lot_size", T.IntegerType()),
    ]
)

COMPANY_ENTRIES = T.StructType(
    [
        T.StructField("entry_key", T.StringType()),
        T.StructField("cik_str", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# Index documents the streaming parser could not use, one row per document.
INDEX_QUARANTINE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

PRICE_PROFILE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("num_data_points", T.LongType()),
        T.StructField("num_zero_close", T.LongType()),
        T.StructField("std_close", T.DoubleType()),
    ]
)

TICKER_DAYS = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("days", T.LongType())])

FETCH_STATUS_REQUESTS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)

FETCH_STATUS_TICKERS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("tickers", T.LongType()),
    ]
)

# Rows stored by the streams, with what orders their arrival.
INDEX_ARRIVALS = T.StructType(
    [
        *RAW_FILING_INDEX.fields,
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
FILING_ARRIVALS = T.StructType([*RAW_FILING.fields, T.StructField("fetch_id", T.LongType())])

# Name of each stored table and its schema.
STORED = {
    "dim_ticker": DIM_TICKER,
    "dim_cik": DIM_CIK,
    "dim_ticker_cik": DIM_TICKER_CIK,
    "raw_price": RAW_PRICE,
    "current_price": CURRENT_PRICE,
    "restated_price": RESTATED_PRICE,
    "price_arrivals": CURRENT_PRICE,
    "index_arrivals": INDEX_ARRIVALS,
    "filing_arrivals": FILING_ARRIVALS,
    "raw_filing_index": RAW_FILING_INDEX,
    "raw_filing": RAW_FILING,
    "stg_filing_download_queue": FILING_QUEUE,
    "fct_ticker_data_quality": TICKER_DATA_QUALITY,
    "quality_history": QUALITY_HISTORY,
    "quality_state": QUALITY_STATE,
    "trading_day": TRADING_DAY,
    "clean_price": RAW_PRICE,
    "load_sketch": LOAD_SKETCH,
    "filing_passage": FILING_PASSAGE,
    "filing_passage_list": FILING_PASSAGE_LIST,
    "forecast_model": FORECAST_MODEL,
    "vendor_alert": VENDOR_ALERT,
    "vendor_watch": VENDOR_WATCH,
    "index_quarantine": INDEX_QUARANTINE,
    "price_profile_rows": PRICE_PROFILE,
    "price_profile_days": TICKER_DAYS,
    "fetch_status_requests": FETCH_STATUS_REQUESTS,
    "fetch_status_tickers": FETCH_STATUS_TICKERS,
}

"""Loads of the reference data: the ticker universe and the company file."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.operators.reference_data import ticker_cik_map, ticker_universe
from tickerhouse.sinks.tables import ensure_table, export_csv, replace_table
from tickerhouse.sources.company_file import flatten_company_entries, loadable_entries
from tickerhouse.sources.listings import LISTING_URLS, SYMBOL_COLUMNS, read_symbol_directory
from tickerhouse.sources.providers import TextFetcher, fetch_texts_live
from tickerhouse.warehouse import Warehouse

log = logging.getLogger("tickerhouse")


def build_universe(wh: Warehouse, *listings: DataFrame, seed_path: str | None = None) -> int:
    """Store the ticker universe of the listings as ``dim_ticker`` and export the seed CSV.

    An existing seed with a ``symbol`` column and at least one row is left alone.
    """
    count = replace_table(wh, "dim_ticker", ticker_universe(*listings))
    if seed_path is not None:
        export_csv(wh.read("dim_ticker").orderBy("symbol"), seed_path, keep_existing_column="symbol")
    return count


@dataclass
class UniverseFetch:
    replaced: bool  # whether dim_ticker was replaced
    failures: dict[str, str]  # URL and error of each listing that could not be had


def fetch_universe(
    wh: Warehouse, fetcher: TextFetcher, urls: dict[str, str] = LISTING_URLS, seed_path: str | None = None
) -> UniverseFetch:
    """Build the ticker universe from listings fetched by URL.

    Each listing is stored as it came and read back as a listing file. If one fails, or lacks its symbol column or any
    symbol, ``dim_ticker`` stays as it is.
    """
    spark = wh.spark
    asked = spark.createDataFrame([(url,) for url in urls.values()], "url string")
    path = wh.path(f"listings/{uuid.uuid4().hex}")
    fetch_texts_live(asked, fetcher, concurrency=len(urls)).write.parquet(path)
    answers = {row.url: row for row in spark.read.parquet(path).drop("body").collect()}
    listings, failures = [], {}
    for name, url in urls.items():
        if answers[url].http_status != 200:
            failures[url] = answers[url].message or f"status {answers[url].http_status}"
            continue
        text_path = f"{path}-{name}"
        text = F.coalesce("body", F.lit("")).alias("value")
        spark.read.parquet(path).where(F.col("url") == url).select(text).coalesce(1).write.text(text_path)
        try:
            symbols = read_symbol_directory(spark, text_path, SYMBOL_COLUMNS[name])
            if symbols.where("symbol IS NOT NULL").isEmpty():
                raise ValueError("the listing has no symbols")
            listings.append(symbols)
        except ValueError as error:
            failures[url] = str(error)
    for url, error in failures.items():
        log.warning("listing %s failed, the stored universe stays: %s", url, error)
    if failures:
        ensure_table(wh, "dim_ticker")
    else:
        build_universe(wh, *listings, seed_path=seed_path)
    return UniverseFetch(not failures, failures)


@dataclass
class CompanyLoad:
    loaded: int  # rows stored in dim_cik, or 0 when the old table was kept
    quarantined: DataFrame  # entries not loaded: cik_str or ticker missing
    replaced: bool


def load_companies(wh: Warehouse, entries: DataFrame | None, export_path: str | None = None) -> CompanyLoad:
    """Replace ``dim_cik`` from company entries; entries without number or ticker are quarantined.

    Missing or empty input keeps the old table. The new table is written in
    full as a new version before it replaces the old one.
    """
    spark = wh.spark
    if entries is None or entries.isEmpty():
        empty = spark.createDataFrame([], "entry_key string, cik_str bigint, ticker string, title string")
        return CompanyLoad(0, empty, False)
    quarantined = entries.where(F.col("cik_str").isNull() | F.col("ticker").isNull())
    count = replace_table(wh, "dim_cik", flatten_company_entries(loadable_entries(entries)))
    if export_path is not None:
        export_csv(wh.read("dim_cik"), export_path, quote_all=True)
    return CompanyLoad(count, quarantined, True)


def map_tickers(wh: Warehouse) -> int:
    """Replace ``dim_ticker_cik`` from the stored universe and companies."""
    return replace_table(wh, "dim_ticker_cik", ticker_cik_map(wh.read("dim_ticker"), wh.read("dim_cik")))

"""Repairs of stored tables that the daily loads never make: lost index quarters and holes in price histories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.functions import is_weekday, weekdays_between
from tickerhouse.operators.index import plan_index_quarters
from tickerhouse.operators.keyed import one_per_key
from tickerhouse.operators.prices import latest_bar_per_day, normalize_price_bars, price_history_holes
from tickerhouse.plans.filings import FilingLoad, load_filing_texts
from tickerhouse.plans.index import FILED_ORDER, fetch_quarters
from tickerhouse.plans.prices import landed_answers
from tickerhouse.sinks.tables import append_new, ensure_table, replace_table
from tickerhouse.sources.master_index import parse_master_index
from tickerhouse.sources.providers import PriceVendor, TextFetcher, fetch_price_bars_live
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir


@dataclass
class IndexBackfill:
    inserted: DataFrame  # appended rows
    per_quarter: DataFrame  # (year, quarter, inserted) by filing date
    failures: DataFrame | None  # live backfills: (year, quarter, url, http_status, message) of files not obtained


def backfill_index(
    wh: Warehouse, pages: DataFrame | None, as_of=None, from_year: int = 1994, fetcher: TextFetcher | None = None
) -> IndexBackfill:
    """Append the filings of all documents that ``raw_filing_index`` lacks, whatever quarter the loads have reached.

    Without ``pages``, ``fetcher`` is asked for the index file of every quarter from ``from_year`` through that of ``as_of``.
    Stored rows stay as they are, so a second backfill appends nothing.
    """
    failures = None
    ensure_table(wh, "raw_filing_index")
    if fetcher is not None:
        pages, failures = fetch_quarters(plan_index_quarters(wh.spark, None, as_of, from_year), fetcher)
    inserted, _ = append_new(
        wh, "raw_filing_index", parse_master_index(pages), schemas.RAW_FILING_INDEX_KEY, first=["company_name"],
        sort_by=FILED_ORDER,
    )
    return IndexBackfill(inserted, inserted.groupBy("year", "quarter").agg(F.count("*").alias("inserted")), failures)


def catch_up_filings(wh: Warehouse, fetcher: TextFetcher, as_of, from_year: int = 1994) -> tuple[IndexBackfill, FilingLoad]:
    """Ask the live archive again for every index quarter, and then for every filing text that is still missing."""
    backfill = backfill_index(wh, None, as_of, from_year, fetcher)
    return backfill, load_filing_texts(wh, None, as_of, fetcher=fetcher)


@dataclass
class PriceRepair:
    repaired: DataFrame  # rows added or replaced, with the reason
    still_open: DataFrame  # (ticker, missing_weekdays, null_closes) of tickers with something left
    outcomes: DataFrame | None = None  # live repairs: per ticker with a gap its status, message and counts of dates


def open_price_gaps(prices: DataFrame) -> DataFrame:
    """Per ticker: weekdays missing inside its history, and stored rows without a close; only tickers with any.

    Weekdays are counted by formula, so no calendar is built. (ticker, date) is unique in ``prices``.
    """
    spans = prices.groupBy("ticker").agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.count_if(is_weekday(F.col("date"))).alias("stored"), F.count_if(F.col("close").isNull()).alias("null_closes"),
    )
    # The first day is not in the range that weekdays_between counts.
    expected = weekdays_between(F.col("first"), F.col("last")) + is_weekday(F.col("first")).cast("int")
    gaps = spans.select("ticker", (expected - F.col("stored")).cast("long").alias("missing_weekdays"), "null_closes")
    return gaps.where("missing_weekdays > 0 OR null_closes > 0")


def latest_answers(price_bars: DataFrame) -> DataFrame:
    """Of all landed answers the latest bar with a close for each ticker and day."""
    return latest_bar_per_day(landed_answers(price_bars).where(F.col("close").isNotNull()))


def price_repairs(prices: DataFrame, latest: DataFrame) -> DataFrame:
    """The bars of ``latest`` for weekdays missing inside a stored history and for null closes."""
    spans = prices.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    stored = prices.select("ticker", "date", F.col("close").isNull().alias("no_close"))
    inside = (F.col("date") > F.col("first")) & (F.col("date") < F.col("last")) & is_weekday(F.col("date"))
    reason = F.when(F.col("no_close"), "null_close").when(F.col("no_close").isNull() & inside, "missing")
    return (
        latest.join(stored, ["ticker", "date"], "left").join(spans, "ticker")
        .select(*schemas.RAW_PRICE.fieldNames(), reason.alias("reason")).where(F.col("reason").isNotNull())
    )


def repair_plan(prices: DataFrame) -> DataFrame:
    """For each ticker with a gap, the range of days from the first to the last that needs a price."""
    holes = price_history_holes(prices).select("ticker", F.col("hole_start").alias("first"), F.col("hole_end").alias("last"))
    empty = prices.where(F.col("close").isNull()).select("ticker", F.col("date").alias("first"), F.col("date").alias("last"))
    return holes.unionByName(empty).groupBy("ticker").agg(
        F.lit("repair").alias("action"), F.min("first").alias("range_start"), F.max("last").alias("range_end")
    )


def repair_prices(wh: Warehouse, price_bars: DataFrame | None, vendor: PriceVendor | None = None) -> PriceRepair:
    """Fill the holes of ``raw_price`` from all landed answers, late ones included, or from a live ``vendor``.

    The vendor is asked once for each ticker with a gap, and its failures are in ``outcomes``.
    The repaired table is written as a new version, so a failed repair leaves the
    old one. Rows with a close never change, nor does a ticker's first or last date.
    """
    ensure_checkpoint_dir(wh.spark)
    prices = wh.read("raw_price")
    if vendor is None:
        latest = latest_answers(price_bars)
    else:
        fetched = fetch_price_bars_live(repair_plan(prices), vendor).checkpoint(eager=True)
        bars = normalize_price_bars(fetched.where("status = 'ok'"))
        latest = one_per_key(bars.where(F.col("close").isNotNull()), schemas.RAW_PRICE_KEY)
    repaired = price_repairs(prices, latest).checkpoint(eager=True)
    if not repaired.isEmpty():
        kept = prices.join(repaired.select("ticker", "date"), ["ticker", "date"], "left_anti")
        replace_table(wh, "raw_price", kept.unionByName(repaired.drop("reason")))
    still_open = open_price_gaps(wh.read("raw_price"))
    return PriceRepair(repaired, still_open, None if vendor is None else repair_outcomes(prices, still_open, fetched))


def repair_outcomes(before: DataFrame, still_open: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per ticker that had a gap: ``status`` (answered or failed), ``message``, and its dates to repair, repaired and still open."""
    count = (F.col("missing_weekdays") + F.col("null_closes")).cast("long")
    answers = fetched.groupBy("ticker").agg(
        F.max(F.col("status").isin("error", "missing_columns")).alias("failed"), F.max("message").alias("message")
    )
    left = still_open.select("ticker", count.alias("still_open"))
    gaps = open_price_gaps(before).select("ticker", count.alias("to_repair")).join(answers, "ticker").join(left, "ticker", "left")
    open_now = F.coalesce("still_open", F.lit(0).cast("long"))
    return gaps.select(
        "ticker", F.when(F.col("failed"), "failed").otherwise("answered").alias("status"), "message", "to_repair",
        (F.col("to_repair") - open_now).alias("repaired"), open_now.alias("still_open"),
    )

"""Loads and repairs from live sources that fail in part, and appends that stop half-way. All answers are made up."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

from tests.conftest import rows
from tickerhouse import schemas
from tickerhouse.operators.keyed import one_per_key
from tickerhouse.plans.filings import load_filing_texts
from tickerhouse.plans.index import load_filing_index
from tickerhouse.plans.prices import append_prices, load_prices
from tickerhouse.plans.reference import fetch_universe
from tickerhouse.plans.repair import backfill_index, catch_up_filings, repair_prices
from tickerhouse.sinks.tables import replace_table

D = dt.date


def test_odd_values_fail_one_ticker_only(spark, warehouse):
    volumes = {"OK": [100, None], "HALF": [100.5, 1], "TEXT": ["n/a", 1], "DATE": [1, 2], "WHOLE": ["7", 8.0]}

    def vendor(ticker, start, end):
        days = ["2024-01-11", "soon" if ticker == "DATE" else "2024-01-12"]
        return pd.DataFrame({"Date": days, "Open": 1, "High": 1, "Low": 1, "Close": 1, "Volume": volumes[ticker]})

    tickers = spark.createDataFrame([(t,) for t in volumes], "symbol string")
    load = load_prices(warehouse, tickers, "2024-01-15", vendor=vendor, concurrency=1)
    assert rows(load.outcomes, "ticker", "status", "rows_inserted") == [
        ("DATE", "error", 0), ("HALF", "error", 0), ("OK", "ok", 2), ("TEXT", "error", 0), ("WHOLE", "ok", 2)
    ]
    assert rows(warehouse.read("raw_price").where("ticker = 'WHOLE'"), "volume") == [(7,), (8,)]


def queue(spark, wh, filings):
    """(number, path, day): 10-K filings of a company with ticker T<number>."""
    index = [(f"{n:010}", "Firm", "10-K", day, path, day.year, 1) for n, path, day in filings]
    replace_table(wh, "raw_filing_index", spark.createDataFrame(index, schemas.RAW_FILING_INDEX))
    companies = sorted({(f"T{n}", f"{n:010}", "Firm") for n, _, _ in filings})
    replace_table(wh, "dim_cik", spark.createDataFrame(companies, schemas.DIM_CIK))


def test_a_text_stored_from_either_of_two_files_is_reported_as_stored(spark, warehouse):
    files = [(1, "edgar/data/1/x.txt", D(2024, 1, 2)), (1, "edgar/data/01/x.txt", D(2024, 1, 3)),
             (2, "edgar/data/2/y.txt", D(2024, 1, 2)), (2, "edgar/data/02/y.txt", D(2024, 1, 3)),
             (3, "edgar/data/3/z.txt", D(2024, 1, 2)), (3, "edgar/data/03/z.txt", D(2024, 1, 3)), (4, "edgar/data/4/s.txt", D(2024, 1, 2))]
    queue(spark, warehouse, files)

    def fetcher(url):
        if re.search("/1/|/02/|/3/", url):
            raise ConnectionError("no answer")
        return 200, "" if "/03/" in url else "\ud800" if "/4/" in url else url

    load = load_filing_texts(warehouse, None, "2024-02-01", fetcher=fetcher)
    outcomes = {r.ticker: r for r in load.outcomes.collect()}
    assert {t: r.status for t, r in outcomes.items()} == {"T1": "stored", "T2": "stored", "T3": "empty", "T4": "failed"}
    stored = {r.ticker: (r.cik, r.filing_date, r.content) for r in warehouse.read("raw_filing").collect()}
    assert stored == {t: (outcomes[t].cik, outcomes[t].filing_date, outcomes[t].content) for t in ("T1", "T2")}


def test_a_half_finished_append_is_not_seen_and_its_days_are_loaded_again(spark, warehouse):
    price = lambda day: ("A", day, 1.0, 1.0, 1.0, 1.0, 5)
    days = [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4)]
    table = lambda some: spark.createDataFrame([price(day) for day in some], schemas.RAW_PRICE)
    append_prices(warehouse, table(days[:1]))
    # A stopped write leaves files without the mark that it was finished.
    table(days[2:]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(warehouse.new_append("raw_price"))
    assert rows(warehouse.read("raw_price"), "date") == [(days[0],)]
    assert append_prices(warehouse, table(days))[1] == 2
    assert rows(warehouse.read("raw_price"), "date") == [(day,) for day in days]


def test_price_bars_are_picked_without_a_sort(spark):
    answers = [("A", D(2024, 1, 2), float(i), dt.datetime(2024, 1, 3, 0, 0, 0, i // 2), i) for i in range(6)]
    bars = spark.createDataFrame(answers, "ticker string, date date, close double, fetched_at timestamp_ntz, fetch_id long")
    order = ("fetched_at", "fetch_id")
    latest, first = one_per_key(bars, ("ticker", "date"), last=order), one_per_key(bars, ("ticker", "date"), first=order)
    assert (latest.first()["close"], first.first()["close"]) == (5.0, 0.0)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def archive(failing_quarter):
    def fetcher(url):
        quarter = re.search(r"(\d{4})/QTR(\d)", url)
        if quarter is None:
            return 200, "text of " + url
        if quarter.groups() == failing_quarter:
            raise ConnectionError("no answer")
        year, q = quarter.groups()
        return 200, f"CIK|Company Name|Form Type|Date Filed|Filename\n7|Firm|10-Q|{year}-{3 * int(q):02}-01|edgar/data/7/{year}-{q}.txt"

    return fetcher


def test_a_quarter_that_failed_once_is_stored_by_the_backfill(spark, warehouse):
    replace_table(warehouse, "dim_cik", spark.createDataFrame([("T7", "0000000007", "Firm")], schemas.DIM_CIK))
    load = load_filing_index(warehouse, None, "2024-08-01", 2024, fetcher=archive(("2024", "2")))
    assert rows(load.failures, "quarter", "message") == [(2, "ConnectionError: no answer")]
    # The next load is past that quarter and does not ask for it.
    assert load_filing_index(warehouse, None, "2024-08-02", 2024, fetcher=archive(None)).count == 0
    backfill, texts = catch_up_filings(warehouse, archive(("2024", "3")), "2024-08-02", 2024)
    assert rows(backfill.inserted, "date_filed") == [(D(2024, 6, 1),)] and backfill.failures.count() == 1
    assert texts.count == 3 and warehouse.read("raw_filing").count() == 3
    assert backfill_index(warehouse, None, "2024-08-02", 2024, archive(None)).inserted.isEmpty()


def test_price_holes_are_filled_by_the_vendor(spark, warehouse):
    # Monday 1 January to Monday 8 January 2024.
    data = [(t, D(2024, 1, d), 1.0, 1.0, 1.0, close, 5) for t in ("A", "BAD") for d, close in ((1, 1.0), (2, None), (4, 4.0), (8, 8.0))]
    replace_table(warehouse, "raw_price", spark.createDataFrame([*data, ("FULL", D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 5)], schemas.RAW_PRICE))

    def vendor(ticker, start, end):
        if ticker != "A":
            raise ConnectionError("no answer")
        assert (start, end) == (D(2024, 1, 2), D(2024, 1, 5))
        return pd.DataFrame({"Date": pd.date_range("2023-12-25", "2024-01-04"), "Open": 9, "High": 9, "Low": 9, "Close": 9, "Volume": 9})

    repair = repair_prices(warehouse, None, vendor=vendor)
    assert rows(repair.outcomes, "ticker", "status", "to_repair", "repaired", "still_open") == [
        ("A", "answered", 3, 2, 1), ("BAD", "failed", 3, 0, 3)
    ]
    assert rows(warehouse.read("raw_price").where("ticker = 'A'"), "date", "close") == [
        (D(2024, 1, 1), 1.0), (D(2024, 1, 2), 9.0), (D(2024, 1, 3), 9.0), (D(2024, 1, 4), 4.0), (D(2024, 1, 8), 8.0)
    ]


def test_a_failed_listing_leaves_the_universe(spark, warehouse):
    good = {"n": "Symbol|Name\nABC|x\nNA|y\n|z\n", "o": "ACT Symbol|Name\nXYZ|x"}
    urls = {"nasdaq": "n", "other": "o"}
    assert not fetch_universe(warehouse, lambda url: (404, None), urls).replaced
    assert warehouse.read("dim_ticker").isEmpty()
    assert fetch_universe(warehouse, lambda url: (200, good[url]), urls).failures == {}
    universe = [("ABC",), ("NA",), ("XYZ",)]
    assert rows(warehouse.read("dim_ticker")) == universe
    for bad in ("", "Symbol|Name\nOTHER|x", "ACT Symbol|Name\n|x"):
        fetched = fetch_universe(warehouse, lambda url, bad=bad: (200, bad if url == "o" else good[url]), urls)
        assert list(fetched.failures) == ["o"] and rows(warehouse.read("dim_ticker")) == universe

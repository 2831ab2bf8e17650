"""Data checks and reports over small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.conftest import rows
from tickerhouse.operators import checks, filings, index, prices, reference_data

D, T = dt.date, dt.datetime


def test_declared_checks_count_nulls_and_repeated_keys(spark):
    day = D(2024, 1, 2)
    tables = {
        "raw_price": spark.createDataFrame(
            [("A", day, 1.0), ("A", day, 2.0), ("A", day, None), ("B", day, 1.0), (None, day, 1.0), (None, day, 1.0)],
            "ticker string, date date, close double",
        ),
        "raw_filing_index": spark.createDataFrame(
            [("1", "10-K", day, "f"), ("1", "10-K", day, "f"), ("1", None, day, "f"), ("2", "10-K", day, "f")],
            "cik string, form_type string, date_filed date, filename string",
        ),
        "raw_filing": spark.createDataFrame(
            [("A", "1", "x"), ("B", "1", "x"), ("C", None, None), ("D", "2", None)],
            "ticker string, cik string, accession string",
        ),
        "dim_cik": spark.createDataFrame([], "ticker string, cik string"),
        "fct_ticker_data_quality": spark.createDataFrame([("A",), ("A",), ("A",), ("B",), ("B",)], "ticker string"),
    }
    results = checks.run_checks(tables)
    assert results.count() == len(checks.DECLARED_RULES)
    assert rows(checks.failed_checks(results), "table", "columns", "check", "failures") == sorted([
        ("raw_price", "ticker", "not_null", 2), ("raw_price", "close", "not_null", 1),
        ("raw_price", "ticker,date", "key", 1),
        ("raw_filing_index", "form_type", "not_null", 1),
        ("raw_filing_index", "cik,form_type,date_filed,filename", "key", 1),
        ("raw_filing", "cik", "not_null", 1), ("raw_filing", "accession", "not_null", 2),
        ("raw_filing", "accession", "unique", 1),
        ("fct_ticker_data_quality", "ticker", "unique", 2),
    ], key=repr)


def test_rejected_bars_name_every_reason(spark):
    nan, tuesday, saturday = float("nan"), T(2024, 1, 2, 5), T(2024, 1, 6)
    bars = spark.createDataFrame([
        ("GOOD", tuesday, 1, 1.0, 2.0, 1.0, 1.5, 10), ("NAN", tuesday, 2, nan, 2.0, 1.0, nan, 10),
        ("ZERO", saturday, 3, 1.0, 1.0, 2.0, 0.0, None), ("NULL", tuesday, 4, None, None, None, None, 1),
    ], "ticker string, bar_time timestamp, fetch_id long, open double, high double, low double, close double, volume long")
    got = {r.ticker: (r.date, r.reasons) for r in prices.price_bar_rejects(bars).collect()}
    assert got == {
        "NAN": (D(2024, 1, 2), ["null_close", "nan_price"]),
        "ZERO": (D(2024, 1, 6), ["nonpositive_close", "weekend", "high_below_low", "null_volume"]),
        "NULL": (D(2024, 1, 2), ["null_close"]),
    }


def test_late_bars_and_bars_outside_their_request(spark):
    friday, monday, tuesday = D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9)
    fetches = spark.createDataFrame(
        [(1, None, monday), (2, monday, monday), (3, tuesday, tuesday)], "fetch_id long, range_start date, range_end date"
    )
    bars = spark.createDataFrame([
        ("A", friday, 1, T(2024, 1, 9), 1.0), ("A", tuesday, 1, T(2024, 1, 9), 1.0),
        ("A", friday, 2, T(2024, 1, 9), 1.0), ("A", monday, 2, T(2024, 1, 9), 1.0), ("A", friday, 3, T(2024, 1, 10), 1.0),
    ], "ticker string, date date, fetch_id long, fetched_at timestamp, close double")
    # From Friday to Tuesday are two weekdays. The full-history request doesn't count, and the first arrival does.
    assert rows(prices.late_bars(bars, fetches)) == [("A", friday, T(2024, 1, 9), 2)]
    outside = prices.price_bars_outside_request(bars, fetches)
    assert rows(outside, "fetch_id", "date") == [(1, tuesday), (2, friday), (3, friday)]


def test_conflicting_dates_restatements_and_unlisted_tickers(spark):
    days = [D(2024, 1, 1) + dt.timedelta(i) for i in range(20)]
    sent = [("S", d, i, T(2024, 2, i), 100.0 / i) for d in days for i in (1, 2)]
    sent += [("T", d, i, T(2024, 2, i), 5.0) for d in days for i in (1, 2)] + [("T", days[0], 3, T(2024, 2, 3), 6.0)]
    bars = spark.createDataFrame(sent, "ticker string, date date, fetch_id long, fetched_at timestamp, close double")
    restated = prices.split_restatements(bars).collect()
    assert [(r.ticker, r.median_ratio) for r in restated] == [("S", 2.0)]
    conflicts = prices.conflicting_price_dates(bars.where("ticker = 'T'"))
    assert rows(conflicts) == [("T", days[0], 2, 5.0, 6.0, 3)]
    universe = spark.createDataFrame([("S",), ("t",), (None,)], "symbol string")
    unlisted = prices.unlisted_price_tickers(bars.withColumn("bar_time", bars.date.cast("timestamp")), universe)
    assert rows(unlisted) == [("T", 41, days[-1])]


def test_vendor_failures_per_ticker(spark):
    fetches = spark.createDataFrame([
        ("A", 1, T(2024, 1, 1), "error", "timeout"), ("A", 2, T(2024, 1, 2), "empty", None),
        ("A", 3, T(2024, 1, 3), "ok", None), ("B", 4, T(2024, 1, 1), "ok", None),
    ], "ticker string, fetch_id long, fetched_at timestamp, status string, message string")
    assert rows(prices.price_fetch_failures(fetches)) == [
        ("A", 3, 1, 1, 1, 0, T(2024, 1, 2), "empty", None), ("B", 1, 1, 0, 0, 0, None, None, None),
    ]


def test_index_reports(spark):
    listed = spark.createDataFrame([
        (2024, 1, "1", "One", "10-K", "a"), (2024, 1, "1", "ONE", "10-K", "b"), (2024, 1, "1", None, "8-K", "b"),
        (2024, 1, "2", "Two", "10-K", "c"), (2024, 1, "3", "Three", "10-K", "d"), (2024, 2, "3", "Three", "10-K", "e"),
    ], "year int, quarter int, cik string, company_name string, form_type string, filename string")
    assert rows(index.filing_form_counts(listed)) == [(2024, 1, "10-K", 4, 3), (2024, 1, "8-K", 1, 1), (2024, 2, "10-K", 1, 1)]
    assert rows(index.top_filers_by_quarter(listed, 2)) == [(2024, 1, 1, "1", 2), (2024, 1, 2, "2", 1), (2024, 2, 1, "3", 1)]
    assert rows(index.company_name_variants(listed)) == [("1", 2, ["ONE", "One"])]
    body = "Intro\nCIK|Company Name|Form Type|Date Filed|Filename\n-----\n"
    pages = spark.createDataFrame([
        (2024, 1, 1, 503, None), (2024, 1, 1, 200, body), (2024, 1, 2, 200, "cut off"), (2024, 2, 1, 200, None),
    ], "year int, quarter int, page_no int, http_status int, body string")
    assert rows(index.index_fetch_status(pages)) == [(2024, 1, 3, 1, 1, 1, 2, 1), (2024, 2, 1, 0, 1, 0, 1, 0)]


def test_filing_reports(spark):
    first, second = D(2023, 2, 1), D(2024, 2, 1)
    stored = spark.createDataFrame([
        ("A", "10-K", first, "x1", "four"), ("A", "10-K", second, "x2", "seven77"), ("A", "10-K", second, "x3", "1"),
        ("B", "10-Q", first, "x1", "22"), ("B", "10-K/A", second, "x4", "333"),
    ], "ticker string, form_type string, filing_date date, accession string, content string")
    assert rows(filings.filing_text_sizes(stored)) == [
        ("10-K", 2023, 1, 4, 4, 4), ("10-K", 2024, 2, 8, 7, 1), ("10-K/A", 2024, 1, 3, 3, 3), ("10-Q", 2023, 1, 2, 2, 2),
    ]
    assert rows(filings.latest_report_per_ticker(stored)) == [("A", "10-K", "x3", second, 1), ("B", "10-Q", "x1", first, 2)]
    assert rows(filings.queue_accession_conflicts(stored)) == [("x1", 2, ["A", "B"])]
    queue = spark.createDataFrame(
        [("A", "10-K", first, "f1"), ("A", "10-Q", first, "f2"), ("C", "10-K", first, "f3"), ("D", "10-K", first, "f3")],
        "ticker string, form_type string, date_filed date, filename string",
    )
    assert rows(filings.filing_coverage(queue, stored)) == [("A", 2, 1, 1, 0.5), ("C", 1, 0, 1, 0.0), ("D", 1, 0, 1, 0.0)]
    fetched = spark.createDataFrame([
        (1, "f1", 500, T(2024, 1, 1), None), (2, "f1", 200, T(2024, 1, 2), "text"),
        (3, "f2", 404, T(2024, 1, 1), None), (4, "f2", 429, T(2024, 1, 2), None),
    ], "fetch_id long, filename string, http_status int, fetched_at timestamp, body string")
    assert rows(filings.filing_fetch_failures(queue, fetched)) == [("f2", 2, 429, T(2024, 1, 2)), ("f3", 0, None, None)]


def test_companies_with_several_tickers(spark):
    companies = spark.createDataFrame([("1", "B"), ("1", "A"), ("1", "A"), ("2", "C"), ("2", "C")], "cik string, ticker string")
    assert rows(reference_data.multi_ticker_companies(companies)) == [("1", ["A", "B"], 3)]

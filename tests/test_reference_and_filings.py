"""Universe, company file, ticker map, download queue, filing records and the filing text load."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.conftest import rows
from tickerhouse import schemas
from tickerhouse.operators import filings as FL
from tickerhouse.operators.reference_data import ticker_cik_map, ticker_universe, unmapped_symbols
from tickerhouse.plans.filing_jobs import first_text_load, stored_inputs
from tickerhouse.plans.filings import load_filing_texts
from tickerhouse.plans.common import landed
from tickerhouse.plans.index import load_filing_index
from tickerhouse.plans.reference import load_companies
from tickerhouse.sinks.tables import append_counted, export_csv
from tickerhouse.sources.company_file import flatten_company_entries, loadable_entries, read_company_file
from tickerhouse.sources.master_index import parse_master_index
from tickerhouse.warehouse import new_warehouse
from tests.test_index import BODY, pages

# An invented company file: one company with two tickers and one with a single ticker.
COMPANY_JSON = {
    "0": {"cik_str": 1001, "ticker": "AAA", "title": "Alpha Inc"},
    "1": {"cik_str": 1001, "ticker": "AAA-B", "title": "Alpha Inc"},
    "2": {"cik_str": 1002, "ticker": "BBB", "title": "Beta Corp"},
}


def companies(spark, tmp_path):
    path = os.path.join(tmp_path, "company_tickers.json")
    with open(path, "w") as fh:
        json.dump(COMPANY_JSON, fh)
    return read_company_file(spark, path)


def test_universe_hand_case(spark):
    a = spark.createDataFrame([("BBB",), ("AAA",), ("ZTEST",), (None,)], "symbol string")
    b = spark.createDataFrame([("AAA",), ("NA",), ("aTeSt",)], "symbol string")
    assert [r["symbol"] for r in ticker_universe(a, b).collect()] == ["AAA", "BBB", "NA"]


def test_company_file_and_ticker_map(spark, tmp_path):
    entries = companies(spark, str(tmp_path))
    dim = flatten_company_entries(loadable_entries(entries))
    assert rows(dim, "ticker", "cik") == [("AAA", "0000001001"), ("AAA-B", "0000001001"), ("BBB", "0000001002")]
    universe = spark.createDataFrame([(" aaa ",), ("AAA",), ("ZZZ",), (None,), ("AAA.B",)], "symbol string")
    mapped = rows(ticker_cik_map(universe, dim))
    assert mapped == [("aaa", "0000001001", "Alpha Inc"), ("aaa", "0000001001", "Alpha Inc")]
    hints = {r["symbol"]: r["class_hint"] for r in unmapped_symbols(universe, dim).collect()}
    assert hints == {"ZZZ": False, "AAA.B": True}


def test_long_and_missing_company_numbers(spark):
    entries = spark.createDataFrame(
        [("0", 12345678901, "X", "t"), ("1", None, "Y", "t"), ("2", 7, None, None)], schemas.COMPANY_ENTRIES
    )
    flat = {r["ticker"]: r["cik"] for r in flatten_company_entries(entries).collect()}
    assert flat == {"X": "12345678901", "Y": None, None: "0000000007"}
    assert loadable_entries(entries).count() == 1


def test_bad_company_input_keeps_the_old_table(spark, tmp_path, warehouse):
    entries = companies(spark, str(tmp_path))
    assert load_companies(warehouse, entries).loaded == 3
    empty = spark.createDataFrame([], schemas.COMPANY_ENTRIES)
    assert not load_companies(warehouse, empty).replaced
    assert warehouse.read("dim_cik").count() == 3


def test_queue_hand_cases(spark, tmp_path):
    index = parse_master_index(pages(spark, [(200, BODY)]))
    dim = flatten_company_entries(loadable_entries(companies(spark, str(tmp_path))))
    queue = FL.filing_download_queue(index, dim)
    assert rows(queue, "ticker", "form_type") == [("AAA", "10-K")] * 2 + [("AAA-B", "10-K")] * 2
    stored = spark.createDataFrame(
        [("AAA", "0000001001", "x", "10-K", dt.date(2024, 2, 15), "text", dt.datetime(2024, 3, 1))], schemas.RAW_FILING
    )
    after = FL.filing_download_queue(index, dim, stored)
    assert rows(after, "ticker") == [("AAA-B",), ("AAA-B",)]
    assert queue.first()["full_url"].startswith("https://www.sec.gov/Archives/edgar/data/1001/")


def test_records_derive_accession_and_skip_empty_text(spark, tmp_path):
    index = parse_master_index(pages(spark, [(200, BODY)]))
    dim = flatten_company_entries(loadable_entries(companies(spark, str(tmp_path))))
    queue = FL.filing_download_queue(index, dim)
    ts = dt.datetime(2024, 3, 1)
    docs = spark.createDataFrame(
        [
            (1, "edgar/data/1001/0000001001-24-000001.txt", 200, ts, "ACCESSION NUMBER:\t0000001001-24-000001\n"),
            (2, "edgar/data/1001/0000001001-24-000002.txt", 200, ts, ""),
            (3, "edgar/data/1001/0000001001-24-000002.txt", 404, ts, None),
        ],
        schemas.FILING_DOCS,
    )
    records = FL.queued_records(queue, docs, "2025-01-02")
    assert rows(records, "ticker", "accession") == [("AAA", "0000001001-24-000001"), ("AAA-B", "0000001001-24-000001")]
    fetched = {r["filename"]: r["text"] for r in FL.fetch_documents(queue, docs).collect()}
    assert len(fetched) == 2 and fetched["edgar/data/1001/0000001001-24-000002.txt"] is None
    mismatch = FL.filing_header_mismatch(records).collect()
    assert len(mismatch) == 1 and mismatch[0]["header_accession"] == "0000001001-24-000001"
    assert mismatch[0]["header_form"] is None


def test_text_load_second_run_and_resume(spark, sf001):
    docs = landed(spark, sf001).filing_docs
    full = first_text_load(spark, sf001)
    stored = full.read("raw_filing")
    assert stored.count() > 0
    assert stored.groupBy("ticker", "accession").count().where("count > 1").count() == 0
    assert load_filing_texts(full, docs, "2025-01-03").count == 0
    stopped = stored_inputs(spark, sf001, "resume")
    r0 = stored.where(F.col("ticker") < "M")
    append_counted(stopped, "raw_filing", r0)
    resumed = load_filing_texts(stopped, docs, "2025-01-02").appended
    coarse = r0.select("ticker", "form_type", "filing_date")
    expected = stored.join(coarse, ["ticker", "form_type", "filing_date"], "left_anti").select(*stored.columns)
    assert rows(resumed) == rows(expected)
    assert resumed.join(r0, ["ticker", "accession"]).count() == 0


def test_company_export_round_trip(spark, sf001):
    from tickerhouse.sinks.tables import export_csv

    wh = new_warehouse(spark, "export")
    dim = flatten_company_entries(landed(spark, sf001).company_entries)
    path = wh.path("exports/dim_cik")
    export_csv(dim, path, quote_all=True)
    lines = [r["value"] for r in spark.read.text(path).collect()]
    assert lines[0] == '"ticker","cik","title"'
    assert all(line.startswith('"') or line.startswith(",") for line in lines[1:])
    back = spark.read.options(header=True, escape='"').csv(path)
    assert rows(back) == rows(dim)


def test_stale_filers_by_a_hand_count(spark):
    D = dt.date
    # Invented companies: A is 15 months behind exactly (not stale), B one day more (stale),
    # C has nothing stored, D is current, E has no annual report in the index,
    # and F is listed twice in the company table under two titles.
    dim_cik = spark.createDataFrame(
        [("A", "A1", "Alpha"), ("B", "B1", "Beta"), ("C", "C1", "Gamma"), ("D", "D1", "Delta"),
         ("E", "E1", "Eps"), ("F", "F1", "Phi Two"), ("F2", "F1", "Phi One"), ("N", None, "No cik")],
        schemas.DIM_CIK,
    )
    index = spark.createDataFrame(
        [
            ("A1", "Alpha", "10-K", D(2024, 5, 31), "a1.txt", 2024, 2),
            ("A1", "Alpha", "10-K", D(2023, 2, 28), "a0.txt", 2023, 1),
            ("B1", "Beta", "10-K", D(2024, 5, 31), "b2.txt", 2024, 2),
            ("B1", "Beta", "10-K", D(2024, 5, 31), "b3.txt", 2024, 2),
            ("B1", "Beta", "10-Q", D(2024, 8, 1), "b4.txt", 2024, 3),
            ("C1", "Gamma", "10-K", D(2020, 3, 1), "c1.txt", 2020, 1),
            ("C1", "Gamma", "10-K", D(2021, 3, 1), "c2.txt", 2021, 1),
            ("D1", "Delta", "10-K", D(2024, 3, 1), "d1.txt", 2024, 1),
            ("E1", "Eps", "10-Q", D(2024, 3, 1), "e1.txt", 2024, 1),
            ("F1", "Phi", "10-K", D(2024, 3, 1), "f1.txt", 2024, 1),
            (None, "Nobody", "10-K", D(2024, 3, 1), "n1.txt", 2024, 1),
        ],
        schemas.RAW_FILING_INDEX,
    )
    filed = dt.datetime(2025, 1, 2)
    raw_filing = spark.createDataFrame(
        [
            ("A", "A1", "a0", "10-K", D(2023, 2, 28), "text", filed),
            ("B", "B1", "b1", "10-K", D(2023, 2, 27), "text", filed),
            ("B", "B1", "b9", "10-Q", D(2024, 1, 2), "text", filed),
            ("D", "D1", "d1", "10-K", D(2024, 3, 1), "text", filed),
            ("E", "E1", "e0", "10-K", D(2019, 3, 1), "text", filed),
        ],
        schemas.RAW_FILING,
    )
    out = FL.stale_filers(dim_cik, index, raw_filing)
    assert rows(out) == [
        ("B1", "Beta", D(2024, 5, 31), D(2023, 2, 27), 2),
        ("C1", "Gamma", D(2021, 3, 1), None, 2),
        ("F1", "Phi One", D(2024, 3, 1), None, 1),
    ]


def test_live_filing_load_reports_what_it_could_not_get(spark, warehouse):
    def archive(url):
        """A made-up archive with one index file and three filings, one broken and one empty."""
        if "QTR" in url:
            if "2024/QTR1" not in url:
                raise TimeoutError("slow")
            return 200, "CIK|\n" + "\n".join(f"{n}|x|10-K|2024-02-01|edgar/data/{n}/a{n}.txt" for n in (1, 2, 3))
        if "data/1/" in url:
            return 404, None
        return 200, "" if "data/2/" in url else "text"

    companies = [(str(n), n, ticker, "x") for n, ticker in ((1, "A"), (2, "B"), (3, "C"), (3, "D"))]
    load_companies(warehouse, spark.createDataFrame(companies, "entry_key string, cik_str long, ticker string, title string"))
    index = load_filing_index(warehouse, None, "2024-05-15", from_year=2024, fetcher=archive)
    assert index.count == 3 and rows(index.failures, "year", "quarter") == [(2024, 2)]
    load = load_filing_texts(warehouse, None, "2024-05-15", fetcher=archive)
    assert rows(load.outcomes, "ticker", "accession", "status", "content") == [
        ("A", "a1", "failed", None), ("B", "a2", "empty", None), ("C", "a3", "stored", "text"), ("D", "a3", "stored", "text")
    ]
    assert rows(warehouse.read("raw_filing"), "ticker", "content") == [("C", "text"), ("D", "text")]
    assert load_filing_texts(warehouse, None, "2024-05-15", fetcher=archive).count == 0

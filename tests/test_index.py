"""Master-index parsing, its rejects, the quarter plan and the incremental index load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import rows
from tickerhouse import schemas
from tickerhouse.operators.index import latest_quarter, plan_index_quarters
from tickerhouse.plans.index import arrival_days, load_filing_index
from tickerhouse.sources import master_index as M
from tickerhouse.sources.landed import read_landed

# An invented index document: a preamble line with five fields, a name with a pipe,
# an unreadable date and an 11-digit company number.
BODY = "\n".join(
    [
        "Description: invented index",
        "9|Before Header|10-K|2024-01-02|edgar/data/9/x.txt",
        "",
        "CIK|Company Name|Form Type|Date Filed|Filename",
        "-" * 50,
        "1001|Alpha Inc|10-K|2024-02-15|edgar/data/1001/0000001001-24-000001.txt",
        "1001|Alpha Inc|10-K|2024-02-15|edgar/data/1001/0000001001-24-000002.txt",
        "1001|Alpha Inc|10-K/A|2024-03-01|edgar/data/1001/0000001001-24-000003.txt",
        "1002|Beta|Corp|10-Q|2024-03-05|edgar/data/1002/0000001002-24-000001.txt",
        "1003|Gamma LLC|10-Q|not-a-date|edgar/data/1003/0000001003-24-000001.txt",
        "12345678901|Long Id Co|10-Q|2023-12-29|edgar/data/12345678901/y.txt",
        "1004|Delta|10-Q|20240230|edgar/data/1004/z.txt",
        "1005|Epsilon|8-K|20240105|edgar/data/1005/e.txt",
    ]
)


def pages(spark, docs):
    ts = dt.datetime(2024, 4, 2)
    data = [(i + 1, 2024, 1, i + 1, status, ts, body) for i, (status, body) in enumerate(docs)]
    return spark.createDataFrame(data, schemas.INDEX_PAGES)


def test_parse_hand_document(spark):
    parsed = M.parse_master_index(pages(spark, [(200, BODY)]))
    got = rows(parsed, "cik", "form_type", "date_filed", "year", "quarter")
    assert got == sorted(
        [
            ("0000001001", "10-K", dt.date(2024, 2, 15), 2024, 1),
            ("0000001001", "10-K", dt.date(2024, 2, 15), 2024, 1),
            ("0000001001", "10-K/A", dt.date(2024, 3, 1), 2024, 1),
            ("12345678901", "10-Q", dt.date(2023, 12, 29), 2023, 4),
            ("0000001005", "8-K", dt.date(2024, 1, 5), 2024, 1),
        ],
        key=repr,
    )


def test_odd_lines_and_dates_are_rejected_and_do_not_stop_the_load(spark, warehouse):
    head = "CIK|Company Name|Form Type|Date Filed|Filename\n"
    # A carriage return does not end a line, so the first document's header is not at a line's start.
    preamble = "note\rCIK|a|10-K|2024-01-02|b.txt\n"
    dates = ["2024-01-02", "0000-01-01", "+12024-02-15", "2024-1-2", "2024-01-02\r", "99990101"]
    body = preamble + head + "----\n----\r\n" + "\n".join(f"{i}|x|10-K|{d}|f{i}.txt" for i, d in enumerate(dates))
    docs = pages(spark, [(200, body)])
    assert rows(M.parse_master_index(docs), "cik", "date_filed") == [
        ("0000000000", dt.date(2024, 1, 2)), ("0000000005", dt.date(9999, 1, 1))
    ]
    reasons = {r["line"]: r["reason"] for r in M.index_parse_rejects(docs).collect()}
    assert reasons.pop("----\r") == "field_count"
    assert set(reasons.values()) == {"bad_date"} and len(reasons) == 4
    for _ in range(2):
        load = load_filing_index(warehouse, docs, "2024-12-01")
    assert load.count == 0


def test_quarters_without_new_rows_are_reported(spark, warehouse):
    ts, body = dt.datetime(2024, 4, 2), "CIK|\n1|x|10-K|2024-01-02|f.txt"
    docs = spark.createDataFrame([(i, 2024, i, 1, 200, ts, body) for i in (1, 2)], schemas.INDEX_PAGES)
    load = load_filing_index(warehouse, docs, "2024-12-01")
    assert rows(load.per_quarter) == [(2024, 1, 1), (2024, 2, 0)]


def test_no_header_and_failed_documents_give_nothing(spark):
    without_header = BODY.replace("CIK|Company Name", "Cik Company Name")
    parsed = M.parse_master_index(pages(spark, [(200, without_header), (404, BODY), (200, None)]))
    assert parsed.count() == 0


def test_rejects_account_for_every_considered_line(spark):
    docs = pages(spark, [(200, BODY), (200, "no header here\n1|a|b|2024-01-01|c")])
    rejects = M.index_parse_rejects(docs)
    reasons = {(r["line_no"], r["reason"]) for r in rejects.collect()}
    assert (None, "no_header") in reasons
    assert (9, "field_count") in reasons and (10, "bad_date") in reasons and (12, "bad_date") in reasons
    considered = 8  # lines after the header that are neither empty nor dashes
    kept = M.parse_master_index(docs).count()
    assert kept + rejects.where(F.col("reason") != "no_header").count() == considered


def test_latest_quarter_of_empty_index_is_one_null_row(spark):
    empty = spark.createDataFrame([], schemas.RAW_FILING_INDEX)
    assert [tuple(r) for r in latest_quarter(empty).collect()] == [(None, None)]


def test_quarter_plans(spark):
    def plan(watermark, reopen=False):
        return [(r["year"], r["quarter"]) for r in plan_index_quarters(spark, watermark, "2024-05-10", 1994, reopen).collect()]

    full = plan(None)
    assert len(full) == 122 and full[0] == (1994, 1) and full[-1] == (2024, 2)
    assert plan(2023 * 4 + 3) == [(2024, 1), (2024, 2)]
    assert plan(2024 * 4 + 1) == []
    assert plan(2024 * 4 + 1, reopen=True) == [(2024, 2)]
    url = plan_index_quarters(spark, None, "1994-01-01", 1994).first()["url"]
    assert url == "https://www.sec.gov/Archives/edgar/full-index/1994/QTR1/master.idx"


def test_second_index_load_adds_nothing(spark, sf001, warehouse):
    docs = read_landed(spark, sf001, "index_pages")
    first = load_filing_index(warehouse, docs, "2025-01-02")
    assert first.count > 0
    assert load_filing_index(warehouse, docs, "2025-01-02").count == 0
    per_quarter = sum(r["inserted"] for r in first.per_quarter.collect())
    assert per_quarter == first.count == warehouse.read("raw_filing_index").count()


def test_reopen_fills_a_partly_loaded_quarter(spark, sf001, warehouse):
    from tickerhouse.warehouse import new_warehouse

    docs = read_landed(spark, sf001, "index_pages")
    full = new_warehouse(spark, "full")
    inserted = load_filing_index(full, docs, "2025-01-02").inserted
    latest = inserted.agg(F.max(F.struct("doc_year", "doc_quarter")).alias("q")).first()["q"]
    partial = inserted.where(
        (F.col("doc_year") * 4 + F.col("doc_quarter") < latest["doc_year"] * 4 + latest["doc_quarter"])
        | (F.month("date_filed") % 3 == 1)
    ).select(*schemas.RAW_FILING_INDEX.fieldNames())
    from tickerhouse.sinks.tables import append_counted

    append_counted(warehouse, "raw_filing_index", partial)
    load_filing_index(warehouse, docs, "2025-01-02", reopen_latest=True)
    assert rows(warehouse.read("raw_filing_index")) == rows(full.read("raw_filing_index"))


def test_replaying_arrival_days_equals_replaying_every_day(spark, sf001):
    from tickerhouse.warehouse import new_warehouse

    docs = read_landed(spark, sf001, "index_pages")
    start, end = dt.date(2024, 12, 28), dt.date(2025, 1, 2)
    every, some = new_warehouse(spark, "every"), new_warehouse(spark, "some")
    day = start
    while day <= end:
        load_filing_index(every, docs, day + dt.timedelta(days=1))
        day += dt.timedelta(days=1)
    for day in arrival_days(docs, start, end):
        load_filing_index(some, docs, day + dt.timedelta(days=1))
    assert rows(every.read("raw_filing_index")) == rows(some.read("raw_filing_index"))


def test_later_page_of_a_reached_quarter_is_reported_lost(spark):
    from tickerhouse.plans.index import lost_index_rows, replay_index_loads
    from tickerhouse.warehouse import new_warehouse

    # Invented second page of the same quarter: one new line and one the first page already had.
    second = "\n".join(
        [
            "CIK|Company Name|Form Type|Date Filed|Filename",
            "1006|Zeta Co|10-K|2024-03-20|edgar/data/1006/q.txt",
            "1001|Alpha Inc|10-K|2024-02-15|edgar/data/1001/0000001001-24-000001.txt",
        ]
    )
    first_at, second_at = dt.datetime(2024, 4, 2, 9), dt.datetime(2024, 4, 10, 9)
    docs = spark.createDataFrame(
        [(1, 2024, 1, 1, 200, first_at, BODY), (2, 2024, 1, 2, 200, second_at, second)], schemas.INDEX_PAGES
    )
    wh = new_warehouse(spark, "lost")
    replay_index_loads(wh, docs, dt.date(2024, 4, 1), dt.date(2024, 4, 15), from_year=2024)
    lost = lost_index_rows(wh.read("raw_filing_index"), docs, dt.date(2024, 4, 16))
    assert rows(lost) == [(2024, 1, 1, 1, second_at, second_at)]
    # A run that reopens the latest quarter picks the page up.
    load_filing_index(wh, docs, dt.date(2024, 4, 16), from_year=2024, reopen_latest=True)
    assert lost_index_rows(wh.read("raw_filing_index"), docs, dt.date(2024, 4, 16)).count() == 0


def test_lost_index_quarters_by_brute_force(spark, sf001):
    from tickerhouse.plans import index_jobs

    got = {(r["year"], r["quarter"]): r for r in index_jobs.lost_index_quarters(spark, sf001).collect()}
    # The same replay, then plain Python sets over the parsed and stored keys.
    from tickerhouse.plans.index import replay_index_loads
    from tickerhouse.warehouse import new_warehouse

    docs = read_landed(spark, sf001, "index_pages")
    wh = new_warehouse(spark, "lost-brute")
    replay_index_loads(wh, docs, index_jobs.REPLAY_FIRST_DAY, index_jobs.REPLAY_LAST_DAY)
    key = list(schemas.RAW_FILING_INDEX_KEY)
    stored = {tuple(r) for r in wh.read("raw_filing_index").select(*key).collect()}
    end = dt.datetime.combine(index_jobs.REPLAY_LAST_DAY + dt.timedelta(days=1), dt.time())
    parsed = M.parsed_with_documents(docs).where(F.col("fetched_at") < F.lit(end))
    want: dict = {}
    for r in parsed.select(*key, "page_id", "doc_year", "doc_quarter", "fetched_at").collect():
        k = tuple(r[c] for c in key)
        if k in stored:
            continue
        q = want.setdefault((r["doc_year"], r["doc_quarter"]), {"docs": set(), "keys": set(), "at": []})
        q["docs"].add(r["page_id"])
        q["keys"].add(k)
        q["at"].append(r["fetched_at"])
    assert want, "the replay period loses rows in the test data"
    assert set(got) == set(want)
    for q, w in want.items():
        g = got[q]
        assert (g["documents"], g["lost_rows"]) == (len(w["docs"]), len(w["keys"]))
        assert (g["first_fetched_at"], g["last_fetched_at"]) == (min(w["at"]), max(w["at"]))


def test_one_pass_index_replay_equals_the_daily_loads(spark, sf001):
    from tickerhouse.plans.index import replay_index_loads, replay_index_loads_in_one_pass
    from tickerhouse.warehouse import new_warehouse

    docs = read_landed(spark, sf001, "index_pages")
    for start, end, from_year in (("2024-03-01", "2025-01-02", 1994), ("2024-06-20", "2024-10-05", 2024)):
        loop, one = new_warehouse(spark, "loop"), new_warehouse(spark, "one")
        replay_index_loads(loop, docs, start, end, from_year)
        replay_index_loads_in_one_pass(one, docs, start, end, from_year)
        assert rows(loop.read("raw_filing_index")) == rows(one.read("raw_filing_index")), (start, end)
    # Starting over a table that already holds rows.
    loop, one = new_warehouse(spark, "loop"), new_warehouse(spark, "one")
    for wh in (loop, one):
        load_filing_index(wh, docs.where(F.col("fetched_at") < F.lit(dt.datetime(2024, 5, 1))), "2024-05-01")
    replay_index_loads(loop, docs, "2024-05-01", "2024-12-31")
    replay_index_loads_in_one_pass(one, docs, "2024-05-01", "2024-12-31")
    assert rows(loop.read("raw_filing_index")) == rows(one.read("raw_filing_index"))

"""Price load: plan rules, normalization, keyed append, restarts and the diagnostics."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tickerhouse import schemas
from tickerhouse.functions import previous_weekday
from tickerhouse.operators import prices as P
from tickerhouse.operators.keyed import new_rows
from tickerhouse.plans.common import landed
from tickerhouse.plans.price_jobs import merge_into_current
from tickerhouse.plans.prices import (
    landed_answers,
    load_prices,
    replay_price_loads,
    replay_price_loads_in_one_pass,
    weekdays_in,
)
from tickerhouse.plans.reference import build_universe
from tickerhouse.sinks.tables import append_counted, append_new
from tickerhouse.warehouse import new_warehouse

D = dt.date


def test_cutoff_matches_business_day_offset_for_a_whole_year():
    day = D(2024, 1, 1)
    while day.year == 2024:
        expected = (pd.Timestamp(day) - pd.offsets.BDay(1)).date()
        assert previous_weekday(day) == expected, day
        day += dt.timedelta(days=1)


@pytest.mark.parametrize(
    "as_of,stored,action,start,end",
    [
        (D(2024, 1, 15), None, "full", None, D(2024, 1, 12)),
        (D(2024, 1, 15), D(2024, 1, 11), "incremental", D(2024, 1, 12), D(2024, 1, 12)),
        (D(2024, 1, 14), D(2024, 1, 12), "up_to_date", None, None),
        (D(2024, 1, 16), D(2024, 1, 12), "incremental", D(2024, 1, 13), D(2024, 1, 15)),
    ],
)
def test_fetch_plan(spark, as_of, stored, action, start, end):
    tickers = spark.createDataFrame([("AAA",)], "ticker string")
    marks = spark.createDataFrame([("AAA", stored)] if stored else [], "ticker string, max_date date")
    row = P.plan_price_fetch(tickers, marks, as_of).first()
    assert (row["action"], row["range_start"], row["range_end"]) == (action, start, end)


def test_normalize_keeps_rows_and_turns_nan_into_null(spark):
    bars = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 2, 5), float("nan"), 2.0, 1.0, float("nan"), None, 0.0, 0.0, 1, dt.datetime(2024, 1, 3))],
        schemas.PRICE_BARS,
    )
    out = P.normalize_price_bars(bars).collect()
    assert len(out) == 1 and out[0]["date"] == D(2024, 1, 2) and out[0]["open"] is None and out[0]["close"] is None
    with pytest.raises(ValueError, match="close"):
        P.normalize_price_bars(bars.drop("close"))
    upper = bars.toDF(*[c.upper() for c in bars.columns])
    assert P.normalize_price_bars(upper).count() == 1


def test_keyed_append_skips_only_offending_rows(spark, warehouse):
    schema = "ticker string, date date, open double, high double, low double, close double, volume bigint"
    one = spark.createDataFrame([("K", D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)], schema)
    append_counted(warehouse, "raw_price", one)
    batch = spark.createDataFrame(
        [
            ("K", D(2024, 1, 1), 9.0, 9.0, 9.0, 9.0, 9),
            ("K", D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2),
            ("K", D(2024, 1, 2), 3.0, 3.0, 3.0, 3.0, 3),
            ("K", None, 4.0, 4.0, 4.0, 4.0, 4),
        ],
        schema,
    )
    _, n = append_new(warehouse, "raw_price", batch, schemas.RAW_PRICE_KEY, first=["close"])
    assert n == 1
    _, again = append_new(warehouse, "raw_price", batch, schemas.RAW_PRICE_KEY)
    assert again == 0
    stored = {(r["date"], r["close"]) for r in warehouse.read("raw_price").collect()}
    assert stored == {(D(2024, 1, 1), 1.0), (D(2024, 1, 2), 2.0)}


def test_date_bounded_keyed_append_equals_the_unbounded_one(spark):
    schema = "ticker string, date date, open double, high double, low double, close double, volume bigint"
    stored = [("K", D(2024, 1, d), 1.0, 1.0, 1.0, float(d), d) for d in (1, 2, 3)] + [("M", D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)]
    batch = spark.createDataFrame(
        [
            ("K", D(2024, 1, 3), 9.0, 9.0, 9.0, 9.0, 9),
            ("K", D(2024, 1, 4), 4.0, 4.0, 4.0, 4.0, 4),
            ("K", D(2024, 1, 4), 5.0, 5.0, 5.0, 5.0, 5),
            ("M", D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2),
            ("M", None, 4.0, 4.0, 4.0, 4.0, 4),
            (None, D(2024, 1, 5), 4.0, 4.0, 4.0, 4.0, 4),
        ],
        schema,
    )
    results = []
    for bound in (None, F.col("date") >= F.lit(D(2024, 1, 2))):
        wh = new_warehouse(spark, "bounded")
        append_counted(wh, "raw_price", spark.createDataFrame(stored, schema))
        # A second file holding only later dates, as a daily append writes.
        append_counted(wh, "raw_price", spark.createDataFrame([("M", D(2024, 1, 6), 1.0, 1.0, 1.0, 6.0, 6)], schema))
        added, n = append_new(wh, "raw_price", batch, schemas.RAW_PRICE_KEY, first=["close"], stored_where=bound)
        results.append((n, rows(added), rows(wh.read("raw_price"))))
    assert results[0] == results[1]
    assert results[1][0] == 2


def test_second_load_adds_nothing_and_unlisted_tickers_stay_out(spark, sf001, warehouse):
    build_universe(warehouse, landed(spark, sf001).symbol_listing)
    answers = landed_answers(landed(spark, sf001).price_bars)
    first = load_prices(warehouse, warehouse.read("dim_ticker"), "2025-01-02", answers=answers)
    assert first.count > 0
    totals = first.totals.first()
    assert totals["total_inserted"] == first.count
    assert totals["first_skipped"] == sorted(totals["first_skipped"]) and len(totals["first_skipped"]) <= 10
    assert load_prices(warehouse, warehouse.read("dim_ticker"), "2025-01-02", answers=answers).count == 0
    stored_tickers = {r["ticker"] for r in warehouse.read("raw_price").select("ticker").distinct().collect()}
    universe = {r["symbol"] for r in warehouse.read("dim_ticker").collect()}
    assert stored_tickers <= universe
    assert warehouse.read("raw_price").where(F.col("date") > F.lit(D(2025, 1, 1))).count() == 0


def test_restart_after_a_stop_equals_an_uninterrupted_run(spark, sf001):
    listing = landed(spark, sf001).symbol_listing
    answers = landed_answers(landed(spark, sf001).price_bars)
    full = new_warehouse(spark, "full")
    build_universe(full, listing)
    load_prices(full, full.read("dim_ticker"), "2025-01-02", answers=answers)
    for cut in ("", "H", "T", "~"):
        stopped = new_warehouse(spark, "stopped")
        build_universe(stopped, listing)
        append_counted(stopped, "raw_price", full.read("raw_price").where(F.col("ticker") < cut))
        load_prices(stopped, stopped.read("dim_ticker"), "2025-01-02", answers=answers)
        assert rows(stopped.read("raw_price")) == rows(full.read("raw_price")), cut


def test_replay_never_restates_and_sees_only_arrived_bars(spark, sf001, warehouse):
    build_universe(warehouse, landed(spark, sf001).symbol_listing)
    bars = landed(spark, sf001).price_bars
    days = weekdays_in("2024-12-20", "2025-01-02")
    replay_price_loads(warehouse, warehouse.read("dim_ticker"), bars, days)
    stored = warehouse.read("raw_price")
    assert stored.groupBy("ticker", "date").count().where("count > 1").count() == 0
    # Every stored bar is one the vendor had delivered before the last run day.
    delivered = landed_answers(bars).where(F.col("fetched_at") < F.lit(dt.datetime(2025, 1, 2)))
    assert stored.subtract(delivered.select(*stored.columns)).count() == 0


def test_one_pass_replay_equals_running_every_day(spark, sf001):
    listing, bars = landed(spark, sf001).symbol_listing, landed(spark, sf001).price_bars
    loop, one = new_warehouse(spark, "loop"), new_warehouse(spark, "one")
    for wh in (loop, one):
        build_universe(wh, listing)
    replay_price_loads(loop, loop.read("dim_ticker"), bars, weekdays_in("2024-11-25", "2024-12-13"))
    replay_price_loads_in_one_pass(one, one.read("dim_ticker"), bars, "2024-11-25", "2024-12-13")
    assert rows(loop.read("raw_price")) == rows(one.read("raw_price"))


def _answers(spark, bars):
    """Landed answers from (ticker, day of January 2024, close, fetch id, day it arrived)."""
    return spark.createDataFrame(
        [(t, dt.datetime(2024, 1, d), c, c, c, c, 1, 0.0, 0.0, i, dt.datetime(2024, 1, at)) for t, d, c, i, at in bars],
        schemas.PRICE_BARS,
    )


def test_a_late_day_stays_out(spark):
    bars = _answers(spark, [("A", 2, 1.0, 1, 3), ("A", 4, 3.0, 2, 5), ("A", 3, 2.0, 3, 8), ("A", 8, 4.0, 4, 9)])
    universe = spark.createDataFrame([("A",)], "symbol string")
    expected = [(dt.date(2024, 1, d), c) for d, c in ((2, 1.0), (4, 3.0), (8, 4.0))]
    loop, one = new_warehouse(spark, "late-loop"), new_warehouse(spark, "late-one")
    for wh in (loop, one):
        # Days 2 and 4 are stored before the replay begins; day 3 arrives during it.
        replay_price_loads(wh, universe, bars, [dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 8)])
    replay_price_loads(loop, universe, bars, weekdays_in("2024-01-09", "2024-01-12"))
    replay_price_loads_in_one_pass(one, universe, bars, "2024-01-09", "2024-01-12")
    assert rows(loop.read("raw_price"), "date", "close") == expected
    assert rows(one.read("raw_price"), "date", "close") == expected


def test_loads_do_not_depend_on_the_session_time_zone(spark):
    from tickerhouse.operators.filings import filing_records

    bars = _answers(spark, [("A", 1, 1.0, 1, 2), ("A", 2, 2.0, 2, 3)])
    fetched = spark.createDataFrame([("A", "1", "10-K", dt.date(2024, 1, 1), "x/a.txt", "text")],
                                    "ticker string, cik string, form_type string, date_filed date, filename string, text string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert P.fetched_before(bars, "2024-01-03").count() == 1
            stamped = filing_records(fetched, "2024-01-02").first()["downloaded_at"]
            assert stamped == dt.datetime(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_latest_bar_is_a_hash_aggregate(spark):
    bars = landed_answers(_answers(spark, [("A", 2, 1.0, 1, 3), ("A", 2, 5.0, 7, 4), ("A", 2, 4.0, 6, 4)]))
    latest = P.latest_bar_per_day(bars)
    assert rows(latest, "close", "fetch_id") == [(5.0, 7)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_a_failed_merge_keeps_the_old_prices(spark, monkeypatch):
    wh = new_warehouse(spark, "merge-fails")
    merge_into_current(wh, landed_answers(_answers(spark, [("A", 2, 1.0, 1, 3), ("A", 3, 2.0, 1, 4)])))
    broken = F.udf(lambda day: 1 // 0, "double")("date")
    later = landed_answers(_answers(spark, [("A", 3, 9.0, 2, 5)]))
    with pytest.raises(Exception):
        merge_into_current(wh, later.withColumn("close", broken))
    assert rows(wh.read("current_price"), "close") == [(1.0,), (2.0,)]
    merge_into_current(wh, later)
    assert rows(wh.read("current_price"), "close") == [(1.0,), (9.0,)]
    assert len(wh.old_versions("current_price")) == 1


def test_live_load_stores_only_what_was_asked_and_reports_failures(spark):
    wh = new_warehouse(spark, "live-load")
    universe = spark.createDataFrame([("A",), ("BAD",), ("OLD",)], "symbol string")
    append_counted(wh, "raw_price", spark.createDataFrame([("OLD", dt.date(2024, 1, 4), *[1.0] * 4, 1)], schemas.RAW_PRICE))

    def vendor(ticker, start, end):
        if ticker == "BAD":
            raise RuntimeError("vendor down")
        return pd.DataFrame({"date": pd.date_range("2024-01-02", "2024-01-09"), **dict.fromkeys(["open", "high", "low", "close"], 2.0), "volume": 3})

    load = load_prices(wh, universe, "2024-01-05", vendor=vendor)
    assert load.count == 3
    day = dt.date(2024, 1, 2)
    got = {r["ticker"]: tuple(r)[1:] for r in load.outcomes.collect()}
    assert got == {
        "A": ("full", "ok", None, 3, day, dt.date(2024, 1, 4)),
        "BAD": ("full", "error", "RuntimeError: vendor down", 0, None, None),
        "OLD": ("up_to_date", "ok", None, 0, None, None),
    }


def test_merge_latest_in_batches_equals_one_batch(spark, sf001):
    answers = landed_answers(landed(spark, sf001).price_bars)
    cut = F.lit(dt.datetime(2024, 11, 15))
    empty = spark.createDataFrame([], answers.schema)
    once = P.merge_latest(empty, answers)
    twice = P.merge_latest(P.merge_latest(empty, answers.where(F.col("fetched_at") < cut)), answers.where(F.col("fetched_at") >= cut))
    assert rows(once) == rows(twice)
    assert rows(P.merge_latest(once, answers)) == rows(once)


def test_holes_law(spark, sf001):
    points = landed_answers(landed(spark, sf001).price_bars).where(F.col("close").isNotNull())
    holes = P.price_history_holes(points).groupBy("ticker").agg(F.sum("weekdays").alias("h"))
    days = points.select("ticker", "date").distinct()
    present = days.where(F.weekday("date") < 5).groupBy("ticker").agg(F.count(F.lit(1)).alias("p"))
    span = days.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    expected = {
        r["ticker"]: sum(1 for d in pd.date_range(r["lo"], r["hi"]) if d.weekday() < 5) for r in span.collect()
    }
    got = {r["ticker"]: (r["h"] or 0) + r["p"] for r in present.join(holes, "ticker", "left").collect()}
    assert got == expected


def test_weekdays_between_matches_a_calendar(spark):
    from tickerhouse.functions import weekdays_between

    pairs = [(D(2024, 1, 1) + dt.timedelta(days=i), D(2024, 1, 1) + dt.timedelta(days=i + j)) for i in range(7) for j in range(-1, 16)]
    df = spark.createDataFrame(pairs, "a date, b date").select("a", "b", weekdays_between(F.col("a"), F.col("b")).alias("n"))
    for r in df.collect():
        expected = sum(1 for k in range(1, (r["b"] - r["a"]).days + 1) if (r["a"] + dt.timedelta(days=k)).weekday() < 5)
        assert r["n"] == expected, (r["a"], r["b"])


def test_new_rows_of_empty_batch_is_empty(spark):
    schema = "ticker string, date date"
    empty = spark.createDataFrame([], schema)
    assert new_rows(empty, spark.createDataFrame([("A", D(2024, 1, 1))], schema), ["ticker", "date"]).count() == 0

"""Reports that follow the price history from load to load, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import rows
from tickerhouse import schemas
from tickerhouse.operators.bad_ticks import judged_closes
from tickerhouse.operators.drift import load_sketches, value_drift
from tickerhouse.operators.trading_days import trading_calendar, trading_day_coverage
from tickerhouse.plans.monitoring_jobs import clean_price_history, update_load_sketches
from tickerhouse.streaming.vendor_watch import start_vendor_watch, watch_requests
from tickerhouse.warehouse import new_warehouse

D = dt.date
T = dt.datetime


def bars(spark, answers):
    """(ticker, day, close, load day)"""
    at = lambda day: T(day.year, day.month, day.day, 6)
    data = [(t, at(day), close, close, close, close, 7, 0.0, 0.0, i, at(load)) for i, (t, day, close, load) in enumerate(answers)]
    return spark.createDataFrame(data, schemas.PRICE_BARS)


def test_trading_days_leave_out_a_holiday(spark):
    week = [D(2024, 7, d) for d in (1, 2, 3, 5, 8, 9, 10)]
    data = [(t, day, 1.0) for t in ("A", "B", "C") for day in week] + [("A", D(2024, 7, 4), 1.0), ("A", D(2024, 7, 6), 1.0)]
    data += [("GAP", D(2024, 7, 1), 1.0), ("GAP", D(2024, 7, 4), 1.0), ("GAP", D(2024, 7, 9), 1.0), ("GAP", D(2024, 7, 10), None)]
    data += [("SAT", D(2024, 7, 6), 1.0), ("SAT", D(2024, 7, 6), 2.0)]
    prices = spark.createDataFrame(data, "ticker string, date date, close double")
    calendar = trading_calendar(prices)
    # Two of four tickers with a price on the 4th would make it a trading day, so it is one.
    found = lambda: sorted(r.date for r in calendar.where("is_trading_day").collect())
    assert found() == sorted([*week, D(2024, 7, 4)])
    without = prices.where("NOT (ticker = 'GAP' AND date = DATE '2024-07-04')")
    calendar = trading_calendar(without)
    assert found() == week
    assert rows(trading_day_coverage(without, calendar)) == [
        ("A", week[0], week[-1], 7, 0, 1.0, 0), ("B", week[0], week[-1], 7, 0, 1.0, 0), ("C", week[0], week[-1], 7, 0, 1.0, 0),
        # The 2nd, 3rd, 5th and 8th are missing in a row, as the holiday and the weekend don't part them.
        ("GAP", D(2024, 7, 1), D(2024, 7, 9), 6, 4, 2 / 6, 4), ("SAT", D(2024, 7, 6), D(2024, 7, 6), 0, 0, None, 0),
    ]


def test_a_change_of_units_shows_as_drift(spark, warehouse):
    rng = np.random.default_rng(8)
    first, same, cents = (rng.lognormal(3, 1, n).round(2) for n in (6000, 3000, 3000))
    loads = {D(2024, 3, 4): first, D(2024, 3, 5): same, D(2024, 3, 6): cents * 100}
    frame = bars(spark, [("A", D(2024, 1, 2), float(x), day) for day, values in loads.items() for x in values])
    odd = bars(spark, [("A", D(2024, 1, 2), None, D(2024, 3, 7)), ("A", D(2024, 1, 2), float("nan"), D(2024, 3, 7))])
    everything = frame.unionByName(odd)
    for end in (5, 7):
        update_load_sketches(warehouse, everything.where(F.to_date("fetched_at") <= F.lit(D(2024, 3, end))))
    got = {r[0]: r[1:] for r in rows(value_drift(warehouse.read("load_sketch")).where("column_name = 'close'").drop("column_name"))}
    assert got[D(2024, 3, 4)] == (6000, 0, None) and got[D(2024, 3, 7)] == (2, 2, None)
    for day, values in list(loads.items())[1:]:
        earlier = np.sort(np.concatenate([v for d, v in loads.items() if d < day]))
        points, values = np.union1d(earlier, values), np.sort(values)
        share = lambda side: np.searchsorted(side, points, "right") / len(side)
        assert abs(got[day][2] - np.abs(share(values) - share(earlier)).max()) < 0.01
    assert got[D(2024, 3, 5)][2] < 0.05 and got[D(2024, 3, 6)][2] > 0.9
    assert value_drift(load_sketches(everything.limit(0))).isEmpty()


def test_bad_ticks_are_found_and_splits_are_not(spark, warehouse):
    closes = [10 + 0.1 * (i % 4) for i in range(60)]
    closes[20] *= 100  # comes straight back
    closes[40:] = [c / 10 for c in closes[40:]]  # a split
    closes[2] *= 100  # too near the beginning to be judged
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    data = [("A", day, 1.0, 1.0, 1.0, close, 5) for day, close in zip(days, closes)]
    data += [("A", D(2024, 3, 20), 1.0, 1.0, 1.0, None, 5), ("A", D(2024, 3, 21), 1.0, 1.0, 1.0, float("inf"), 5)]
    data += [("FLAT", day, 1.0, 1.0, 1.0, 3.0 if i != 30 else 3.2, 5) for i, day in enumerate(days)]
    prices = spark.createDataFrame(data, schemas.RAW_PRICE)
    ticks = clean_price_history(warehouse, prices)
    assert rows(ticks, "ticker", "date") == [("A", days[20])]  # 3.2 is within a tenth of 3
    assert ticks.first()["median_close"] == sorted(closes[15:26])[5]
    assert warehouse.read("clean_price").count() == len(data) - 1
    assert judged_closes(prices.limit(0)).isEmpty()


def plain_alerts(log, failures=3, week=dt.timedelta(days=7)):
    """The alerts of a request log by one loop over it."""
    alerts, state = set(), {}
    for at, _, ticker, answered in sorted(log):
        since, failed, first = state.get(ticker, (at, 0, None))
        if answered:
            if at > since + week:
                alerts.add((ticker, "silent", since, since + week))
            state[ticker] = (at, 0, None)
            continue
        failed, first = failed + 1, first or at
        if failed == failures:
            alerts.add((ticker, "repeated", first, at))
        state[ticker] = (since, failed, first)
    last = max(at for at, *_ in log)
    return alerts | {(t, "silent", s, s + week) for t, (s, _, _) in state.items() if last > s + week}


def test_vendor_alerts_do_not_depend_on_batches_or_restarts(spark):
    rng = random.Random(6)
    log = []
    for i in range(400):
        ticker = rng.choice("AABCD")
        good = rng.random() < {"A": 0.7, "B": 0.3, "C": 0.05, "D": 1.0}[ticker] and not (ticker == "D" and i > 150)
        log.append((T(2024, 1, 1) + dt.timedelta(hours=3 * (i // 2), microseconds=i % 3), i, ticker, good))
    log = [row for row in log if row[2] != "D" or row[1] <= 150]
    expected = plain_alerts(log)
    assert {kind for _, kind, *_ in expected} == {"silent", "repeated"}
    table = lambda part: spark.createDataFrame(
        [(i, t, None, D(2024, 1, 1), at, "ok" if good else "error", None) for at, i, t, good in part], schemas.PRICE_FETCHES
    )
    for cuts in ([0, 400], [0, 1, 90, 91, 300, 400]):
        wh = new_warehouse(spark, "watch")
        for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
            watch_requests(wh, table(log[a:b]), number)
            if number == 2:
                watch_requests(wh, table(log[a:b]), number)  # the same batch again, as after a stop
        assert set(rows(wh.read("vendor_alert"))) == expected
        assert wh.read("vendor_alert").count() == len(expected)
    wh = new_warehouse(spark, "watch")
    for part in (log[:200], log[200:]):
        table(part).coalesce(1).write.mode("append").parquet(wh.path("log"))
        start_vendor_watch(spark, wh.path("log"), wh, wh.path("_checkpoints/watch"))
    assert set(rows(wh.read("vendor_alert"))) == expected

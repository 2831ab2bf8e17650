"""Repairs of stored tables, backups and restores, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import rows
from tickerhouse import schemas
from tickerhouse.plans.repair import backfill_index, repair_prices
from tickerhouse.sinks.backups import back_up, list_backups, restore
from tickerhouse.sinks.tables import replace_table
from tickerhouse.warehouse import new_warehouse

D = dt.date


def stored_prices(spark, wh, days):
    data = [(t, day, 1.0, 1.0, 1.0, close, 5) for t, day, close in days]
    replace_table(wh, "raw_price", spark.createDataFrame(data, schemas.RAW_PRICE))


def bars(spark, answers):
    """(ticker, day, close, fetch_id, day fetched)"""
    at = lambda day: dt.datetime(day.year, day.month, day.day, 12)
    data = [(t, at(day), 1.0, 1.0, 1.0, close, 7, 0.0, 0.0, i, at(seen)) for t, day, close, i, seen in answers]
    return spark.createDataFrame(data, schemas.PRICE_BARS)


def test_prices_are_repaired_inside_the_history_only(spark, warehouse):
    # Monday 1 January to Monday 8 January 2024; the 3rd, 4th and 5th are missing, the 2nd has no close.
    stored = [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 2), None), ("A", D(2024, 1, 8), 8.0), ("B", D(2024, 1, 1), None)]
    stored_prices(spark, warehouse, stored)
    late = D(2024, 2, 1)
    answers = bars(spark, [
        ("A", D(2024, 1, 1), 99.0, 9, late),  # has a close already
        ("A", D(2024, 1, 2), 2.0, 3, late), ("A", D(2024, 1, 2), 2.5, 4, late),  # a tie: the larger fetch_id
        ("A", D(2024, 1, 3), 3.0, 8, D(2024, 1, 4)), ("A", D(2024, 1, 3), 3.5, 5, late),  # the later answer
        ("A", D(2024, 1, 3), None, 10, D(2024, 3, 1)),  # no close, so no repair
        ("A", D(2024, 1, 4), float("nan"), 6, late),
        ("A", D(2024, 1, 6), 6.0, 6, late),  # a Saturday
        ("A", D(2024, 1, 9), 9.0, 6, late),  # after the last stored day
        ("C", D(2024, 1, 3), 1.0, 6, late),  # nothing stored
    ])
    repair = repair_prices(warehouse, answers)
    assert rows(repair.repaired, "ticker", "date", "close", "reason") == [
        ("A", D(2024, 1, 2), 2.5, "null_close"), ("A", D(2024, 1, 3), 3.5, "missing")
    ]
    assert rows(repair.still_open) == [("A", 2, 0), ("B", 0, 1)]
    assert rows(warehouse.read("raw_price"), "ticker", "date", "close") == [
        ("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 2), 2.5), ("A", D(2024, 1, 3), 3.5), ("A", D(2024, 1, 8), 8.0),
        ("B", D(2024, 1, 1), None),
    ]
    assert repair_prices(warehouse, answers).repaired.isEmpty()


def test_backfill_adds_lost_filings_once(spark, warehouse):
    line = "{0}|Firm {0}|10-K|{1}|edgar/data/{0}/f.txt"
    body = "\n".join(["CIK|", line.format(1, "2024-01-05"), line.format(2, "2023-11-05"), line.format(2, "2023-11-05")])
    pages = spark.createDataFrame([(1, 2024, 1, 1, 200, dt.datetime(2024, 4, 2), body)], schemas.INDEX_PAGES)
    kept = ("0000000001", "Old name", "10-K", D(2024, 1, 5), "edgar/data/1/f.txt", 2024, 1)
    replace_table(warehouse, "raw_filing_index", spark.createDataFrame([kept], schemas.RAW_FILING_INDEX))
    backfill = backfill_index(warehouse, pages)
    assert rows(backfill.inserted, "cik", "year", "quarter") == [("0000000002", 2023, 4)]
    assert rows(backfill.per_quarter) == [(2023, 4, 1)]
    assert kept in rows(warehouse.read("raw_filing_index"))
    assert backfill_index(warehouse, pages).inserted.isEmpty()


def test_backups_survive_later_loads_and_restore_twice(spark, warehouse):
    backups = warehouse.path("_backups")
    stored_prices(spark, warehouse, [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 2), None)])
    replace_table(warehouse, "dim_ticker", spark.createDataFrame([], schemas.DIM_TICKER))
    before = rows(warehouse.read("raw_price"))
    name = back_up(warehouse, backups, dt.datetime(2024, 1, 3, 4, 5, 6))
    assert list_backups(warehouse, backups) == [name] and name.startswith("2024-01-03T040506")
    stored_prices(spark, warehouse, [("B", D(2024, 1, 1), 1.0)])
    with pytest.raises(LookupError):
        restore(warehouse, backups, "2024-01-04T000000")
    assert rows(warehouse.read("raw_price"), "ticker") == [("B",)]
    for target in (warehouse, warehouse, new_warehouse(spark, "test")):
        assert restore(target, backups, name) == {"dim_ticker": 0, "raw_price": 2}
        assert rows(target.read("raw_price")) == before
        assert target.read("dim_ticker").isEmpty()

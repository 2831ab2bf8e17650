"""Column dependencies, renamed tickers, the passage store, factor tests and forecasts, against plain results on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np

from tests.conftest import rows
from tickerhouse.operators.renames import candidate_pairs, daily_returns, renamed_tickers
from tickerhouse.plans.passage_store import cut_places, store_texts, stored_texts

D = dt.date


def plain_dependencies(data, names, largest=3):
    """Test every set of columns with a dictionary."""
    found = []
    for size in range(largest + 1):
        for some in combinations(range(len(names)), size):
            for what in ("*", *(i for i in range(len(names)) if i not in some)):
                if any(w == what and set(smaller) <= set(some) for smaller, w in found):
                    continue
                seen = {}
                value = lambda i, row: i if what == "*" else row[what]
                if all(seen.setdefault(tuple(row[j] for j in some), value(i, row)) == value(i, row) for i, row in enumerate(data)):
                    found.append((some, what))
    return {(tuple(names[i] for i in some), what if what == "*" else names[what]) for some, what in found}


def test_renamed_tickers_are_found_whatever_their_price_level(spark):
    rng = np.random.default_rng(5)
    days = [D(2023, 1, 2) + dt.timedelta(days=i) for i in range(400)]
    data, expected = [], set()
    for i in range(60):
        closes = 50 * np.cumprod(1 + rng.normal(0, 0.02, 400))
        data += [(f"N{i:02}", day, float(c)) for day, c in zip(days, closes)]
        if i % 2:
            continue
        # An old name for part of the history: noise below the limit, some days missing, and some prices wrong.
        length = int(rng.integers(75, 390))
        old = closes[:length] / 7 * (1 + rng.normal(0, 1e-8, length))
        old[::100] *= 1.01
        keep = rng.random(length) > 0.02
        data += [(f"OLD{i:02}", day, float(c)) for day, c, k in zip(days, old, keep) if k]
    data += [("FLAT1", day, 5.0) for day in days] + [("FLAT2", day, 5.0) for day in days]
    prices = spark.createDataFrame(data, "ticker string, date date, close double")
    changes = {}
    for ticker, day, change in daily_returns(prices).collect():
        if change:
            changes.setdefault(ticker, {})[day] = change
    for a, b in combinations(sorted(changes), 2):
        both = changes[a].keys() & changes[b].keys()
        equal = sum(abs(changes[a][day] - changes[b][day]) <= 1e-6 for day in both)
        if len(both) >= 60 and equal >= 0.95 * len(both):
            expected.add((b, a, len(both), equal))
    got = set(rows(renamed_tickers(prices)))
    assert got <= expected and len(got) >= 0.9 * len(expected) > 20
    # Few of the 4,000 pairs were compared.
    assert candidate_pairs(daily_returns(prices)).count() < 100


def test_texts_come_back_unchanged_and_repeats_are_stored_once(spark, warehouse):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(2000)]
    text = " ".join(rng.choice(words) for _ in range(8000))
    texts = {"1": text, "2": "Amendment\n" + text, "3": text[:20000] + " one more sentence " + text[20000:], "4": "", "5": None,
             "6": "x" * 50_000, "7": "short", "8": "é😀\r\n\0 " * 3000}
    reports = [("7", accession, content) for accession, content in texts.items()]
    schema = "cik string, accession string, content string"
    store_texts(warehouse, spark.createDataFrame(reports[:2], schema))
    store_texts(warehouse, spark.createDataFrame(reports, schema))
    store_texts(warehouse, spark.createDataFrame([("7", "1", "another text for a stored report")], schema))
    got = {r.accession: r for r in stored_texts(warehouse).collect()}
    assert {a: r.content for a, r in got.items()} == {a: t or "" for a, t in texts.items()}
    assert got["1"].new_characters + got["2"].new_characters < len(text) + 6000 and got["3"].new_characters < 6000
    assert len(cut_places("x" * 50_000)) == 2 and 60 < len(cut_places(text)) < 300


def panel(spark, seed=4, tickers=12, months=8):
    rng = np.random.default_rng(seed)
    data = []
    for t in range(tickers):
        for m in range(months):
            if rng.random() < 0.9:
                for day in (3, 20):
                    factor = None if rng.random() < 0.1 else round(float(rng.normal(0, 0.1)), 1)
                    data.append((f"T{t:02}", D(2023, m + 1, day), float(rng.uniform(5, 9)), factor, float(rng.uniform(0, 0.1)), int(rng.integers(0, 4))))
    schema = "ticker string, date date, close double, return_20d double, volatility_20d double, days_since_report int"
    return spark.createDataFrame(data, schema)

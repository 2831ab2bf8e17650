"""Companies found by name, on names made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tickerhouse import schemas
from tickerhouse.operators.matching import company_matches, unmapped_securities


def words(name):
    return {word.lower() for word in re.findall("[A-Za-z0-9]+", name)}


def plain_matches(securities, companies):
    """The best company of each symbol by comparing all pairs."""
    companies = sorted({c for c in companies if c[1] is not None})
    n = Counter(word for _, title in companies for word in words(title))
    weigh = lambda some: sum(1_000_000 // n[word] for word in some if n[word])
    best = {}
    for symbol, name in securities:
        for cik, title in companies:
            either = weigh(words(name) | words(title))
            score = weigh(words(name) & words(title)) / either if either else 0
            if score >= 0.5:
                best[symbol] = min(best.get(symbol, (0, "", "")), (-score, cik, title))
    return {symbol: (cik, title, -score) for symbol, (score, cik, title) in best.items()}


def test_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rare = [f"name{i}" for i in range(60)]
    common = ["Inc", "Corp", "Holdings", "Group", "Fund"]
    title = lambda: " ".join(rng.sample(rare, rng.randrange(3)) + rng.sample(common, rng.randrange(4)))
    companies = [(f"{rng.randrange(90):010}", title()) for _ in range(150)] + [("0000000001", None), ("0000000002", "--")]
    securities = [(f"S{i}", title().upper()) for i in range(150)] + [(f"S{i}", title()) for i in range(20)] + [("X", "")]
    got = company_matches(
        spark.createDataFrame(securities, "symbol string, name string"), spark.createDataFrame(companies, "cik string, title string")
    )
    assert {r.symbol: (r.cik, r.title, r.score) for r in got.collect()} == plain_matches(securities, companies)


def test_class_tickers_are_found_by_name(spark):
    listed = [("other", "ABCD.B", "Abcdor Industries Inc. Class B", "N", "N", "N", 100), ("other", "EFG", "Efgan Corp", "N", "N", "N", 100)]
    listings = spark.createDataFrame(listed, schemas.SYMBOL_LISTING)
    companies = spark.createDataFrame(
        [("ABCD-B", "0000000007", "ABCDOR INDUSTRIES INC"), ("EFG", "0000000008", "Efgan Corp")], schemas.DIM_CIK
    )
    unmapped = unmapped_securities(listings, companies)
    assert [r.symbol for r in unmapped.collect()] == ["ABCD.B"]
    assert company_matches(unmapped, companies).first()["cik"] == "0000000007"

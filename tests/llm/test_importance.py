import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from tests.llm.samples import documents, sentence
from tickerhouse.llm import importance


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_result(rows, target):
    """Weights from counts by bucket, and ranks from one sorted list."""
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    corpus = Counter(bucket(f) for _, text in rows for f in features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))
    out, eligible = {}, []
    for i, text in rows:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 25 * len(eligible) // 100], 1):
        out[i][3] = rank
    return {i: tuple(values) for i, values in out.items()}


def result(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in df.collect()}


def test_draw_matches_a_sorted_list(spark):
    rows = [(i, sentence(i % 150, 5 + i % 60)) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "One"), (503, "one, TWO-three über"), (504, sentence(7, 400_000))]
    target = [sentence(i, 80) for i in range(20)] + [None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = importance.resample(documents(spark, rows).repartition(6), benchmark)
    assert result(got) == plain_result(rows, target)


def test_many_equal_scores_are_ranked_by_id(spark):
    rows = [(i, "one two three " * 10) for i in range(3000)]
    benchmark = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    got = result(importance.resample(documents(spark, rows), benchmark))
    assert got == plain_result(rows, ["one two"])
    assert sorted(r[3] for r in got.values() if r[3]) == list(range(1, 751))


def test_bit_planes_give_the_sum_of_products():
    rng = np.random.default_rng(2)
    for most in (1, 40, 100_000):
        counts, gains = rng.integers(0, most + 1, 10000), rng.integers(-9000, 9000, 10000)
        assert importance.gain_sum(counts, *importance.signed_planes(gains)) == int(counts @ gains)
    assert importance.gain_sum(np.zeros(10000, np.int64), *importance.signed_planes(gains)) == 0


def test_odd_rows_and_empty_tables(spark):
    text = sentence(1, 30)
    rows = [(None, text), (1, text), (1, text), (2, text), (3, text)]
    empty = spark.createDataFrame([], "item_id long, text string")
    got = importance.resample(documents(spark, rows), empty, percent=50).collect()
    assert len(got) == 5 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)]
    assert importance.resample(documents(spark, []), empty).count() == 0
    assert importance.resample(documents(spark, [(1, "few words")]), empty).collect()[0]["rank"] is None

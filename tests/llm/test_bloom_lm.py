import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import documents, sentence
from tickerhouse.llm import bloom_lm


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(bloom_lm, "CHUNK_TOKENS", 500)
    monkeypatch.setattr(bloom_lm, "FREQUENT_WORDS", 100)
    rows = [(i, sentence(i // 2, 20 + i)) for i in range(60)] + [(60, None), (61, ""), (62, "NEW new"), (62, "the"), (None, "the")]
    counts = Counter(t for i, text in rows if i is not None and i % 3 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    expected = []
    for i, text in rows:
        found = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + 1 + types)) for t in found)
        expected.append((str(i), len(found), sum(counts[t] > 0 for t in found), total, round(base, 6)))
    got = bloom_lm.score_documents(documents(spark, rows), F.col("doc_id") % 3 != 0).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(expected)
    assert all(r.score <= 0 for r in got)
    # Text that was learned, or whose like was, is likelier by the model than by single words.
    assert sum(r.score for r in got) > 1.05 * sum(r.base_score for r in got)


def test_the_filter_gives_back_counts_within_a_level():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 2**63, 40_000, dtype=np.uint64) * np.uint64(2))
    counts = np.ceil(rng.pareto(1, len(grams)) + 1e-9).astype(np.int64)
    packed, size = bloom_lm.filter_block(grams, counts)
    kept = bloom_lm.CountFilter(np.frombuffer(packed, np.uint8), np.array([0]), np.array([size]))
    estimate = kept.counts(grams)
    assert (estimate >= counts / 1.5).all() and np.mean(estimate <= counts * 1.5) > 0.97
    assert np.mean(kept.counts(grams + np.uint64(1)) > 0) < 0.03


def test_a_filter_too_large_to_share_gives_the_same_scores(spark, monkeypatch):
    monkeypatch.setattr(bloom_lm, "CHUNK_TOKENS", 500)
    monkeypatch.setattr(bloom_lm, "SCORED_TOKENS", 300)
    docs = documents(spark, [(i, sentence(i // 2, 20 + i)) for i in range(60)] + [(60, None), (61, ""), (62, "the"), (62, "the")])

    def scores():
        got = bloom_lm.score_documents(docs, F.col("doc_id") % 3 != 0).collect()
        return sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got)

    shared = scores()
    monkeypatch.setattr(bloom_lm, "SHARED_BYTES", 100)
    assert scores() == shared and len(shared) == 64


def test_counts_reach_their_blocks_in_several_steps(spark, monkeypatch):
    monkeypatch.setattr(bloom_lm, "MOST_WAYS", 3)
    monkeypatch.setattr(bloom_lm, "CHUNK_TOKENS", 150)
    steps, ways = bloom_lm.steps_to_blocks(20)
    assert (steps, ways) == (3, 3) and bloom_lm.steps_to_blocks(0) == (1, 1) and bloom_lm.steps_to_blocks(4) == (2, 2)
    texts = [sentence(i, 40) for i in range(80)]
    blocks = bloom_lm.count_ngrams(documents(spark, list(enumerate(texts))), steps, ways).collect()
    assert sorted(b.block for b in blocks) == list(range(27))
    got = Counter()
    for b in blocks:
        got.update(dict(zip(np.frombuffer(b.words, "<u8").tolist(), np.frombuffer(b.counts, "<i8").tolist())))
    assert got == Counter(h for text in texts for h in bloom_lm.token_hashes(text.encode()).tolist())


def test_tens_of_gigabytes_are_counted_in_one_step():
    assert bloom_lm.steps_to_blocks(80) == (1, 80) and bloom_lm.steps_to_blocks(5_000) == (1, 5_000)


def test_nothing_to_learn_from(spark):
    got = bloom_lm.score_documents(documents(spark, [(1, "a b"), (2, None)]), F.col("doc_id") < 0).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert bloom_lm.score_documents(documents(spark, []), F.col("doc_id") > 0).count() == 0

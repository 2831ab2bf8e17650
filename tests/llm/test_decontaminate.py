import re

from pyspark.sql import functions as F

from tests.llm.samples import documents, sentence
from tickerhouse.llm.decontaminate import contamination


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        item_words = words_of(item_text)
        length = min(10, len(item_words))
        for i in range(len(item_words) - length + 1 if item_words else 0):
            window = item_words[i : i + length]
            for at in range(len(words) - length + 1):
                if words[at : at + length] == window:
                    hit.update(range(at, at + length))
                    found.add(item)
    return len(words), len(hit), found - {None}


def test_matches_a_search_of_all_places(spark):
    items = [(1, sentence(1, 25)), (2, sentence(2, 10)), (3, "Only, three words"), (4, ""), (5, None), (6, "!!"),
             (7, sentence(1, 14)), (None, sentence(4, 12)), (2, sentence(3, 11)), (8, "the the the")]
    parts = [sentence(50, 30), sentence(1, 25).upper().replace(" ", "--"), sentence(51, 9)]
    rows = [
        (1, " ".join(parts)), (2, sentence(52, 60)), (3, "said ONLY three; words today"), (4, None), (5, ""),
        (6, " ".join(sentence(1, 25).split()[:9])), (7, " ".join(sentence(2, 10).split()[1:])), (8, sentence(4, 12)),
        (9, sentence(3, 11) + " " + sentence(3, 11)), (9, "the the the the"),
        (10, sentence(60, 150_000) + " " + sentence(2, 10) + " " + sentence(61, 100)),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (2_000_000, 20):
        found = contamination(documents(spark, rows), benchmark, block_words=block_words)
        got = [
            (r.doc_id, r.contamination.n_words, sum(s.past - s.first for s in r.contamination.spans),
             set(r.contamination["items"]))
            for r in found.collect()
        ]
        expected = [(i, *plain(t, items)) for i, t in rows[:-1]] + [(10, len(words_of(rows[-1][1])), 13, {2, 8})]
        # The long text is too slow to search plainly, so its short items are counted here.
        long_words = words_of(rows[-1][1])
        triples = {j for i in range(len(long_words) - 2) if long_words[i : i + 3] == ["the"] * 3 for j in range(i, i + 3)}
        start = 150_000
        expected[-1] = (10, len(long_words), len(triples | set(range(start, start + 10))), {2, 8} if triples else {2})
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    found = contamination(documents(spark, [(1, "a b"), (2, None)]), none)
    assert [(r.n_words, r.n) for r in found.select("contamination.n_words", F.size("contamination.spans").alias("n")).collect()] == [(2, 0), (0, 0)]
    assert contamination(documents(spark, []), none).count() == 0

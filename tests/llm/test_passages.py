import random

import numpy as np

from tests.llm.samples import documents, sentence
from tickerhouse.llm import passages


def plain_result(rows, window):
    """Every document's words and which of them go, by comparing all windows."""
    words = [(i, (text or "").split()) for i, text in rows]
    first = {}
    for i, tokens in words:
        for at in range(len(tokens) - window + 1):
            key = tuple(tokens[at : at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, tokens in words:
        gone = set()
        for at in range(len(tokens) - window + 1):
            if first[tuple(tokens[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(tokens), len(gone), " ".join(w for k, w in enumerate(tokens) if k not in gone)))
    return sorted(out)


def found(docs):
    rows = docs.select("doc_id", "kept").collect()
    return sorted(
        (r.doc_id, r.kept.n_words, sum(s.past - s.first for s in r.kept.removed), r.kept.text) for r in rows
    )


def test_every_difference_has_a_pair_in_the_cover():
    differences = {(int(a) - int(b)) % passages.PERIOD for a in passages.COVER for b in passages.COVER}
    assert differences == set(range(passages.PERIOD))


def test_sequence_hashes_depend_on_the_words_alone():
    digests = passages.word_digests(b"a b c d e a b c d f b a c")
    hashes = passages.sequence_hashes(digests[:, 0], np.arange(10), 4)
    assert hashes[0] == hashes[5]
    assert len(set(hashes.tolist())) == 9


def test_removed_words_match_a_comparison_of_all_windows(spark):
    rng = random.Random(4)
    shared = [sentence(s, n) for s, n in ((1, 49), (2, 50), (3, 51), (4, 70), (5, 300))]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            text = rng.choice(shared).split()
            if rng.random() < 0.5:
                # Part of a passage, or one with a changed word.
                cut = rng.randrange(len(text))
                text = text[cut:] if rng.random() < 0.5 else text[:cut] + ["changed"] + text[cut + 1 :]
            parts += [sentence(1000 + 7 * i + rng.randrange(7), rng.randrange(30)), " ".join(text)]
        rows.append((i * 3 - 50, "\n".join(parts)))
    rows += [(900 + i, rows[5][1]) for i in range(5)]
    rng.shuffle(rows)
    got = found(passages.without_repeats(documents(spark, rows).repartition(7)))
    assert got == plain_result(rows, 50)
    assert sum(r[2] for r in got) > 1000


def test_repetition_within_a_document_stays(spark):
    rows = [(1, "a b c " * 200), (2, "b c a " * 100), (3, "x " * 60)]
    got = found(passages.without_repeats(documents(spark, rows)))
    assert [r[1:3] for r in got] == [(600, 0), (300, 300), (60, 0)]


def test_odd_rows(spark):
    long_text = sentence(1, 60)
    rows = [(None, long_text), (1, None), (2, ""), (3, " \n\t"), (4, long_text), (5, long_text), (5, long_text),
            (5, sentence(2, 80)), (6, sentence(2, 80) + " end"), (7, "w" * 2_000_000 + " " + long_text)]
    kept = {(r.doc_id, r.text): r.kept for r in passages.without_repeats(documents(spark, rows)).collect()}
    assert len(kept) == len(rows) - 1
    assert kept[None, long_text].text == long_text and kept[4, long_text].text == long_text
    assert kept[1, None].n_words == kept[3, " \n\t"].n_words == 0 and kept[2, ""].text == ""
    assert kept[5, long_text].text == "" and kept[5, sentence(2, 80)].text == sentence(2, 80)
    assert kept[6, sentence(2, 80) + " end"].text == "end"
    assert kept[7, rows[-1][1]].text == "w" * 2_000_000
    assert passages.without_repeats(documents(spark, [])).count() == 0

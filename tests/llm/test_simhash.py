import re

import numpy as np
import xxhash

from tests.llm.samples import documents, sentence
from tickerhouse.llm import simhash
from tickerhouse.llm.components import component_roots


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Component ids by comparing all pairs."""
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= simhash.MAX_BITS:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_groups_match_all_pairs(spark):
    texts = [sentence(s, 200) for s in range(8)]
    rows = list(enumerate(texts))
    rows += [(100 + i, texts[i % 8].replace("river", "lake", i // 8)) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One"), (204, "one"), (205, "ONE two\tthree"), (206, texts[0])]
    rows += [(207, sentence(99, 300_000)), (208, "a" * (1 << 20) + "a b c d e")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
        i: (prints[i], groups[i]) for i in prints
    }
    assert len(got) == len(rows)
    kept = simhash.one_per_group(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in prints if groups[i] == i)


def test_every_pair_within_three_bits_meets_in_the_grid(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = base.copy()
    for i in range(len(near)):
        for bit in rng.choice(64, rng.integers(1, 4), replace=False):
            near[i] ^= np.uint64(1) << np.uint64(bit)
    table = spark.createDataFrame([(int(x),) for x in np.r_[base, near].view(np.int64)], "fingerprint long")
    links = {frozenset((r.a, r.b)) for r in simhash.fingerprint_links(table).collect()}
    assert links == {frozenset(map(int, pair)) for pair in zip(base.view(np.int64), near.view(np.int64))}


def test_nulls_repeats_and_an_empty_table(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "x y z w"), (None, "x y z w")]
    got = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.one_per_group(documents(spark, rows)).count() == 5
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(300)]
    roots = component_roots(spark.createDataFrame(chain + star + [(7, 7), (3, 2), (5000, 5000)], "a long, b long"))
    found = {r.node: r.root for r in roots.collect()}
    assert set(found) == {*range(301), *range(1000, 1301)}
    assert len({found[i] for i in range(301)}) == 1 and len({found[i] for i in range(1000, 1301)}) == 1
    assert found[0] != found[1000]

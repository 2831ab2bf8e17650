import hashlib
import math

import numpy as np
import pytest

from tickerhouse.llm import vector_codes as V
from tickerhouse.llm.jobs import vector_code_rows


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string, vector string")


def plain_codes(rows, parts, entries, rounds, scale):
    """Learn and code with lists of whole numbers and all distances."""
    kept = sorted((r[0], [math.floor(float(np.float32(x)) * scale) for x in r[1]]) for r in rows)
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def assign():
        far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        return [[min((far(v[p], e), i) for i, e in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, chosen) if c[p][1] == i]
                if mine:
                    books[p][i] = [sum(column) // len(mine) for column in zip(*mine)]
    final = {i: ([c[1] for c in cs], sum(c[0] for c in cs)) for (i, _), cs in zip(kept, assign())}
    return final, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_rows_are_in_order_of_sign_changes():
    for width in (1, 2, 8, 32):
        matrix = V.transform(np.eye(width, dtype=np.int64)).T
        assert [int((np.diff(row) != 0).sum()) for row in matrix] == list(range(width))


def test_nearest_entry_matches_all_distances():
    rng = np.random.default_rng(3)
    for width in (1, 3, 16, 40):
        rows, entries = rng.integers(-9, 9, (300, width)), rng.integers(-9, 9, (50, width))
        chosen, distance = V.nearest_entries(V.transform(rows), V.transform(entries))
        every = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (chosen == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


@pytest.mark.parametrize("width", [12, 32])
def test_codes_match_lists_of_whole_numbers(spark, width):
    rng = np.random.default_rng(width)
    rows = [(int(i), rng.normal(0, 0.1, width).astype("float32").tolist(), int(i) % 3, "x", "y") for i in rng.permutation(90)]
    rows += [(1000 + i, rows[i][1], None, "x", "y") for i in range(20)]
    coded, books = V.vector_codes(vectors(spark, rows).repartition(5), entries=16)
    final, digest = plain_codes(rows, 4, 16, 4, 1024)
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == final
    assert books.digest() == digest


def test_odd_rows_take_no_part(spark):
    good = [(i, [0.1 * i, 0.2, -0.3, 0.4], 1, None, None) for i in range(5)]
    bad = [(10, None, 1, None, None), (11, [0.1, None, 0.2, 0.3], 1, None, None),
           (12, [float("nan"), 0.0, 0.0, 0.0], 1, None, None), (13, [0.0, float("-inf"), 0.0, 0.0], 1, None, None)]
    mixed = [(None, [0.5, 0.5, 0.5, 0.5], None, None, None), (3, good[3][1], 1, None, None), (20, [0.5], 2, None, None),
             (21, [1e30, -1e30, 0.0, 0.0], 2, None, None)]
    coded, _ = V.vector_codes(vectors(spark, good + bad + mixed))
    rows = coded.collect()
    assert sorted(-1 if r.vec_id is None else r.vec_id for r in rows) == [-1, 0, 1, 2, 3, 3, 4, 20, 21]
    # Fewer vectors than entries: each vector is its own entry.
    assert {r.error for r in rows} == {0}
    empty, books = V.vector_codes(vectors(spark, []))
    assert empty.count() == 0 and books.digest() == hashlib.sha256(b"").hexdigest()


def test_job_sums_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.1, 8).tolist(), [None, 1, 2][i % 3]) for i in range(400)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    got = {r.vec_id: r for r in vector_code_rows(spark, str(tmp_path)).collect()}
    final, digest = plain_codes(rows, 4, 256, 4, 1024)
    assert len(got) == 400 and {r.codebooks_sha256 for r in got.values()} == {digest}
    for i, (codes, error) in final.items():
        assert (got[i].code, got[i].error) == ("".join(f"{c:02x}" for c in codes), error)
        assert got[i].label_error == sum(final[j][1] for j in final if j % 3 == i % 3)

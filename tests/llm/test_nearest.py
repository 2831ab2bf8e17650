import math

import numpy as np
from pyspark.sql import functions as F

from tickerhouse.llm.nearest import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_matches_all_products(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 1, (5, 12))
    vectors = {i: (centres[i % 5] + rng.normal(0, 0.2, 12)).astype(np.float32).tolist() for i in range(700)}
    vectors |= {i: vectors[10] for i in range(700, 760)}  # ties
    vectors |= {760: vectors[1][:7], 761: [1e6] * 12, 800: None, 810: [None] + [0.0] * 11, 820: [math.inf] * 12, 830: [math.nan] * 12, 840: []}
    whole = {
        i: [math.floor(256 * float(x)) for x in v] for i, v in vectors.items() if i < 800 or i == 840
    }
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA).repartition(3)
    for block in (10_000, 20):
        got = top_inner_products(table, F.col("vec_id") % 10 == 0, 5, 256, query_block=block)
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [0.5], ""), (1, [0.5], ""), (1, [0.25], ""), (None, [0.5], ""), (0, [0.5], "")], SCHEMA)
    got = top_inner_products(few, F.col("vec_id") == 0, 5, 256).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 128 * 128), (0, 2, 1, 128 * 64)]
    assert top_inner_products(few.limit(0), F.col("vec_id") == 0, 5, 256).count() == 0

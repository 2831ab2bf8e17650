"""Exact search for the vectors with the highest inner products, with a table of distances to pivots.

The distances of two vectors to a pivot differ by at most their own distance,
so the largest difference over all pivots bounds their distance from below,
and with their lengths their inner product from above. Candidates are
scored in the order of this bound, until it falls below the k-th score found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.llm.common import may_be_drawn, stored

PIVOTS = 16
PIVOT_SAMPLE = 2_000
# Queries sent to all tasks at once; more queries are answered in several blocks.
QUERY_BLOCK = 16_384
_CANDIDATES = 16_384


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Pick vectors far from each other: each next pivot is the one farthest from those chosen."""
    if not len(sample):
        return sample
    pivots = [sample[0]]
    far = np.linalg.norm(sample - pivots[0], axis=1)
    while len(pivots) < min(count, len(sample)) and far.max() > 0:
        pivots.append(sample[far.argmax()])
        far = np.minimum(far, np.linalg.norm(sample - pivots[-1], axis=1))
    return np.array(pivots)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of a column as rows; shorter ones are filled with zeros."""
    ends = lists.offsets.to_numpy()
    lengths = np.diff(ends)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    return out


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: by floating point where its 53 bits suffice."""
    largest = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[-1]
    return (a @ b.T).astype(np.int64) if largest < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def search_batch(queries, query_ids, query_far, vectors, ids, far, k: int, found: list[list[tuple[int, int]]]) -> None:
    """Merge the best ``k`` (score, -id) of one batch into each query's list in ``found``, best first."""
    size = (vectors**2).sum(axis=1)
    for i, query in enumerate(queries):
        bound = np.abs(far - query_far[i]).max(axis=1) if far.shape[1] else np.zeros(len(far))
        # The slack covers rounding in the distances.
        most = (size + query @ query - np.maximum(bound - 1e-6 * (1 + bound), 0) ** 2) / 2 * (1 + 1e-12) + 1e-3
        best, at, step = found[i], 0, 4 * k + 16
        if len(best) >= k:
            live = np.flatnonzero(most >= best[-1][0])
            order = live[np.argsort(-most[live])]
        else:
            order = np.argsort(-most)
        while at < len(order) and (len(best) < k or most[order[at]] >= best[-1][0]):
            some = order[at : at + step]
            some = some[ids[some] != query_ids[i]]
            scores = _inner(vectors[some], query[None])[:, 0]
            best = sorted(best + list(zip(scores.tolist(), (-ids[some]).tolist())), reverse=True)[:k]
            at, step = at + step, 2 * step
        found[i] = best


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, scale: int, pivots: int = PIVOTS, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors.

    ``vectors`` has vec_id and embedding; each component x becomes the whole
    number floor(scale * x). ``is_query`` is a condition on vec_id. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and
    fewer candidates give fewer rows. Rows without a vec_id and vectors that are null
    or have a null or non-finite component take no part. A vector shorter than the longest counts as
    filled up with zeros. A query is never compared with rows of its own vec_id; repeated
    candidates count each, and a repeated query is answered once.
    """
    spark = vectors.sparkSession
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long"), whole.alias("vector")
    )
    width, total = usable.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    possible = usable.where(may_be_drawn("vec_id", PIVOT_SAMPLE, total))
    sample = possible.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow()
    chosen = choose_pivots(_matrix(sample.column("vector").combine_chunks(), width), pivots)

    def measure(batches):
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            far = np.stack([np.linalg.norm(rows - p, axis=1) for p in chosen], axis=1) if len(rows) else rows[:, :0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], ["vec_id", "vector", "far"]
            )

    table = stored(usable.mapInArrow(measure, "vec_id long, vector array<double>, far array<double>"), "pivot-table")
    asked = table.where(is_query).dropDuplicates(["vec_id"])
    blocks = -(-asked.count() // query_block)
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        shared = spark.sparkContext.broadcast((
            part.column("vec_id").to_numpy(), _matrix(part.column("vector").combine_chunks(), width),
            _matrix(part.column("far").combine_chunks(), len(chosen)),
        ))

        def search(batches, shared=shared):
            query_ids, queries, query_far = shared.value
            best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
            for batch in batches:
                for at in range(0, batch.num_rows, _CANDIDATES):
                    some = batch.slice(at, _CANDIDATES)
                    search_batch(
                        queries, query_ids, query_far, _matrix(some.column(1), width), some.column(0).to_numpy(),
                        _matrix(some.column(2), len(chosen)), k, best,
                    )
            rows = [(int(q), -minus_id, score) for q, top in zip(query_ids, best) for score, minus_id in top]
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        tops = table.mapInArrow(search, "query_id long, vec_id long, score long")
        found = tops if found is None else found.unionByName(tops)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

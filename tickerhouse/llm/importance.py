"""Draw documents that resemble a target text collection, by importance weights over hashed words and word pairs.

Every word and pair of neighbouring words falls into one of a fixed number of buckets. A bucket's gain is the
logarithm of how much more often the target has it than the corpus. A document's weight is the mean gain of its features.
The sum of gains is taken over bits: the document's bucket counts and the gains are written as planes
of one bit for each bucket, every pair of planes is combined by AND, and the number of ones counts with its power of two.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.llm.common import stored, word_blocks, word_table

BUCKETS, GAIN_SCALE = 10_000, 1_000
LEAST_WORDS, SHARE, SEED = 20, 25, 7

# Words are runs of digits, a-z and non-ASCII characters.
_WORDS = word_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def bucket_counts(data: bytes | None, buckets: int = BUCKETS) -> np.ndarray:
    """How many words and pairs of neighbouring words of a text fall into each bucket."""
    counts = np.zeros(buckets, np.int64)
    crc32 = zlib.crc32
    last = None
    for words in word_blocks(data, _WORDS):
        singles = list(map(crc32, words))
        # The checksum of "a b" goes on from that of "a".
        pairs = list(map(crc32, [b" " + word for word in words[1:]], singles))
        if last is not None:
            pairs.append(crc32(b" " + words[0], last))
        last = singles[-1]
        counts += np.bincount(np.array(singles + pairs, np.int64) % buckets, minlength=buckets)
    return counts


def corpus_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """The bucket counts of all texts together. Tasks add up their own texts first."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column(0).cast(pa.large_binary()).to_pylist():
                total += bucket_counts(data, buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray, scale: int = GAIN_SCALE) -> np.ndarray:
    """floor(scale * ln) of each bucket's share in the target by its share in the corpus, with one more count in each."""
    more_target, all_corpus = target + 1.0, float(corpus.sum() + len(corpus))
    more_corpus, all_target = corpus + 1.0, float(target.sum() + len(target))
    return np.floor(scale * np.log(more_target * all_corpus / (more_corpus * all_target))).astype(np.int64)


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The lowest bits of whole numbers, as one packed row of bits for each power of two."""
    bits = numbers >> np.arange(planes)[:, None] & 1
    packed = np.packbits(bits.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def signed_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit planes of signed numbers and what a one in each is worth; the last plane holds the signs."""
    planes = int(max(np.abs(gains).max(initial=0), 1)).bit_length() + 1
    worth = 1 << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return bit_planes(gains, planes), worth


def gain_sum(counts: np.ndarray, gain_bits: np.ndarray, worth: np.ndarray) -> int:
    """The sum of count times gain over all buckets, from the ones that pairs of bit planes share."""
    count_bits = bit_planes(counts, int(counts.max(initial=0)).bit_length())
    ones = np.bitwise_count(count_bits[:, None] & gain_bits[None]).sum(axis=2, dtype=np.int64)
    return int((ones << np.arange(len(count_bits))[:, None]).sum(axis=0) @ worth)


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Each row's doc_id, n_words, n_features, weight, and score: the weight plus noise that depends on the doc_id alone."""
    gains = bucket_gains(corpus_counts(docs, buckets), corpus_counts(target, buckets))
    gain_bits, worth = signed_planes(gains)

    @F.arrow_udf("struct<n_features:bigint, weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        features, weights = [], []
        for data in texts.cast(pa.large_binary()).to_pylist():
            counts = bucket_counts(data, buckets)
            n = int(counts.sum())
            features.append(n)
            weights.append(gain_sum(counts, gain_bits, worth) // n if n else 0)
        return pa.StructArray.from_arrays([pa.array(features, pa.int64()), pa.array(weights, pa.int64())], ["n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    noise = F.floor(F.lit(-float(GAIN_SCALE)) * F.log(-F.log(share)))
    n = F.col("w.n_features")
    return docs.select("doc_id", weigh("text").alias("w")).select(
        "doc_id", F.ceil(n / 2).alias("n_words"), n.alias("n_features"), "w.weight", (F.col("w.weight") + noise).alias("score"),
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = SHARE, least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, those likelier in ``target`` more often.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored. Returns one row per input row: doc_id, n_words,
    n_features, weight, score and ``rank``, from 1 for the highest score, null for documents not drawn. Ties go to
    the smaller doc_id. Adding the noise to the weights and taking the highest draws without
    replacement, in proportion to the exponential of the weights. A null text has no words and weight 0.
    Rows without a doc_id have no score and are neither counted nor drawn. Repeated rows take part each. Empty tables give empty results,
    and an empty target gives weights all the same.
    """
    scored = stored(importance_scores(docs, target, buckets, seed), "importance")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole numbers within a fixed range, so this table doesn't grow with the documents.
    counts = scored.where(eligible).groupBy("score").count().orderBy(F.desc("score")).toArrow()
    sizes = counts.column("count").to_numpy()
    before = np.cumsum(sizes) - sizes
    draw = percent * int(sizes.sum()) // 100
    drawn_scores = int((before < draw).sum())
    places = counts.slice(0, drawn_scores).select(["score"]).append_column("before", pa.array(before[:drawn_scores], pa.int64()))
    places = scored.sparkSession.createDataFrame(places) if drawn_scores else None
    unranked = F.lit(None).cast("long").alias("rank")
    if places is None:
        return scored.select("*", unranked)
    lowest = int(counts.column("score")[drawn_scores - 1].as_py())
    candidate = F.coalesce(eligible & (F.col("score") >= lowest), F.lit(False))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(candidate).withColumn("_within", within).join(F.broadcast(places), "score")
    rank = (F.col("before") + F.col("_within")).cast("long")
    ranked = ranked.select(*scored.columns, F.when(rank <= draw, rank).alias("rank"))
    return ranked.unionByName(scored.where(~candidate).select("*", unranked))

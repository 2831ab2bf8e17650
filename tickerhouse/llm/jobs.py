"""Jobs over a folder of corpus tables: one function ``(spark, folder)`` per operator, with production settings.

Each reads whole tables (``documents``, ``pages``, ``embeddings``, ``benchmark``,
``labels``) and returns one row per document, page, piece or hit.
"""

from __future__ import annotations

import functools
import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.llm.bloom_lm import score_documents
from tickerhouse.llm.common import read_table, shared_path, stored
from tickerhouse.llm.decontaminate import contamination
from tickerhouse.llm.importance import resample
from tickerhouse.llm.language import learn_languages
from tickerhouse.llm.nearest import top_inner_products
from tickerhouse.llm.packing import pack
from tickerhouse.llm.passages import without_repeats
from tickerhouse.llm.pii import verified, with_surrogates
from tickerhouse.llm.quality import THRESHOLD, learn_quality
from tickerhouse.llm.simhash import near_duplicate_groups
from tickerhouse.llm.token_files import ids_crc32, read_token_files, write_token_files
from tickerhouse.llm.tokens import tokenizer_path
from tickerhouse.llm.vector_codes import vector_codes
from tickerhouse.llm.warc import read_archives, write_archives

log = logging.getLogger("tickerhouse")

# Names the secret that surrogates are made with. Whoever knows it can turn them back.
PII_KEY_VARIABLE = "PII_KEY"
PACKING_TOKENIZER, PACKING_END_ID = "word_bpe_49k.json", 1
FILES_TOKENIZER, FILES_END_ID = "byte_bpe_50k.json", 2
# The pages have no fetch time, so their archive records all bear this one.
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
NEAREST, VECTOR_SCALE, QUERY_STEP = 5, 256, 50


def id_remainder(divisor: int) -> Column:
    """The remainder of crc32 of the doc_id's decimal text, which splits documents into fixed parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


@functools.cache
def _random_key() -> str:
    log.warning("%s is not set: this run's surrogates are made with a random key and will not recur", PII_KEY_VARIABLE)
    return secrets.token_hex(32)


def pii_key() -> str:
    """The key from the environment, or one drawn at random for this run."""
    return os.environ.get(PII_KEY_VARIABLE) or _random_key()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark: words, words inside shared passages, items found."""
    found = contamination(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    spans, items = F.col("contamination.spans"), F.col("contamination.items")
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["past"] - s["first"])
    names = F.concat_ws(",", F.array_sort(items.cast("array<string>")))
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.size(spans) > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score. A fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(5) == 0
    model = learn_quality(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and where the replacements are."""
    return verified(with_surrogates(read_table(spark, folder, "documents").select("doc_id", "text"), pii_key()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and report each record."""
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").cast("long").alias("record_id"), F.col("url").alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    chunks = read_archives(write_archives(pages, shared_path(spark, "archives"), ARCHIVE_DATE), with_data=False)
    return chunks.where("is_last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability. A seventh of the documents is held out from learning."""
    held_out = id_remainder(7) == 2
    scores = score_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC files, read them back, and report each document."""
    path = shared_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(FILES_TOKENIZER), FILES_END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, F.col("vec_id") % QUERY_STEP == 0, NEAREST, VECTOR_SCALE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language. A quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(4) == 2
    model = learn_languages(docs, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def vector_code_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and coding error, and the error of all vectors with its label."""
    coded, books = vector_codes(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    # Stored, so that the errors are computed once, and a label of many vectors can be split in the join.
    coded = stored(coded, "vector-codes")
    totals = stored(
        coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors"
    )
    code = F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0"))))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages that earlier documents have."""
    cleaned = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("kept.removed", F.lit(0).cast("long"), lambda total, s: total + s["past"] - s["first"])
    return cleaned.select(
        "doc_id", F.col("kept.n_words").alias("n_words"), removed.alias("n_removed"),
        F.sha2(F.col("kept.text"), 256).alias("kept_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

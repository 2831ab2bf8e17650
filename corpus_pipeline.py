"""Turn raw documents into packed training sequences, one stored stage after another.

Run it with ``run(spark, folder)``, where the folder holds the tables
``documents``, ``labels`` and ``benchmark``. Every stage reads what the stage before
it stored, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.llm.common import read_table, stored
from tickerhouse.llm.decontaminate import contamination
from tickerhouse.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, pii_key
from tickerhouse.llm.packing import pack
from tickerhouse.llm.pii import verified, with_surrogates
from tickerhouse.llm.quality import THRESHOLD, learn_quality
from tickerhouse.llm.simhash import one_per_group
from tickerhouse.llm.tokens import tokenizer_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labels of these documents."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_per_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size("contamination.spans") == 0).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates, and count the characters anew."""
    changed = verified(with_surrogates(docs, pii_key()))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them; each row is a piece with its ids and its place."""
    return pack(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, keep_ids=True)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the stored result of the last one."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs

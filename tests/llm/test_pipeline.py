"""The corpus pipeline and the split of documents into learned and held-out ones, over a small made-up folder."""

import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, sentence
from tests.llm.test_quality import texts
from tickerhouse.llm import jobs
from tickerhouse.llm.common import shared_path

LEAK = "Which of these seven old rivers runs north past the glass towers of the city"


def test_each_stage_acts_on_what_the_one_before_kept(spark, monkeypatch):
    monkeypatch.setenv("PII_KEY", "made up for this test")
    # Many good texts hold a made-up address, so the classifier learns that it is no fault.
    good = {i: f"{text} Write to reader{i}@example.org." if i % 4 == 1 else text for i, text in texts(600)}
    added = [
        (1001, good[1]), (1002, f"{good[2][:-1]} {LEAK.lower()} {sentence(7, 30)}."),
    ]
    folder = shared_path(spark, "test-corpus")
    docs = documents(spark, [*good.items(), *added]).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept, columns = {}, docs.columns
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = corpus_pipeline.stored(stage(spark, current, folder), f"test-{name}")
        assert current.columns == columns
        kept[name] = {r.doc_id: r.text for r in current.collect()}
    spoilt = {i for i in good if i % 4 == 0}
    assert len(spoilt & set(kept["quality"])) <= 10 and len(set(kept["quality"]) - spoilt) >= 440
    assert {1, 1001} <= set(kept["quality"]) and set(kept["quality"]) - set(kept["near_duplicates"]) == {1001}
    assert set(kept["near_duplicates"]) - set(kept["benchmark"]) == {1002}
    before, after = kept["benchmark"], kept["personal_data"]
    assert set(before) == set(after) and {i for i in before if before[i] != after[i]} == {i for i in before if "@" in before[i]}
    assert 1 in after and "@" in after[1] and not any("reader" in text for text in after.values())

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(after)
    assert all(len(r.ids) == r.length for r in packed) and packed[0].offset + packed[0].length <= 4096


def test_the_held_out_part_depends_on_the_id_alone(spark):
    ids = [0, 7, 123456789, -5]
    got = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", jobs.id_remainder(7).alias("r")).collect()
    assert {r.doc_id: r.r for r in got} == {i: zlib.crc32(str(i).encode()) % 7 for i in ids}

from pyspark.sql import functions as F

from tests.llm.samples import documents, sentence
from tickerhouse.llm.quality import THRESHOLD, learn_quality


def texts(n, start=0):
    """Made-up good texts, and every fourth one spoilt: shouted, cut by bars, or one word over and over."""
    spoil = [lambda t: t.upper() + "!!", lambda t: t.replace(" ", " | "), lambda t: " ".join([t.split()[0]] * 50)]
    for i in range(start, start + n):
        text = sentence(i, 40 + i % 60)
        yield i, (spoil[i // 4 % 3](text) if i % 4 == 0 else text.capitalize() + ".")


def test_tells_spoilt_texts_that_it_was_not_taught(spark):
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600)], "doc_id long, quality int")
    model = learn_quality(documents(spark, texts(1200)), labels.where("doc_id % 5 < 3"))
    new = documents(spark, texts(400, 5000)).withColumn("new_score", model.score(F.col("text"))).collect()
    right = sum((r.new_score >= THRESHOLD) == (r.doc_id % 4 > 0) for r in new)
    assert right >= 380
    assert all(0 <= r.new_score <= 1 for r in new)


def test_nulls_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (None, "a"), (3, "b " * 600_000)]
    for labels in ([], [(1, None), (None, 1)], [(1, 1), (9, 1), (1, 1)]):
        model = learn_quality(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = documents(spark, rows).select(model.score(F.col("text")).alias("s")).collect()
        assert len(scores) == 4 and all(0 <= r.s <= 1 for r in scores)
    empty = learn_quality(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int"))
    assert documents(spark, []).select(empty.score(F.col("text"))).count() == 0

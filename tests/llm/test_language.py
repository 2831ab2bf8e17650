import random

from pyspark.sql import functions as F

from tickerhouse.llm.language import learn_languages

# Made-up languages by their syllables.
SYLLABLES = {"aa": "ka to mi ru ne so".split(), "bb": "sch ung ein ß ver ö".split(), "cc": "да не ли про ст ов".split()}
SCHEMA = "doc_id long, text string, lang string, lang_pred string"


def texts(n, start=0):
    for i in range(start, start + n):
        rng = random.Random(i)
        lang = sorted(SYLLABLES)[i % 3]
        words = ("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300)))
        yield i, " ".join(words), lang, ""


def test_new_texts_are_told_apart(spark):
    rows = [*texts(450), (900, None, "aa", ""), (901, "", "bb", ""), (902, "text", None, ""), (None, "text", "zz", "")]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 7 > 0)
    assert model.languages == ["aa", "bb", "cc"]
    new = spark.createDataFrame([*texts(200, 5000), (1, None, "und", ""), (2, "", "und", ""), (3, "12 ?!", "und", "")], SCHEMA)
    got = new.select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert all(0 <= r.p.score <= 1 for r in got)
    assert sum(r.lang != r.p.lang_pred for r in got) <= 4
    assert [r.p.lang_pred for r in got[-3:]] == ["und"] * 3


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = learn_languages(empty, F.lit(True))
    one = spark.createDataFrame([(1, "text", None, "")], SCHEMA).select(model.predict(F.col("text")).alias("p")).first().p
    assert tuple(one) == ("und", 0.0)
    assert empty.select(model.predict(F.col("text"))).count() == 0

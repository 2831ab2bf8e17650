from pyspark.sql import functions as F

from tickerhouse.llm.common import WHITE_SPACE, may_be_drawn, word_blocks, word_table


def test_thinning_keeps_every_row_that_can_be_drawn(spark):
    rows = spark.range(200_000)
    left = rows.where(may_be_drawn("id", 500, 200_000))
    assert 900 < left.count() < 1300
    first = lambda df: [r.id for r in df.orderBy(F.xxhash64("id")).limit(500).collect()]
    assert first(left) == first(rows)


def test_small_tables_pass_whole(spark):
    assert spark.range(150).where(may_be_drawn("id", 50, 150)).count() == 150


def test_lists_of_words_are_long_enough_after_a_very_long_word():
    long_word = b"a" * 3_000_000
    for text in (long_word + b" b c d e", b"b " + long_word + b" c" + b" " * 2_000_000 + b"d e", long_word + b" b" + b"\n" * 2_000_000):
        words = text.split()
        lists = list(word_blocks(text, word_table(WHITE_SPACE), overlap=2))
        found = [tuple(some[i : i + 3]) for some in lists for i in range(max(len(some) - 2, 1))]
        assert found == [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]

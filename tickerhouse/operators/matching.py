"""Match listed securities to companies by name, where the tickers don't tell.

Words count by how few companies have them in their title. Two names whose shared words make up
a given part of all their words must share one of the rarest words of each, so
only names that do are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerhouse.operators.reference_data import ticker_universe, unmapped_symbols

LEAST_SCORE = 0.5


def name_words(name: str) -> Column:
    """The distinct runs of ASCII letters and digits of a name, in lower case, sorted."""
    runs = F.regexp_extract_all(F.col(name), F.lit("[A-Za-z0-9]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def unmapped_securities(listings: DataFrame, dim_cik: DataFrame) -> DataFrame:
    """``symbol`` and ``name`` of the listed securities whose ticker is no company's; a symbol may have several names."""
    unmapped = unmapped_symbols(ticker_universe(listings), dim_cik).select("symbol")
    names = listings.select("symbol", F.col("security_name").alias("name")).where(F.col("name").isNotNull())
    return names.distinct().join(unmapped, "symbol", "left_semi")


def _weighed(names: DataFrame, weights: DataFrame, least: float) -> DataFrame:
    """Each set of words with its ``total`` weight, its ``items`` from heavy to light, and the ``rare`` ones to compare by."""
    items = F.array_sort(F.collect_list(F.struct((-F.coalesce("weight", F.lit(0))).alias("minus"), "word")))
    total = F.sum(F.coalesce("weight", F.lit(0)))
    each = names.select("words", F.explode("words").alias("word")).join(weights, "word", "left")
    weighed = each.groupBy("words").agg(items.alias("items"), total.alias("total")).where("total > 0")
    # Words from which on a name has less than the least part of its weight can't be all that it shares.
    rest = lambda i: F.aggregate(F.slice("items", i + 1, F.size("items")), F.lit(0).cast("long"), lambda a, x: a - x["minus"])
    rare = F.filter("items", lambda _, i: rest(i) >= F.col("total") * (least * (1 - 1e-9)))
    return weighed.withColumn("rare", F.transform(rare, lambda x: x["word"]))


def company_matches(securities: DataFrame, companies: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """For each symbol the company whose title is most like one of its names, with the ``score``, if that is ``least`` or more.

    ``securities`` has symbol and name, ``companies`` cik and title. A word weighs a million by the number of companies
    that have it, rounded down. The score is the weight of the words in both names by that of the words in
    either. Ties go to the smaller cik, then title. Names without words match nothing. Equal names are compared once.
    """
    titled = companies.where(F.col("title").isNotNull()).select("cik", "title").distinct()
    titles = titled.withColumn("words", name_words("title")).groupBy("words").agg(
        F.min(F.struct("cik", "title")).alias("company"), F.count("*").alias("n")
    )
    counts = titles.select(F.explode("words").alias("word"), "n").groupBy("word").agg(F.sum("n").alias("n"))
    weights = counts.select("word", F.expr("1000000 div n").alias("weight"))
    named = securities.where(F.col("symbol").isNotNull()).withColumn("words", name_words("name"))
    left = _weighed(named.select("words").distinct(), weights, least)
    right = _weighed(titles, weights, least).join(titles.select("words", "company"), "words").select(
        F.col("words").alias("title_words"), F.col("total").alias("title_total"), "company", F.explode("rare").alias("word")
    )
    pairs = left.select("words", "items", "total", F.explode("rare").alias("word")).join(right, "word").where(
        (F.col("total") * least <= F.col("title_total")) & (F.col("title_total") * least <= F.col("total"))
    )
    shared = F.filter("items", lambda x: F.array_contains("title_words", x["word"]))
    common = F.aggregate(shared, F.lit(0).cast("long"), lambda a, x: a - x["minus"])
    scored = pairs.withColumn("common", common).withColumn(
        "score", F.col("common") / (F.col("total") + F.col("title_total") - F.col("common"))
    ).where(F.col("score") >= least)
    best = F.min(F.struct((-F.col("score")).alias("minus"), "company")).alias("best")
    matched = named.join(scored.groupBy("words").agg(best), "words").groupBy("symbol").agg(F.min("best").alias("best"))
    return matched.select("symbol", "best.company.cik", "best.company.title", (-F.col("best.minus")).alias("score"))

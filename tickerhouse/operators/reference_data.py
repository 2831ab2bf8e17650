"""Reference data: the ticker universe and the map from ticker to company number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.functions import normalize_ticker


def ticker_universe(*listings: DataFrame) -> DataFrame:
    """Distinct non-null symbols of all listings, minus those containing 'test' in any case, sorted.

    Symbols compare exactly: case, spaces and tabs matter. Test-issue and ETF
    flags are not used, so a listing's trailer line survives as a symbol.
    Sorting is by code point (Spark compares strings by their UTF-8 bytes).
    """
    symbols = listings[0].select("symbol")
    for more in listings[1:]:
        symbols = symbols.unionByName(more.select("symbol"))
    return (
        symbols.where(F.col("symbol").isNotNull())
        .distinct()
        .where(~F.lower("symbol").contains("test"))
        .orderBy("symbol")
    )


def ticker_cik_map(universe: DataFrame, dim_cik: DataFrame) -> DataFrame:
    """Universe symbols joined to companies on the trimmed, lower-cased ticker.

    Nothing is deduplicated: a repeated company entry, or two symbols that
    normalize alike, give repeated rows. The output ticker is the normalized
    value; cik and title come from ``dim_cik`` unchanged.
    """
    u = universe.select(normalize_ticker(F.col("symbol")).alias("ticker"))
    d = dim_cik.select(normalize_ticker(F.col("ticker")).alias("ticker"), F.col("cik").cast("string").alias("cik"), "title")
    return u.join(d, "ticker", "inner").select("ticker", "cik", "title")


def unmapped_symbols(universe: DataFrame, dim_cik: DataFrame) -> DataFrame:
    """Universe symbols matching no company ticker, with a hint when the class spelling differs.

    ``class_hint`` is true when replacing every '.' by '-' in the normalized
    symbol gives a company's normalized ticker (listings write ``ABC.B``
    where the company file writes ``ABC-B``).
    """
    companies = dim_cik.select(normalize_ticker(F.col("ticker")).alias("norm")).where(F.col("norm").isNotNull()).distinct()
    u = universe.where(F.col("symbol").isNotNull()).select("symbol", normalize_ticker(F.col("symbol")).alias("norm"))
    unmatched = u.join(companies, "norm", "left_anti")
    hinted = companies.select(F.col("norm").alias("hint_norm"), F.lit(True).alias("class_hint"))
    return (
        unmatched.withColumn("hint_norm", F.replace(F.col("norm"), F.lit("."), F.lit("-")))
        .join(hinted, "hint_norm", "left")
        .select("symbol", F.coalesce("class_hint", F.lit(False)).alias("class_hint"))
    )


def multi_ticker_companies(dim_cik: DataFrame) -> DataFrame:
    """Companies with more than one distinct ticker: sorted tickers and their entry count.

    The ticker list of one company is bounded by the tickers it issues.
    """
    return (
        dim_cik.groupBy("cik")
        .agg(F.sort_array(F.collect_set("ticker")).alias("tickers"), F.count(F.lit(1)).alias("entries"))
        .where(F.size("tickers") > 1)
    )

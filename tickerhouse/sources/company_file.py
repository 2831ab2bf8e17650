"""The company file: one JSON object of ``{cik_str, ticker, title}`` entries.

``read_company_file`` turns the raw JSON document into entry rows;
``flatten_company_entries`` gives ``dim_cik`` rows from entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.functions import pad_cik

ENTRY_SCHEMA = "map<string, struct<cik_str: bigint, ticker: string, title: string>>"


def read_company_file(spark: SparkSession, path: str) -> DataFrame:
    """Entry rows ``(entry_key, cik_str, ticker, title)`` of a company JSON file.

    Each file is read whole and parsed with ``from_json`` into a map of
    entries; a field missing from an entry reads as null. A file that is not
    a JSON object gives no rows.
    """
    docs = spark.read.text(path, wholetext=True)
    entries = docs.select(F.explode(F.from_json("value", ENTRY_SCHEMA)).alias("entry_key", "e"))
    return entries.select("entry_key", "e.cik_str", "e.ticker", "e.title")


def cik_text(cik_str) -> F.Column:
    """Decimal digits of a company number padded to 10 characters; longer numbers kept whole."""
    return pad_cik(cik_str.cast("string"))


def flatten_company_entries(entries: DataFrame) -> DataFrame:
    """``(ticker, cik, title)`` per entry; repeats and incomplete entries kept."""
    return entries.select("ticker", cik_text(F.col("cik_str")).alias("cik"), "title")


def loadable_entries(entries: DataFrame) -> DataFrame:
    """Entries that can be stored in ``dim_cik``: company number and ticker both present."""
    return entries.where(F.col("cik_str").isNotNull() & F.col("ticker").isNotNull())


def company_entry_rejects(entries: DataFrame) -> DataFrame:
    """Entries that cannot be loaded or look suspicious, with every reason in a fixed order.

    ``repeated`` marks each entry whose (cik_str, ticker, title) occurs in
    another entry too, nulls comparing equal; it is found with a count per
    value triple joined back on a null-safe key.
    """
    triple = ["cik_str", "ticker", "title"]
    repeats = entries.groupBy(*triple).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    cond = [entries[c].eqNullSafe(repeats[c]) for c in triple]
    flagged = entries.join(repeats, cond, "left").select(entries["*"], F.col("_n").isNotNull().alias("_repeated"))
    rules = [
        ("missing_cik", F.col("cik_str").isNull()),
        ("missing_ticker", F.col("ticker").isNull()),
        ("missing_title", F.col("title").isNull()),
        ("long_cik", F.col("cik_str") > 9999999999),
        ("repeated", F.col("_repeated")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return flagged.select("entry_key", "cik_str", "ticker", reasons.alias("reasons")).where(F.size("reasons") > 0)

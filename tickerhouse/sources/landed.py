"""Landed inputs: what the vendor, the archive and the listing files delivered.

Each landed table is one Parquet table ``{folder}/{name}.parquet``, a file or a folder of files. Reads
use explicit schemas, so no file is sampled for inference, and Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse import schemas

LANDED = {
    "symbol_listing": schemas.SYMBOL_LISTING,
    "company_entries": schemas.COMPANY_ENTRIES,
    "price_bars": schemas.PRICE_BARS,
    "price_fetches": schemas.PRICE_FETCHES,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "index_pages": schemas.INDEX_PAGES,
    "filing_docs": schemas.FILING_DOCS,
}


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def landed_pattern(folder: str, name: str) -> str:
    """The path of a landed table for a file stream, which takes a single file only by a pattern, and a folder of files too."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table of ``folder`` with its fixed schema."""
    return spark.read.schema(LANDED[name]).parquet(landed_path(folder, name))


class Landed:
    """The landed tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return read_landed(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return landed_path(self.folder, name)

"""Operators over the filing index and its fetched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerhouse.functions import MASTER_INDEX_URL, as_date
from tickerhouse.sources.master_index import HEADER_PATTERN


def latest_quarter(index: DataFrame) -> DataFrame:
    """Exactly one row: the largest (year, quarter) of the rows, or two nulls for an empty index."""
    top = index.agg(F.max(F.struct("year", "quarter")).alias("q"))
    return top.select(F.col("q.year").alias("year"), F.col("q.quarter").alias("quarter"))


def watermark_number(index: DataFrame) -> int | None:
    """The latest stored quarter as a quarter number, read back from the table (one value)."""
    row = latest_quarter(index).first()
    if row is None or row["year"] is None:
        return None
    return int(row["year"]) * 4 + int(row["quarter"]) - 1


def plan_index_quarters(
    spark: SparkSession, watermark: int | None, as_of, from_year: int = 1994, reopen_latest: bool = False
) -> DataFrame:
    """Quarters still to load, with their master-index URL.

    Every quarter from Q1 of ``from_year`` through the quarter containing
    ``as_of`` that lies after the watermark; with ``reopen_latest`` the
    watermark quarter itself is planned again. The plan has one row per
    calendar quarter, so its size is fixed by the span of years.
    """
    day = as_date(as_of)
    last = day.year * 4 + (day.month - 1) // 3
    first = from_year * 4
    if watermark is not None:
        first = max(first, watermark if reopen_latest else watermark + 1)
    k = F.col("id")
    year = F.floor(k / 4).cast("int")
    quarter = (k % 4 + 1).cast("int")
    return spark.range(first, last + 1).select(
        year.alias("year"),
        quarter.alias("quarter"),
        F.format_string(
            MASTER_INDEX_URL.replace("{year}", "%d").replace("{quarter}", "%d"), year, quarter
        ).alias("url"),
    )


def filing_form_counts(index: DataFrame) -> DataFrame:
    """Filings and distinct filing companies per (year, quarter, form type)."""
    return index.groupBy("year", "quarter", "form_type").agg(
        F.count(F.lit(1)).alias("filings"), F.count_distinct("cik").alias("companies")
    )


def top_filers_by_quarter(index: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` companies with the most distinct filenames in each quarter; ties by cik text.

    Counting is an aggregate by (year, quarter, cik); only those per-company
    counts are ranked, so a quarter holds one row per filer in the window.
    """
    counts = index.groupBy("year", "quarter", "cik").agg(F.count_distinct("filename").alias("filings"))
    w = Window.partitionBy("year", "quarter").orderBy(F.desc("filings"), F.asc("cik"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", "quarter", F.col("rank").cast("int").alias("rank"), "cik", "filings")
    )


def company_name_variants(index: DataFrame) -> DataFrame:
    """Companies listed under more than one exact name spelling, with every spelling sorted."""
    names = index.select("cik", "company_name").where(F.col("company_name").isNotNull()).distinct()
    return (
        names.groupBy("cik")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sort_array(F.collect_list("company_name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def index_fetch_status(pages: DataFrame) -> DataFrame:
    """Per index quarter: documents fetched, failed, without a header, parsed, pages and refetched pages."""
    ok = F.col("http_status") == 200
    has_header = F.col("body").isNotNull() & (F.regexp_instr("body", F.lit(HEADER_PATTERN)) > 0)
    per_page = (
        pages.select(
            "year",
            "quarter",
            "page_no",
            (~ok).alias("_failed"),
            (ok & ~has_header).alias("_headerless"),
            (ok & has_header).alias("_parsed"),
        )
        .groupBy("year", "quarter", "page_no")
        .agg(
            F.count(F.lit(1)).alias("_docs"),
            F.count_if("_failed").alias("_failed"),
            F.count_if("_headerless").alias("_headerless"),
            F.count_if("_parsed").alias("_parsed"),
        )
    )
    return per_page.groupBy("year", "quarter").agg(
        F.sum("_docs").cast("long").alias("documents"),
        F.sum("_failed").cast("long").alias("failed"),
        F.sum("_headerless").cast("long").alias("headerless"),
        F.sum("_parsed").cast("long").alias("parsed"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("_docs") > 1).alias("refetched"),
    )

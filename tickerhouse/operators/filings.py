"""Filing operators: the download queue, fetched texts, raw_filing records and their checks.

Filing texts can be hundreds of kilobytes. They stay out of every shuffle
but the last: winners, queues and anti joins work on keys and fetch ids,
and the text is attached once, by fetch id, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.functions import accession_from_filename, archive_url, header_value, timestamp_literal

# Form types the queue fetches: annual and quarterly reports, amendments excluded.
REPORT_FORMS = ("10-K", "10-Q")

QUEUE_COLUMNS = ("ticker", "cik", "form_type", "date_filed", "year", "quarter", "filename", "full_url")
FILING_COLUMNS = ("ticker", "cik", "accession", "form_type", "filing_date", "content", "downloaded_at")


def filing_download_queue(
    index: DataFrame,
    dim_cik: DataFrame,
    raw_filing: DataFrame | None = None,
    forms: Sequence[str] = REPORT_FORMS,
) -> DataFrame:
    """10-K and 10-Q filings of known companies that are not stored yet, with the URL to fetch.

    Each index row pairs with every company row of the same cik, so a company
    with several tickers is queued once per ticker. With stored filings, a
    pair is dropped when a filing of the same ticker, form and date is
    stored, whatever its accession. Only key columns of ``raw_filing`` are
    read, never its text.
    """
    reports = index.where(F.col("form_type").isin(*forms)).select(
        "cik", "form_type", "date_filed", "year", "quarter", "filename"
    )
    companies = dim_cik.select("ticker", "cik")
    queue = reports.join(companies, "cik", "inner")
    if raw_filing is not None:
        stored = raw_filing.select("ticker", "form_type", F.col("filing_date").alias("date_filed"))
        queue = queue.join(stored, ["ticker", "form_type", "date_filed"], "left_anti")
    return queue.select(*QUEUE_COLUMNS[:-1], archive_url(F.col("filename")).alias("full_url"))


def good_fetches(filing_docs: DataFrame) -> DataFrame:
    """Fetches that returned text: status 200 and a non-empty body."""
    return filing_docs.where((F.col("http_status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0))


def text_winners(filing_docs: DataFrame) -> DataFrame:
    """Per filename, the fetch id of its latest good fetch (ties: larger fetch id); keys only."""
    good = good_fetches(filing_docs).select("filename", "fetched_at", "fetch_id")
    return good.groupBy("filename").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_w")).select(
        "filename", F.col("_w.fetch_id").alias("fetch_id")
    )


def attach_text(rows: DataFrame, filing_docs: DataFrame, as_name: str = "text", how: str = "left") -> DataFrame:
    """Add the body of each row's ``fetch_id``.

    With ``how="left"`` a row without a fetch id keeps a null text. With
    ``how="inner"`` (rows that all have a good fetch) the row side can be the
    broadcast side, so the bodies are read in place and never shuffled.
    """
    bodies = filing_docs.select("fetch_id", F.col("body").alias(as_name))
    return rows.join(bodies, "fetch_id", how)


def fetch_documents(queue: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """The text behind each distinct queued URL, once; null when no good fetch exists."""
    urls = queue.select("full_url", "filename").distinct()
    with_id = urls.join(text_winners(filing_docs), "filename", "left")
    columns = ["full_url", "filename", "text"]
    found = attach_text(with_id.where(F.col("fetch_id").isNotNull()), filing_docs, how="inner").select(*columns)
    missing = with_id.where(F.col("fetch_id").isNull()).withColumn("text", F.lit(None).cast("string"))
    return found.unionByName(missing.select(*columns))


def filing_records(fetched: DataFrame, downloaded_at) -> DataFrame:
    """raw_filing records of queue rows with non-empty text, stamped with ``downloaded_at``."""
    return fetched.where(F.col("text").isNotNull() & (F.length("text") > 0)).select(
        "ticker",
        "cik",
        accession_from_filename(F.col("filename")).alias("accession"),
        "form_type",
        F.col("date_filed").alias("filing_date"),
        F.col("text").alias("content"),
        timestamp_literal(downloaded_at).alias("downloaded_at"),
    )


def queued_records(queue: DataFrame, filing_docs: DataFrame, downloaded_at) -> DataFrame:
    """Records for every queue row whose filename has a good fetch; repeats kept."""
    fetched = queue.join(text_winners(filing_docs), "filename", "inner")
    return filing_records(attach_text(fetched, filing_docs, how="inner"), downloaded_at)


def record_keys(queue: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Queue rows with a good fetch as (record key columns, fetch_id), without the text."""
    fetched = queue.join(text_winners(filing_docs), "filename", "inner")
    return fetched.select(
        "ticker",
        "cik",
        accession_from_filename(F.col("filename")).alias("accession"),
        "form_type",
        F.col("date_filed").alias("filing_date"),
        "fetch_id",
    )


def records_from_keys(keys: DataFrame, filing_docs: DataFrame, downloaded_at) -> DataFrame:
    """Attach text to record keys and stamp them: raw_filing rows."""
    return attach_text(keys, filing_docs, as_name="content", how="inner").select(
        "ticker",
        "cik",
        "accession",
        "form_type",
        "filing_date",
        "content",
        timestamp_literal(downloaded_at).alias("downloaded_at"),
    )


def filing_fetch_failures(queue: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Queued filenames with no good fetch: attempts and the latest attempt's status and time."""
    names = queue.select("filename").distinct()
    missing = names.join(good_fetches(filing_docs).select("filename"), "filename", "left_anti")
    attempts = filing_docs.groupBy("filename").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("_last"),
    )
    return missing.join(attempts, "filename", "left").select(
        "filename",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_attempt_at"),
    )


def filing_coverage(queue: DataFrame, raw_filing: DataFrame) -> DataFrame:
    """Per queued ticker: queued filings, those with stored text, those missing, and the share stored."""
    stored_keys = raw_filing.select(
        "ticker", "form_type", F.col("filing_date").alias("date_filed"), F.lit(True).alias("_stored")
    ).distinct()
    marked = queue.select("ticker", "form_type", "date_filed").join(
        stored_keys, ["ticker", "form_type", "date_filed"], "left"
    )
    return (
        marked.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("queued"), F.count_if(F.col("_stored").isNotNull()).alias("stored"))
        .select(
            "ticker",
            "queued",
            "stored",
            (F.col("queued") - F.col("stored")).alias("missing"),
            (F.col("stored") / F.col("queued")).cast("double").alias("coverage"),
        )
    )


def filing_text_sizes(raw_filing: DataFrame) -> DataFrame:
    """Stored texts per form type and filing year: count, total, largest and smallest length."""
    n = F.length("content")
    return raw_filing.groupBy("form_type", F.year("filing_date").alias("year")).agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum(n).cast("long").alias("total_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.min(n).cast("int").alias("min_chars"),
    )


def latest_report_per_ticker(raw_filing: DataFrame, forms: Sequence[str] = REPORT_FORMS) -> DataFrame:
    """The latest stored 10-K and 10-Q per ticker (ties: larger accession), with its text length."""
    picked = (
        raw_filing.where(F.col("form_type").isin(*forms))
        .select("ticker", "form_type", "filing_date", "accession", F.length("content").alias("content_chars"))
        .groupBy("ticker", "form_type")
        .agg(F.max(F.struct("filing_date", "accession", "content_chars")).alias("_r"))
    )
    return picked.select(
        "ticker",
        "form_type",
        F.col("_r.accession").alias("accession"),
        F.col("_r.filing_date").alias("filing_date"),
        F.col("_r.content_chars").cast("int").alias("content_chars"),
    )


def stale_filers(
    dim_cik: DataFrame, raw_filing_index: DataFrame, raw_filing: DataFrame, months: int = 15, form: str = "10-K"
) -> DataFrame:
    """Companies whose stored annual reports lag the index.

    A company of ``dim_cik`` with ``form`` filings in the index is stale when
    no such filing is stored, or the latest stored one is dated more than
    ``months`` months before the latest the index lists. Returns cik, title,
    both latest dates and ``indexed_after_stored``, the index's filings of
    that form dated after the latest stored one (all of them when none is).

    The index is first reduced to one row per (cik, filing date), so a
    company with a huge share of the index sends at most one row per day
    through the join with the stored dates (one row per company).
    """
    companies = dim_cik.where(F.col("cik").isNotNull()).groupBy("cik").agg(F.min("title").alias("title"))
    stored = (
        raw_filing.where(F.col("form_type") == form)
        .groupBy("cik")
        .agg(F.max("filing_date").alias("stored_latest"))
    )
    per_day = (
        raw_filing_index.where((F.col("form_type") == form) & F.col("cik").isNotNull())
        .groupBy("cik", "date_filed")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    later = F.col("stored_latest").isNull() | (F.col("date_filed") > F.col("stored_latest"))
    indexed = (
        per_day.join(stored, "cik", "left")
        .groupBy("cik")
        .agg(
            F.max("date_filed").alias("indexed_latest"),
            F.first("stored_latest").alias("stored_latest"),
            F.sum(F.when(later, F.col("_n")).otherwise(0)).alias("indexed_after_stored"),
        )
    )
    stale = F.col("stored_latest").isNull() | (F.col("stored_latest") < F.add_months("indexed_latest", -months))
    return companies.join(indexed, "cik").where(stale).select(
        "cik",
        "title",
        F.col("indexed_latest").alias("indexed_latest_10k"),
        F.col("stored_latest").alias("stored_latest_10k"),
        "indexed_after_stored",
    )


def filing_header_mismatch(records: DataFrame) -> DataFrame:
    """Records whose text header declares another accession or form, or lacks either.

    One row per distinct (accession, form_type, content). Header values are
    read before the shuffle, and texts are compared by their SHA-256 digest,
    so no text is shuffled.
    """
    checked = records.select(
        "accession",
        "form_type",
        F.sha2(F.col("content"), 256).alias("_digest"),
        header_value(F.col("content"), "ACCESSION NUMBER:").alias("header_accession"),
        header_value(F.col("content"), "CONFORMED SUBMISSION TYPE:").alias("header_form"),
    ).distinct()
    bad = (
        F.col("header_accession").isNull()
        | F.col("header_form").isNull()
        | (F.col("header_accession") != F.col("accession"))
        | (F.col("header_form") != F.col("form_type"))
    )
    return checked.where(bad).select("accession", "form_type", "header_accession", "header_form")


def queue_accession_conflicts(records: DataFrame) -> DataFrame:
    """Accessions occurring in more than one record, with their sorted distinct tickers."""
    return (
        records.groupBy("accession")
        .agg(F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_set("ticker")).alias("tickers"))
        .where(F.col("records") > 1)
    )

"""Filing jobs over a folder of landed tables: the queue, fetched texts and stored filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse import schemas
from tickerhouse.functions import ARCHIVE_ROOT
from tickerhouse.operators import filings as FL
from tickerhouse.operators.checks import DECLARED_RULES
from tickerhouse.operators.quality import ticker_data_quality
from tickerhouse.plans.common import (
    DEFAULT_AS_OF,
    DEFAULT_DOWNLOADED_AT,
    SQL_DIM_CIK,
    SQL_FILINGS,
    SQL_INDEX,
    SQL_NORM,
    dim_cik_rows,
    index_rows,
    landed,
    log,
    reference_sql,
    report_checks,
)
from tickerhouse.plans.filings import load_filing_texts, rebuild_queue
from tickerhouse.plans.index import load_filing_index
from tickerhouse.plans.index_jobs import INDEX_LOAD_SQL_CTES
from tickerhouse.plans.price_jobs import quality_sql_ctes
from tickerhouse.plans.prices import landed_answers
from tickerhouse.plans.reference import load_companies
from tickerhouse.sinks.tables import append_counted
from tickerhouse.sources.company_file import flatten_company_entries
from tickerhouse.sources.master_index import parse_master_index
from tickerhouse.warehouse import Warehouse, new_warehouse


def first_run_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The queue with nothing stored, over every parsed index row and the loaded companies."""
    return FL.filing_download_queue(index_rows(spark, folder), dim_cik_rows(spark, folder))


def stored_inputs(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A warehouse holding the parsed index (one row per key) and the loaded companies."""
    wh = new_warehouse(spark, purpose)
    append_counted(wh, "raw_filing_index", index_rows(spark, folder), sort_by=schemas.RAW_FILING_INDEX_KEY)
    load_companies(wh, landed(spark, folder).company_entries)
    return wh


def first_text_load(spark: SparkSession, folder: str, downloaded_at=DEFAULT_DOWNLOADED_AT) -> Warehouse:
    """Run the filing text load once over an empty raw_filing; the warehouse it stored into."""
    wh = stored_inputs(spark, folder, "filings")
    load_filing_texts(wh, landed(spark, folder).filing_docs, downloaded_at)
    return wh


def filing_download_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored queue (nothing stored yet, so nothing dropped); the stored queue."""
    wh = stored_inputs(spark, folder, "queue")
    return rebuild_queue(wh)


def filing_documents_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return FL.fetch_documents(first_run_queue(spark, folder), landed(spark, folder).filing_docs)


def filing_records_build(spark: SparkSession, folder: str, downloaded_at=DEFAULT_DOWNLOADED_AT) -> DataFrame:
    return FL.queued_records(first_run_queue(spark, folder), landed(spark, folder).filing_docs, downloaded_at)


def filing_text_load(spark: SparkSession, folder: str, downloaded_at=DEFAULT_DOWNLOADED_AT) -> DataFrame:
    """The records the first text load appends to an empty raw_filing."""
    return first_text_load(spark, folder, downloaded_at).read("raw_filing")


def filing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    wh = first_text_load(spark, folder)
    return FL.filing_coverage(first_run_queue(spark, folder), wh.read("raw_filing"))


def filing_text_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return FL.filing_text_sizes(first_text_load(spark, folder).read("raw_filing"))


def latest_report_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return FL.latest_report_per_ticker(first_text_load(spark, folder).read("raw_filing"))


def stale_filers(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose latest stored 10-K, after one text load, is over 15 months behind the index's latest."""
    wh = first_text_load(spark, folder)
    return FL.stale_filers(wh.read("dim_cik"), wh.read("raw_filing_index"), wh.read("raw_filing"))


def filing_header_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return FL.filing_header_mismatch(filing_records_build(spark, folder))


def queue_accession_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return FL.queue_accession_conflicts(filing_records_build(spark, folder))


def filing_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    return FL.filing_fetch_failures(first_run_queue(spark, folder), landed(spark, folder).filing_docs)


def filings_refresh(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, downloaded_at=DEFAULT_DOWNLOADED_AT
) -> DataFrame:
    """The filings job, from empty tables; the stored filings."""
    return refresh_filings(new_warehouse(spark, "filings-refresh"), folder, as_of, downloaded_at)


def refresh_filings(
    wh: Warehouse, folder: str, as_of=DEFAULT_AS_OF, downloaded_at=DEFAULT_DOWNLOADED_AT
) -> DataFrame:
    """Companies, index load, queue over the stored index, text load, data tests."""
    inputs = landed(wh.spark, folder)
    load_companies(wh, inputs.company_entries, export_path=wh.path("exports/dim_cik"))
    load_filing_index(wh, inputs.index_pages, as_of)
    load = load_filing_texts(wh, inputs.filing_docs, downloaded_at)
    tables = {name: wh.read(name) for name in ("raw_filing_index", "raw_filing", "dim_cik")}
    report_checks(tables, [r for r in DECLARED_RULES if r.table in tables])
    if load.repeated_accessions:
        log.warning("%d accessions are stored under more than one ticker", load.repeated_accessions)
    return wh.read("raw_filing")


def data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The declared tests and key checks over stand-ins of every stored table."""
    inputs = landed(spark, folder)
    bars = landed_answers(inputs.price_bars)
    tables = {
        "raw_price": bars.select("ticker", "date", "open", "high", "low", "close", "volume"),
        "raw_filing_index": parse_master_index(inputs.index_pages),
        "dim_cik": flatten_company_entries(inputs.company_entries),
        "raw_filing": filing_records_build(spark, folder),
        "fct_ticker_data_quality": ticker_data_quality(bars, DEFAULT_AS_OF),
    }
    return report_checks(tables, DECLARED_RULES)


# Reference SQL (DuckDB) of the jobs above; tests compare each job with it.
_FILING_CTES = (SQL_INDEX, SQL_DIM_CIK, SQL_FILINGS)

FILING_DOWNLOAD_QUEUE_SQL = reference_sql(*_FILING_CTES, body="SELECT * FROM queue")

FILING_DOCUMENTS_FETCH_SQL = reference_sql(
    *_FILING_CTES,
    body="""
SELECT u.full_url, u.filename, t.body AS text
FROM (SELECT DISTINCT full_url, filename FROM queue) u LEFT JOIN good_text t ON u.filename = t.filename
""",
)

FILING_RECORDS_BUILD_SQL = reference_sql(
    *_FILING_CTES,
    body="SELECT ticker, cik, accession, form_type, filing_date, content, downloaded_at FROM records",
)

FILING_TEXT_LOAD_SQL = reference_sql(*_FILING_CTES, body="SELECT * FROM stored_filings")

FILING_COVERAGE_SQL = reference_sql(
    *_FILING_CTES,
    body="""
, marked AS (
  SELECT q.ticker, EXISTS (
    SELECT 1 FROM stored_filings s
    WHERE s.ticker = q.ticker AND s.form_type = q.form_type AND s.filing_date = q.date_filed) AS stored
  FROM queue q
)
SELECT ticker, count(*) AS queued, count(*) FILTER (WHERE stored) AS stored,
       count(*) - count(*) FILTER (WHERE stored) AS missing,
       CAST(count(*) FILTER (WHERE stored) AS DOUBLE) / count(*) AS coverage
FROM marked GROUP BY ticker
""",
)

FILING_TEXT_SIZES_SQL = reference_sql(
    *_FILING_CTES,
    body="""
SELECT form_type, CAST(year(filing_date) AS INTEGER) AS year, count(*) AS filings,
       CAST(sum(length(content)) AS BIGINT) AS total_chars, CAST(max(length(content)) AS INTEGER) AS max_chars,
       CAST(min(length(content)) AS INTEGER) AS min_chars
FROM stored_filings GROUP BY 1, 2
""",
)

LATEST_REPORT_PER_TICKER_SQL = reference_sql(
    *_FILING_CTES,
    body="""
SELECT ticker, form_type, accession, filing_date, CAST(length(content) AS INTEGER) AS content_chars
FROM stored_filings WHERE form_type IN ('10-K', '10-Q')
QUALIFY row_number() OVER (PARTITION BY ticker, form_type ORDER BY filing_date DESC, accession DESC) = 1
""",
)

STALE_FILERS_SQL = reference_sql(
    *_FILING_CTES,
    body="""
, companies AS (SELECT cik, min(title) AS title FROM dim_cik GROUP BY cik)
, stored AS (SELECT cik, max(filing_date) AS stored_latest FROM stored_filings WHERE form_type = '10-K' GROUP BY cik)
, indexed AS (
  SELECT k.cik, max(k.date_filed) AS indexed_latest,
         count(*) FILTER (WHERE s.stored_latest IS NULL OR k.date_filed > s.stored_latest) AS indexed_after_stored
  FROM idx_keyed k LEFT JOIN stored s ON k.cik = s.cik
  WHERE k.form_type = '10-K' AND k.cik IS NOT NULL GROUP BY k.cik
)
SELECT c.cik, c.title, i.indexed_latest AS indexed_latest_10k, s.stored_latest AS stored_latest_10k,
       i.indexed_after_stored
FROM companies c JOIN indexed i ON c.cik = i.cik LEFT JOIN stored s ON c.cik = s.cik
WHERE s.stored_latest IS NULL OR s.stored_latest < CAST(i.indexed_latest - INTERVAL 15 MONTH AS DATE)
""",
)

FILING_HEADER_MISMATCH_SQL = reference_sql(
    *_FILING_CTES,
    body=r"""
, h AS (
  SELECT accession, form_type,
         CASE WHEN contains(content, 'ACCESSION NUMBER:')
              THEN trim(regexp_extract(content, 'ACCESSION NUMBER:([^\n]*)', 1), E' \t') END AS header_accession,
         CASE WHEN contains(content, 'CONFORMED SUBMISSION TYPE:')
              THEN trim(regexp_extract(content, 'CONFORMED SUBMISSION TYPE:([^\n]*)', 1), E' \t') END AS header_form
  FROM (SELECT DISTINCT accession, form_type, content FROM records)
)
SELECT * FROM h
WHERE header_accession IS NULL OR header_form IS NULL OR header_accession <> accession OR header_form <> form_type
""",
)

QUEUE_ACCESSION_CONFLICTS_SQL = reference_sql(
    *_FILING_CTES,
    body="""
SELECT accession, count(*) AS records, list_sort(list(DISTINCT ticker)) AS tickers
FROM records GROUP BY accession HAVING count(*) > 1
""",
)

FILING_FETCH_FAILURES_SQL = reference_sql(
    *_FILING_CTES,
    body="""
, names AS (SELECT DISTINCT filename FROM queue WHERE filename NOT IN (SELECT filename FROM good_text))
, last_try AS (
  SELECT filename, http_status, fetched_at FROM filing_docs
  QUALIFY row_number() OVER (PARTITION BY filename ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT n.filename, (SELECT count(*) FROM filing_docs d WHERE d.filename = n.filename) AS attempts,
       l.http_status AS last_status, l.fetched_at AS last_attempt_at
FROM names n LEFT JOIN last_try l ON n.filename = l.filename
""",
)

FILINGS_REFRESH_SQL = reference_sql(
    SQL_INDEX,
    SQL_DIM_CIK,
    body=INDEX_LOAD_SQL_CTES
    + ", "
    + SQL_FILINGS.replace("FROM idx_keyed i JOIN dim_cik", "FROM loaded i JOIN dim_cik")
    + "\nSELECT * FROM stored_filings",
)

FILING_DOCS_STREAM_STORE_SQL = reference_sql(
    *_FILING_CTES,
    body="""
SELECT q.ticker, q.cik, replace(string_split(q.filename, '/')[-1], '.txt', '') AS accession, q.form_type,
       q.date_filed AS filing_date, d.body AS content, d.fetched_at AS downloaded_at
FROM queue q JOIN filing_docs d ON q.filename = d.filename
WHERE d.http_status = 200 AND d.body IS NOT NULL AND length(d.body) > 0
QUALIFY row_number() OVER (PARTITION BY q.ticker, accession ORDER BY d.fetched_at, d.fetch_id) = 1
""",
)

DATA_CHECKS_SQL = reference_sql(
    SQL_NORM,
    SQL_INDEX,
    SQL_DIM_CIK,
    SQL_FILINGS,
    body=quality_sql_ctes()
    + """
, flat AS (
  SELECT ticker, CASE WHEN cik_str IS NULL THEN NULL WHEN length(CAST(cik_str AS VARCHAR)) < 10
                      THEN lpad(CAST(cik_str AS VARCHAR), 10, '0') ELSE CAST(cik_str AS VARCHAR) END AS cik
  FROM company_entries
)
, raw_filing AS (SELECT * FROM records)
, checks AS (
  SELECT 'raw_price' AS "table", 'ticker' AS columns, 'not_null' AS "check", count(*) FILTER (WHERE ticker IS NULL) AS failures FROM norm
  UNION ALL SELECT 'raw_price', 'date', 'not_null', count(*) FILTER (WHERE date IS NULL) FROM norm
  UNION ALL SELECT 'raw_price', 'close', 'not_null', count(*) FILTER (WHERE close IS NULL) FROM norm
  UNION ALL SELECT 'raw_filing_index', 'cik', 'not_null', count(*) FILTER (WHERE cik IS NULL) FROM idx
  UNION ALL SELECT 'raw_filing_index', 'form_type', 'not_null', count(*) FILTER (WHERE form_type IS NULL) FROM idx
  UNION ALL SELECT 'raw_filing_index', 'date_filed', 'not_null', count(*) FILTER (WHERE date_filed IS NULL) FROM idx
  UNION ALL SELECT 'raw_filing_index', 'filename', 'not_null', count(*) FILTER (WHERE filename IS NULL) FROM idx
  UNION ALL SELECT 'raw_filing', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM raw_filing
  UNION ALL SELECT 'raw_filing', 'cik', 'not_null', count(*) FILTER (WHERE cik IS NULL) FROM raw_filing
  UNION ALL SELECT 'raw_filing', 'accession', 'not_null', count(*) FILTER (WHERE accession IS NULL) FROM raw_filing
  UNION ALL SELECT 'dim_cik', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM flat
  UNION ALL SELECT 'dim_cik', 'cik', 'not_null', count(*) FILTER (WHERE cik IS NULL) FROM flat
  UNION ALL SELECT 'fct_ticker_data_quality', 'ticker', 'not_null', count(*) FILTER (WHERE ticker IS NULL) FROM quality
  UNION ALL SELECT 'raw_filing', 'accession', 'unique', count(*) FROM (
    SELECT accession FROM raw_filing WHERE accession IS NOT NULL GROUP BY accession HAVING count(*) > 1)
  UNION ALL SELECT 'fct_ticker_data_quality', 'ticker', 'unique', count(*) FROM (
    SELECT ticker FROM quality WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) > 1)
  UNION ALL SELECT 'raw_price', 'ticker,date', 'key', count(*) FROM (
    SELECT ticker, date FROM norm WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'raw_filing_index', 'cik,form_type,date_filed,filename', 'key', count(*) FROM (
    SELECT cik, form_type, date_filed, filename FROM idx GROUP BY 1, 2, 3, 4 HAVING count(*) > 1)
  UNION ALL SELECT 'raw_filing', 'ticker,accession', 'key', count(*) FROM (
    SELECT ticker, accession FROM raw_filing WHERE ticker IS NOT NULL AND accession IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1)
)
SELECT "table", columns, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
""",
)

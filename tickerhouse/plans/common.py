"""Building blocks shared by the jobs: landed inputs, derived stored tables and defaults.

A job takes a Spark session and the folder holding the landed tables. Jobs
that store tables do so in a fresh warehouse under the cluster's
checkpoint folder (see :func:`tickerhouse.warehouse.new_warehouse`).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.operators.checks import run_checks
from tickerhouse.operators.keyed import one_per_key
from tickerhouse.operators.prices import normalize_price_bars
from tickerhouse.operators.reference_data import ticker_universe
from tickerhouse.sources.company_file import flatten_company_entries, loadable_entries
from tickerhouse.sources.landed import Landed
from tickerhouse.sources.master_index import parse_master_index

log = logging.getLogger("tickerhouse")

# Run day of the daily loads when a job is not given one.
DEFAULT_AS_OF = dt.date(2025, 1, 2)
DEFAULT_DOWNLOADED_AT = dt.datetime(2025, 1, 2, 0, 0, 0)


def landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(spark, folder)


def normalized_bars(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Every landed bar in the raw_price shape (repeats kept)."""
    return normalize_price_bars(landed(spark, folder).price_bars, keep=keep)


def price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized bars with a non-null close."""
    return normalized_bars(spark, folder).where(F.col("close").isNotNull())


def universe(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker universe of both listing files."""
    return ticker_universe(landed(spark, folder).symbol_listing)


def dim_cik_rows(spark: SparkSession, folder: str) -> DataFrame:
    """dim_cik as the company load stores it: entries with number and ticker, flattened."""
    return flatten_company_entries(loadable_entries(landed(spark, folder).company_entries))


def index_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed index rows of every document, one per key (cik, form_type, date_filed, filename)."""
    parsed = parse_master_index(landed(spark, folder).index_pages)
    return one_per_key(parsed, schemas.RAW_FILING_INDEX_KEY, first=["company_name"])


def report_checks(tables: dict, rules) -> DataFrame:
    """Run data checks once, log every failed one, and return all results, one row per rule."""
    checked = run_checks(tables, rules)
    rows = checked.collect()
    results = checked.sparkSession.createDataFrame(rows, checked.schema)
    for row in (row for row in rows if not row["passed"]):
        log.warning("data check failed: %s(%s) %s: %d", row["check"], row["columns"], row["table"], row["failures"])
    return results


# Reference SQL (DuckDB) over the landed tables, registered as views under
# their names. These CTEs are shared by the reference SQL of the jobs, which
# tests compare with the jobs' results.
SQL_NORM = """norm AS (
  SELECT ticker, CAST(bar_time AS DATE) AS date,
         CASE WHEN lower(CAST(open AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         volume, fetch_id, fetched_at
  FROM price_bars
),
points AS (SELECT ticker, date, close FROM norm WHERE close IS NOT NULL)"""

SQL_UNIVERSE = """universe AS (
  SELECT DISTINCT symbol FROM symbol_listing
  WHERE symbol IS NOT NULL AND NOT contains(lower(symbol), 'test')
)"""

SQL_DIM_CIK = """dim_cik AS (
  SELECT ticker,
         CASE WHEN length(CAST(cik_str AS VARCHAR)) < 10 THEN lpad(CAST(cik_str AS VARCHAR), 10, '0')
              ELSE CAST(cik_str AS VARCHAR) END AS cik,
         title
  FROM company_entries WHERE cik_str IS NOT NULL AND ticker IS NOT NULL
)"""

SQL_INDEX = r"""idx_docs AS (
  SELECT page_id, year AS doc_year, quarter AS doc_quarter, fetched_at, string_split(body, chr(10)) AS lines
  FROM index_pages WHERE http_status = 200 AND body IS NOT NULL
),
idx_all_lines AS (
  SELECT page_id, doc_year, doc_quarter, fetched_at,
         CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line
  FROM idx_docs
),
idx_header AS (
  SELECT page_id, min(line_no) AS header_no FROM idx_all_lines WHERE starts_with(line, 'CIK|') GROUP BY page_id
),
idx_lines AS (
  SELECT l.* FROM idx_all_lines l JOIN idx_header h ON l.page_id = h.page_id AND l.line_no > h.header_no
),
idx_fields AS (SELECT *, string_split(line, '|') AS f FROM idx_lines),
idx_dated AS (
  SELECT *,
         CASE WHEN len(f) <> 5 THEN NULL
              WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(f[4], '[0-9]{8}') THEN CAST(try_strptime(f[4], '%Y%m%d') AS DATE)
         END AS date_filed
  FROM idx_fields
),
idx_parsed AS (
  SELECT page_id, doc_year, doc_quarter, fetched_at, line_no,
         CASE WHEN length(f[1]) < 10 THEN lpad(f[1], 10, '0') ELSE f[1] END AS cik,
         f[2] AS company_name, f[3] AS form_type, date_filed, f[5] AS filename,
         CAST(year(date_filed) AS INTEGER) AS year, CAST(quarter(date_filed) AS INTEGER) AS quarter
  FROM idx_dated WHERE len(f) = 5 AND date_filed IS NOT NULL
),
idx AS (SELECT cik, company_name, form_type, date_filed, filename, year, quarter FROM idx_parsed),
idx_keyed AS (
  SELECT cik, min(company_name) AS company_name, form_type, date_filed, filename, min(year) AS year, min(quarter) AS quarter
  FROM idx GROUP BY cik, form_type, date_filed, filename
)"""

SQL_FILINGS = r"""queue AS (
  SELECT c.ticker, i.cik, i.form_type, i.date_filed, i.year, i.quarter, i.filename,
         'https://www.sec.gov/Archives/' || i.filename AS full_url
  FROM idx_keyed i JOIN dim_cik c ON i.cik = c.cik
  WHERE i.form_type IN ('10-K', '10-Q')
),
good_text AS (
  SELECT filename, fetch_id, body FROM filing_docs
  WHERE http_status = 200 AND body IS NOT NULL AND length(body) > 0
  QUALIFY row_number() OVER (PARTITION BY filename ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
records AS (
  SELECT q.ticker, q.cik, replace(string_split(q.filename, '/')[-1], '.txt', '') AS accession, q.form_type,
         q.date_filed AS filing_date, t.body AS content, TIMESTAMP '2025-01-02 00:00:00' AS downloaded_at,
         t.fetch_id
  FROM queue q JOIN good_text t ON q.filename = t.filename
),
stored_filings AS (
  SELECT ticker, cik, accession, form_type, filing_date, content, downloaded_at FROM records
  QUALIFY row_number() OVER (PARTITION BY ticker, accession ORDER BY form_type, filing_date, cik, fetch_id) = 1
)"""


def reference_sql(*ctes: str, body: str) -> str:
    """Join shared CTEs and a query body (which may add CTEs with a leading comma)."""
    return "WITH " + ",\n".join(ctes) + "\n" + body.strip() + "\n"

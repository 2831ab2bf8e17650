"""Filing-index jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.functions import timestamp_literal
from tickerhouse.operators import approx
from tickerhouse.operators import index as I
from tickerhouse.plans.common import DEFAULT_AS_OF, SQL_INDEX, index_rows, landed, reference_sql
from tickerhouse.plans.index import load_filing_index, lost_index_rows, replay_index_loads_in_one_pass
from tickerhouse.sinks.tables import append_counted, append_new
from tickerhouse.sources import master_index as M
from tickerhouse.warehouse import new_warehouse

# Cut time between the stored rows and the new batch of the keyed-append report.
KEYED_CUT = dt.datetime(2024, 10, 1)

# Days of the replayed daily index loads.
REPLAY_FIRST_DAY = dt.date(2024, 3, 1)
REPLAY_LAST_DAY = dt.date(2025, 1, 2)


def master_index_parse(spark: SparkSession, folder: str) -> DataFrame:
    return M.parse_master_index(landed(spark, folder).index_pages)


def index_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return M.index_parse_rejects(landed(spark, folder).index_pages)


def misdated_index_rows(spark: SparkSession, folder: str) -> DataFrame:
    return M.misdated_index_rows(landed(spark, folder).index_pages)


def latest_index_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return I.latest_quarter(M.parse_master_index(landed(spark, folder).index_pages))


def filing_form_counts(spark: SparkSession, folder: str) -> DataFrame:
    return I.filing_form_counts(index_rows(spark, folder))


def top_filers_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return I.top_filers_by_quarter(index_rows(spark, folder))


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return I.company_name_variants(M.parse_master_index(landed(spark, folder).index_pages))


def index_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    return I.index_fetch_status(landed(spark, folder).index_pages)


def approx_distinct_filers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_filers(M.parse_master_index(landed(spark, folder).index_pages))


def filing_index_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, from_year: int = 1994) -> DataFrame:
    """raw_filing_index after one load from an empty table."""
    wh = new_warehouse(spark, "index")
    load_filing_index(wh, landed(spark, folder).index_pages, as_of, from_year)
    return wh.read("raw_filing_index")


def index_rows_per_quarter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows the first index load inserts, per planned quarter of the documents they came from."""
    wh = new_warehouse(spark, "index-report")
    return load_filing_index(wh, landed(spark, folder).index_pages, as_of).per_quarter


def index_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """raw_filing_index after the daily index load of every day from 2024-03-01 through 2025-01-02."""
    wh = new_warehouse(spark, "index-replay")
    replay_index_loads_in_one_pass(wh, landed(spark, folder).index_pages, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    return wh.read("raw_filing_index")


def lost_index_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Document quarters whose rows the daily index loads of the replay period never stored."""
    pages = landed(spark, folder).index_pages
    wh = new_warehouse(spark, "index-lost")
    replay_index_loads_in_one_pass(wh, pages, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    return lost_index_rows(wh.read("raw_filing_index"), pages, REPLAY_LAST_DAY + dt.timedelta(days=1))


def keyed_new_rows(spark: SparkSession, folder: str, cut=KEYED_CUT) -> DataFrame:
    """Store the rows of documents fetched before ``cut``, then append those of later documents.

    The output is the appended rows: one per new non-null key.
    """
    pages = landed(spark, folder).index_pages
    wh = new_warehouse(spark, "keyed")
    earlier = M.parse_master_index(pages.where(F.col("fetched_at") < timestamp_literal(cut)))
    append_counted(wh, "raw_filing_index", earlier)
    later = M.parse_master_index(pages.where(F.col("fetched_at") >= timestamp_literal(cut)))
    added, _ = append_new(wh, "raw_filing_index", later, schemas.RAW_FILING_INDEX_KEY, first=["company_name"])
    return added


# Reference SQL (DuckDB) of the jobs above; tests compare each job with it.
MASTER_INDEX_PARSE_SQL = reference_sql(SQL_INDEX, body="SELECT * FROM idx")

INDEX_PARSE_REJECTS_SQL = reference_sql(
    SQL_INDEX,
    body="""
SELECT d.page_id, CAST(NULL AS INTEGER) AS line_no, CAST(NULL AS VARCHAR) AS line, 'no_header' AS reason
FROM idx_docs d WHERE d.page_id NOT IN (SELECT page_id FROM idx_header)
UNION ALL
SELECT page_id, line_no, line, CASE WHEN len(f) <> 5 THEN 'field_count' ELSE 'bad_date' END AS reason
FROM idx_dated
WHERE line <> '' AND NOT regexp_full_match(line, '-+') AND date_filed IS NULL
""",
)

MISDATED_INDEX_ROWS_SQL = reference_sql(
    SQL_INDEX,
    body="""
SELECT page_id, doc_year, doc_quarter, cik, form_type, date_filed, filename FROM idx_parsed
WHERE year <> doc_year OR quarter <> doc_quarter
""",
)

LATEST_INDEX_QUARTER_SQL = reference_sql(
    SQL_INDEX,
    body="""
SELECT (SELECT year FROM idx ORDER BY year DESC, quarter DESC LIMIT 1) AS year,
       (SELECT quarter FROM idx ORDER BY year DESC, quarter DESC LIMIT 1) AS quarter
""",
)

FILING_FORM_COUNTS_SQL = reference_sql(
    SQL_INDEX,
    body="""
SELECT year, quarter, form_type, count(*) AS filings, count(DISTINCT cik) AS companies
FROM idx_keyed GROUP BY year, quarter, form_type
""",
)

TOP_FILERS_BY_QUARTER_SQL = reference_sql(
    SQL_INDEX,
    body="""
, per AS (SELECT year, quarter, cik, count(DISTINCT filename) AS filings FROM idx_keyed GROUP BY year, quarter, cik)
SELECT year, quarter, CAST(rank AS INTEGER) AS rank, cik, filings FROM (
  SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY filings DESC, cik) AS rank FROM per
) WHERE rank <= 5
""",
)

COMPANY_NAME_VARIANTS_SQL = reference_sql(
    SQL_INDEX,
    body="""
SELECT cik, count(DISTINCT company_name) AS name_count, list_sort(list(DISTINCT company_name)) AS names
FROM idx GROUP BY cik HAVING count(DISTINCT company_name) >= 2
""",
)

INDEX_FETCH_STATUS_SQL = r"""
WITH d AS (
  SELECT *, http_status = 200 AND body IS NOT NULL AND regexp_matches(body, '(^|\n)CIK\|') AS has_header FROM index_pages
),
pages AS (SELECT year, quarter, page_no, count(*) AS n FROM index_pages GROUP BY year, quarter, page_no)
SELECT d.year, d.quarter, count(*) AS documents,
       count(*) FILTER (WHERE http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(has_header, false)) AS headerless,
       count(*) FILTER (WHERE has_header) AS parsed,
       (SELECT count(*) FROM pages p WHERE p.year = d.year AND p.quarter = d.quarter) AS pages,
       (SELECT count(*) FROM pages p WHERE p.year = d.year AND p.quarter = d.quarter AND p.n > 1) AS refetched
FROM d GROUP BY d.year, d.quarter
"""

INDEX_LOAD_SQL_CTES = """
, planned AS (
  SELECT * FROM idx_parsed
  WHERE fetched_at < TIMESTAMP '2025-01-02 00:00:00' AND doc_year * 4 + doc_quarter - 1 BETWEEN 1994 * 4 AND 2025 * 4
)
, loaded AS (
  SELECT * FROM planned
  QUALIFY row_number() OVER (PARTITION BY cik, form_type, date_filed, filename
                             ORDER BY doc_year, doc_quarter, fetched_at, page_id, line_no) = 1
)
"""

FILING_INDEX_LOAD_SQL = reference_sql(
    SQL_INDEX,
    body=INDEX_LOAD_SQL_CTES
    + "SELECT cik, company_name, form_type, date_filed, filename, year, quarter FROM loaded",
)

INDEX_ROWS_PER_QUARTER_SQL = reference_sql(
    SQL_INDEX,
    body=INDEX_LOAD_SQL_CTES + "SELECT doc_year AS year, doc_quarter AS quarter, count(*) AS inserted FROM loaded GROUP BY 1, 2",
)

KEYED_NEW_ROWS_SQL = reference_sql(
    SQL_INDEX,
    body="""
, e AS (SELECT DISTINCT cik, form_type, date_filed, filename FROM idx_parsed WHERE fetched_at < TIMESTAMP '2024-10-01 00:00:00')
, b AS (SELECT * FROM idx_parsed WHERE fetched_at >= TIMESTAMP '2024-10-01 00:00:00')
SELECT b.cik, min(b.company_name) AS company_name, b.form_type, b.date_filed, b.filename, min(b.year) AS year,
       min(b.quarter) AS quarter
FROM b LEFT JOIN e ON b.cik = e.cik AND b.form_type = e.form_type AND b.date_filed = e.date_filed AND b.filename = e.filename
WHERE e.cik IS NULL
GROUP BY b.cik, b.form_type, b.date_filed, b.filename
""",
)

INDEX_PAGES_STREAM_PARSE_SQL = reference_sql(
    SQL_INDEX,
    body="""
SELECT cik, company_name, form_type, date_filed, filename, year, quarter FROM idx_parsed
QUALIFY row_number() OVER (PARTITION BY cik, form_type, date_filed, filename ORDER BY fetched_at, page_id, line_no) = 1
""",
)

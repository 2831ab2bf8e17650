"""Price and quality jobs over a folder of landed tables.

Every job takes ``(spark, folder)`` and returns a DataFrame; loads write
their tables to a fresh warehouse and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.operators import approx
from tickerhouse.operators import prices as P
from tickerhouse.operators import quality as Q
from tickerhouse.operators.checks import Rule
from tickerhouse.plans.common import (
    DEFAULT_AS_OF,
    SQL_NORM,
    SQL_UNIVERSE,
    landed,
    normalized_bars,
    price_points,
    reference_sql,
    report_checks,
    universe,
)
from tickerhouse.plans.prices import landed_answers, load_prices, replay_price_loads_in_one_pass
from tickerhouse.plans.reference import build_universe, fetch_universe
from tickerhouse.sinks.tables import replace_table
from tickerhouse.warehouse import Warehouse, new_warehouse

# Cut time of the stored-table stand-in used by the watermark report.
WATERMARK_CUT = dt.datetime(2024, 11, 1)

# Earlier report day compared by the change report.
EARLIER_AS_OF = dt.date(2024, 12, 2)

# First run day of the replayed daily loads.
REPLAY_START = dt.date(2024, 9, 2)


def store_quality_report(wh: Warehouse, prices: DataFrame, as_of) -> DataFrame:
    """Replace ``fct_ticker_data_quality`` and test ticker not null and unique on it."""
    replace_table(wh, "fct_ticker_data_quality", Q.ticker_data_quality(prices, as_of))
    stored = wh.read("fct_ticker_data_quality")
    report_checks(
        {"fct_ticker_data_quality": stored},
        [
            Rule("fct_ticker_data_quality", ("ticker",), "not_null"),
            Rule("fct_ticker_data_quality", ("ticker",), "unique"),
        ],
    )
    return stored


def ticker_data_quality(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 14-column quality report of every landed bar, stored as ``fct_ticker_data_quality``."""
    wh = new_warehouse(spark, "quality")
    return store_quality_report(wh, normalized_bars(spark, folder), as_of)


def price_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.price_profile(normalized_bars(spark, folder))


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.calendar_gaps(normalized_bars(spark, folder))


def gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.gap_stats(normalized_bars(spark, folder))


def day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Q.day_coverage(normalized_bars(spark, folder))


def stale_tickers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.stale_tickers(Q.ticker_data_quality(normalized_bars(spark, folder), as_of))


def quality_by_listing(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    report = Q.ticker_data_quality(normalized_bars(spark, folder), as_of)
    return Q.quality_by_listing(report, landed(spark, folder).symbol_listing)


def quality_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report of 2024-12-02 over answers that had arrived by then, against today's over all answers."""
    bars = normalized_bars(spark, folder, keep=("fetched_at",))
    before = Q.ticker_data_quality(P.fetched_before(bars, EARLIER_AS_OF), EARLIER_AS_OF)
    after = Q.ticker_data_quality(bars, DEFAULT_AS_OF)
    return Q.quality_report_changes(before, after)


def price_bar_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return normalized_bars(spark, folder)


def price_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Watermarks of the bars stored by 2024-11-01: the answers that had arrived by then."""
    stored = P.fetched_before(normalized_bars(spark, folder, keep=("fetched_at",)), WATERMARK_CUT)
    return P.price_watermarks(stored)


def price_fetch_plan(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The plan of every universe ticker against the bars that had arrived before ``as_of``."""
    stored = P.fetched_before(normalized_bars(spark, folder, keep=("fetched_at",)), as_of)
    return P.plan_price_fetch(P.active_tickers(universe(spark, folder)), P.price_watermarks(stored), as_of)


def price_bars_fetch(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Answer the first-run plan (every ticker full) from the landed answers."""
    tickers = P.active_tickers(universe(spark, folder))
    empty = spark.createDataFrame([], "ticker string, max_date date")
    plan = P.plan_price_fetch(tickers, empty, as_of)
    return P.answer_price_plan(plan, landed_answers(landed(spark, folder).price_bars), as_of)


def _first_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF):
    wh = new_warehouse(spark, "prices")
    build_universe(wh, landed(spark, folder).symbol_listing)
    load = load_prices(wh, wh.read("dim_ticker"), as_of, answers=landed_answers(landed(spark, folder).price_bars))
    return wh, load


def price_load_incremental(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored raw_price after one load from an empty table."""
    wh, _ = _first_load(spark, folder, as_of)
    return wh.read("raw_price")


def price_load_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, load = _first_load(spark, folder, as_of)
    return load.summary


def price_load_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, load = _first_load(spark, folder, as_of)
    return load.totals


def price_daily_replay(spark: SparkSession, folder: str, end=DEFAULT_AS_OF) -> DataFrame:
    """raw_price after the daily load of every weekday from 2024-09-02 through ``end``.

    The stored rows are worked out in one pass and appended run day by run
    day (see :func:`tickerhouse.plans.prices.replayed_price_rows`).
    """
    wh = new_warehouse(spark, "price-replay")
    build_universe(wh, landed(spark, folder).symbol_listing)
    replay_price_loads_in_one_pass(wh, wh.read("dim_ticker"), landed(spark, folder).price_bars, REPLAY_START, end)
    return wh.read("raw_price")


def market_data_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily market job, from empty tables; the stored quality report."""
    return refresh_market_data(new_warehouse(spark, "market"), folder, as_of)


def refresh_market_data(wh: Warehouse, folder: str, as_of=DEFAULT_AS_OF, listing_fetcher=None) -> DataFrame:
    """Universe, price load, quality report over stored prices, data tests.

    ``listing_fetcher``, a callable from a URL to (status, text), gets the exchange listings from the exchanges
    instead of the landed ones; if it fails, the job goes on with the stored universe.
    """
    spark = wh.spark
    if listing_fetcher is None:
        build_universe(wh, landed(spark, folder).symbol_listing, seed_path=wh.path("seeds/dim_ticker"))
    else:
        fetch_universe(wh, listing_fetcher, seed_path=wh.path("seeds/dim_ticker"))
    load_prices(wh, wh.read("dim_ticker"), as_of, answers=landed_answers(landed(spark, folder).price_bars))
    report = store_quality_report(wh, wh.read("raw_price"), as_of)
    report_checks(
        {"raw_price": wh.read("raw_price"), "fct_ticker_data_quality": report},
        [
            Rule("raw_price", ("ticker",), "not_null"),
            Rule("raw_price", ("date",), "not_null"),
            Rule("raw_price", ("close",), "not_null"),
            Rule("raw_price", ("ticker", "date"), "key"),
        ],
    )
    return report


def price_bar_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return P.price_bar_rejects(landed(spark, folder).price_bars)


def conflicting_price_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.conflicting_price_dates(price_points(spark, folder))


def price_history_holes(spark: SparkSession, folder: str) -> DataFrame:
    return P.price_history_holes(price_points(spark, folder))


def late_bars(spark: SparkSession, folder: str) -> DataFrame:
    bars = normalized_bars(spark, folder, keep=("fetch_id", "fetched_at"))
    return P.late_bars(bars, landed(spark, folder).price_fetches)


def split_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return P.split_restatements(normalized_bars(spark, folder, keep=("fetch_id", "fetched_at")))


def price_bars_outside_request(spark: SparkSession, folder: str) -> DataFrame:
    bars = normalized_bars(spark, folder, keep=("fetch_id", "fetched_at"))
    return P.price_bars_outside_request(bars, landed(spark, folder).price_fetches)


def price_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    return P.price_fetch_failures(landed(spark, folder).price_fetches)


def unlisted_price_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return P.unlisted_price_tickers(landed(spark, folder).price_bars, universe(spark, folder))


def price_bars_merge_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed answer into an empty current-price table; the merged table."""
    wh = new_warehouse(spark, "merge")
    merge_into_current(wh, landed_answers(landed(spark, folder).price_bars))
    return wh.read("current_price").drop("fetched_at")


def merge_into_current(wh: Warehouse, answers: DataFrame) -> int:
    """Upsert answers into the current-price table; later answers replace stored bars.

    The merged table is written as a new version, so a failed merge leaves the old table.
    """
    return replace_table(wh, "current_price", P.merge_latest(wh.read("current_price", missing_ok=True), answers))


def approx_daily_active_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_tickers(price_points(spark, folder))


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_close_quantiles(price_points(spark, folder))


# Reference SQL (DuckDB) of the jobs above; tests compare each job with it.
_QUALITY_BODY = """
, q_base AS (SELECT ticker, date, close FROM {points})
, q_prof AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n,
         count(*) FILTER (WHERE close <= 1e-5) AS num_zero_close, stddev_samp(close) AS sd,
         count(DISTINCT date) AS u
  FROM q_base GROUP BY ticker
)
, q_seq AS (
  SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date, close) AS next_date
  FROM (SELECT DISTINCT ticker, date, close FROM q_base)
)
, q_gaps AS (
  SELECT ticker, max(datediff('day', date, next_date) - 1) AS largest,
         count(*) FILTER (WHERE datediff('day', date, next_date) - 1 > 3) AS gt3,
         count(*) FILTER (WHERE datediff('day', date, next_date) - 1 > 5) AS gt5
  FROM q_seq WHERE next_date IS NOT NULL GROUP BY ticker
)
, {name} AS (
  SELECT p.ticker, p.first_date, p.last_date,
         CAST(datediff('day', p.first_date, p.last_date) + 1 AS INTEGER) AS data_duration_days,
         CAST(p.n AS BIGINT) AS num_data_points,
         ((2000 * p.n + datediff('day', p.first_date, p.last_date) + 1)
            // (2 * (datediff('day', p.first_date, p.last_date) + 1))) / 1000.0 AS completeness_ratio,
         CAST(g.largest AS INTEGER) AS largest_gap_days,
         CAST(g.gt3 AS BIGINT) AS num_gaps_gt_3_days, CAST(g.gt5 AS BIGINT) AS num_gaps_gt_5_days,
         round(p.sd, 5) AS std_close, CAST(p.num_zero_close AS BIGINT) AS num_zero_close,
         ((2000 * p.u + datediff('day', p.first_date, p.last_date) + 1)
            // (2 * (datediff('day', p.first_date, p.last_date) + 1))) / 1000.0 AS weekday_coverage,
         p.last_date >= CAST(DATE '{as_of}' - INTERVAL 1 DAY AS DATE) AS has_recent_data,
         CAST(p.n - p.u AS BIGINT) AS num_duplicate_dates
  FROM q_prof p LEFT JOIN q_gaps g ON p.ticker = g.ticker
)
"""


def quality_sql_ctes(points: str = "points", as_of: str = "2025-01-02", name: str = "quality") -> str:
    """CTEs computing the quality report of ``points`` as ``name`` (SQL text)."""
    return _QUALITY_BODY.format(points=points, as_of=as_of, name=name)


_ANSWERS = """
, answers AS (
  SELECT n.ticker, n.date, n.open, n.high, n.low, n.close, n.volume
  FROM norm n JOIN universe u ON n.ticker = u.symbol
  WHERE n.fetched_at < TIMESTAMP '2025-01-02 00:00:00' AND n.date <= DATE '2025-01-01'
  QUALIFY row_number() OVER (PARTITION BY n.ticker, n.date ORDER BY n.fetched_at DESC, n.fetch_id DESC) = 1
)
"""

TICKER_DATA_QUALITY_SQL = reference_sql(SQL_NORM, body=quality_sql_ctes() + "SELECT * FROM quality")

PRICE_PROFILE_SQL = reference_sql(
    SQL_NORM,
    body="""
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS num_data_points,
       count(*) FILTER (WHERE close <= 1e-5) AS num_zero_close, stddev_samp(close) AS std_close,
       count(*) - count(DISTINCT date) AS num_duplicate_dates
FROM points GROUP BY ticker
""",
)

CALENDAR_GAPS_SQL = reference_sql(
    SQL_NORM,
    body="""
, s AS (
  SELECT ticker, date, close, lead(date) OVER (PARTITION BY ticker ORDER BY date, close) AS next_date
  FROM (SELECT DISTINCT ticker, date, close FROM points)
)
SELECT ticker, date, close, next_date, CAST(datediff('day', date, next_date) - 1 AS INTEGER) AS gap_days
FROM s WHERE next_date IS NOT NULL
""",
)

GAP_STATS_SQL = reference_sql(
    SQL_NORM,
    body="""
, s AS (
  SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date, close) AS next_date
  FROM (SELECT DISTINCT ticker, date, close FROM points)
)
SELECT ticker, CAST(max(datediff('day', date, next_date) - 1) AS INTEGER) AS largest_gap_days,
       count(*) FILTER (WHERE datediff('day', date, next_date) - 1 > 3) AS num_gaps_gt_3_days,
       count(*) FILTER (WHERE datediff('day', date, next_date) - 1 > 5) AS num_gaps_gt_5_days
FROM s WHERE next_date IS NOT NULL GROUP BY ticker
""",
)

DAY_COVERAGE_SQL = reference_sql(
    SQL_NORM,
    body="""
SELECT ticker, count(DISTINCT date) AS num_unique_days,
       count(*) FILTER (WHERE isodow(date) <= 5) AS num_weekdays
FROM (SELECT DISTINCT ticker, date, close FROM points) GROUP BY ticker
""",
)

STALE_TICKERS_SQL = reference_sql(
    SQL_NORM,
    body=quality_sql_ctes()
    + """
SELECT ticker, NOT has_recent_data AS stale, coalesce(num_gaps_gt_5_days, 0) > 0 AS gappy,
       num_duplicate_dates > 0 AS duplicated, largest_gap_days, last_date
FROM quality
WHERE NOT has_recent_data OR coalesce(num_gaps_gt_5_days, 0) > 0 OR num_duplicate_dates > 0
""",
)

QUALITY_BY_LISTING_SQL = reference_sql(
    SQL_NORM,
    body=quality_sql_ctes()
    + """
, listed AS (SELECT DISTINCT listing, symbol FROM symbol_listing WHERE symbol IS NOT NULL)
SELECT l.listing, count(*) AS tickers, count(*) FILTER (WHERE q.has_recent_data) AS recent,
       count(*) FILTER (WHERE q.num_duplicate_dates > 0) AS with_duplicates,
       avg(q.completeness_ratio) AS avg_completeness, max(q.largest_gap_days) AS max_gap
FROM quality q LEFT JOIN listed l ON q.ticker = l.symbol
GROUP BY l.listing
""",
)

QUALITY_REPORT_CHANGES_SQL = reference_sql(
    SQL_NORM,
    body="""
, points_before AS (
  SELECT ticker, date, close FROM norm WHERE close IS NOT NULL AND fetched_at < TIMESTAMP '2024-12-02 00:00:00'
)
"""
    + quality_sql_ctes("points_before", "2024-12-02", "qa").replace("q_", "qa_")
    + quality_sql_ctes("points", "2025-01-02", "qb").replace("q_", "qb_")
    + """
SELECT coalesce(a.ticker, b.ticker) AS ticker,
       CASE WHEN a.ticker IS NULL THEN 'new' WHEN b.ticker IS NULL THEN 'gone' ELSE 'changed' END AS change,
       a.has_recent_data AS recent_before, b.has_recent_data AS recent_after,
       a.num_duplicate_dates AS duplicates_before, b.num_duplicate_dates AS duplicates_after
FROM qa a FULL JOIN qb b ON a.ticker = b.ticker
WHERE a.ticker IS NULL OR b.ticker IS NULL
   OR a.has_recent_data <> b.has_recent_data
   OR coalesce(a.num_gaps_gt_5_days, 0) <> coalesce(b.num_gaps_gt_5_days, 0)
   OR a.num_duplicate_dates <> b.num_duplicate_dates
""",
)

PRICE_BAR_NORMALIZE_SQL = reference_sql(
    SQL_NORM, body="SELECT ticker, date, open, high, low, close, volume FROM norm"
)

PRICE_WATERMARKS_SQL = reference_sql(
    SQL_NORM,
    body="""
SELECT ticker, max(date) AS max_date FROM norm
WHERE fetched_at < TIMESTAMP '2024-11-01 00:00:00' GROUP BY ticker
""",
)

PRICE_FETCH_PLAN_SQL = reference_sql(
    SQL_NORM,
    SQL_UNIVERSE,
    body="""
, wm AS (SELECT ticker, max(date) AS m FROM norm WHERE fetched_at < TIMESTAMP '2025-01-02 00:00:00' GROUP BY ticker)
SELECT u.symbol AS ticker,
       CASE WHEN wm.m IS NULL THEN 'full' WHEN wm.m < DATE '2025-01-01' THEN 'incremental' ELSE 'up_to_date' END AS action,
       CASE WHEN wm.m < DATE '2025-01-01' THEN CAST(wm.m + INTERVAL 1 DAY AS DATE) END AS range_start,
       CASE WHEN wm.m IS NULL OR wm.m < DATE '2025-01-01' THEN DATE '2025-01-01' END AS range_end
FROM universe u LEFT JOIN wm ON u.symbol = wm.ticker
""",
)

PRICE_BARS_FETCH_SQL = reference_sql(SQL_NORM, SQL_UNIVERSE, body=_ANSWERS + "SELECT * FROM answers")

PRICE_LOAD_INCREMENTAL_SQL = PRICE_BARS_FETCH_SQL

PRICE_LOAD_SUMMARY_SQL = reference_sql(
    SQL_NORM,
    SQL_UNIVERSE,
    body=_ANSWERS
    + """
, per AS (SELECT ticker, count(*) AS inserted, min(date) AS first_date, max(date) AS last_date FROM answers GROUP BY ticker)
SELECT u.symbol AS ticker, coalesce(per.inserted, 0) AS inserted, per.first_date, per.last_date,
       coalesce(per.inserted, 0) = 0 AS skipped
FROM universe u LEFT JOIN per ON u.symbol = per.ticker
""",
)

PRICE_LOAD_TOTALS_SQL = reference_sql(
    SQL_NORM,
    SQL_UNIVERSE,
    body=_ANSWERS
    + """
, per AS (SELECT ticker, count(*) AS inserted FROM answers GROUP BY ticker)
, s AS (SELECT u.symbol AS ticker, coalesce(per.inserted, 0) AS inserted FROM universe u LEFT JOIN per ON u.symbol = per.ticker)
SELECT count(*) AS tickers, CAST(sum(inserted) AS BIGINT) AS total_inserted,
       count(*) FILTER (WHERE inserted = 0) AS skipped_count,
       coalesce((SELECT list(ticker ORDER BY ticker) FROM (SELECT ticker FROM s WHERE inserted = 0 ORDER BY ticker LIMIT 10)),
                CAST([] AS VARCHAR[])) AS first_skipped
FROM s
""",
)

MARKET_DATA_REFRESH_SQL = reference_sql(
    SQL_NORM,
    SQL_UNIVERSE,
    body=_ANSWERS
    + ", stored_points AS (SELECT ticker, date, close FROM answers WHERE close IS NOT NULL)\n"
    + quality_sql_ctes("stored_points")
    + "SELECT * FROM quality",
)

PRICE_BAR_REJECTS_SQL = """
WITH b AS (SELECT *, CAST(bar_time AS DATE) AS date FROM price_bars)
SELECT ticker, date, fetch_id, reasons FROM (
  SELECT ticker, date, fetch_id,
         list_filter([
           CASE WHEN close IS NULL OR lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') THEN 'null_close' END,
           CASE WHEN close IS NOT NULL AND NOT lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') AND close <= 0 THEN 'nonpositive_close' END,
           CASE WHEN lower(CAST(open AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') THEN 'nan_price' END,
           CASE WHEN isodow(date) >= 6 THEN 'weekend' END,
           CASE WHEN NOT lower(CAST(high AS VARCHAR)) IN ('nan', '-nan') AND NOT lower(CAST(low AS VARCHAR)) IN ('nan', '-nan') AND high < low THEN 'high_below_low' END,
           CASE WHEN volume IS NULL THEN 'null_volume' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM b
) WHERE len(reasons) > 0
"""

CONFLICTING_PRICE_DATES_SQL = reference_sql(
    SQL_NORM,
    body="""
SELECT ticker, date, count(DISTINCT close) AS versions, min(close) AS min_close, max(close) AS max_close,
       count(*) AS rows
FROM points GROUP BY ticker, date HAVING count(DISTINCT close) > 1
""",
)

PRICE_HISTORY_HOLES_SQL = reference_sql(
    SQL_NORM,
    body="""
, d AS (SELECT DISTINCT ticker, date FROM points)
, span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM d GROUP BY ticker)
, cal AS (
  SELECT s.ticker, CAST(g.day AS DATE) AS day
  FROM span s, LATERAL generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(day)
)
, holes AS (
  SELECT c.ticker, c.day FROM cal c LEFT JOIN d ON c.ticker = d.ticker AND c.day = d.date
  WHERE d.date IS NULL AND isodow(c.day) <= 5
)
, present_before AS (
  SELECT h.ticker, h.day, (SELECT max(date) FROM d WHERE d.ticker = h.ticker AND d.date < h.day) AS run_id
  FROM holes h
)
SELECT ticker, min(day) AS hole_start, max(day) AS hole_end, CAST(count(*) AS INTEGER) AS weekdays
FROM present_before GROUP BY ticker, run_id
""",
)

LATE_BARS_SQL = reference_sql(
    SQL_NORM,
    body="""
, inc AS (
  SELECT n.ticker, n.date, min(n.fetched_at) AS first_seen
  FROM norm n JOIN price_fetches f ON n.fetch_id = f.fetch_id
  WHERE f.range_start IS NOT NULL GROUP BY n.ticker, n.date
)
, delays AS (
  SELECT ticker, date, first_seen,
         (SELECT CAST(count(*) AS INTEGER) FROM generate_series(date + INTERVAL 1 DAY, CAST(first_seen AS DATE), INTERVAL 1 DAY) g(d)
          WHERE isodow(g.d) <= 5) AS delay_weekdays
  FROM inc
)
SELECT * FROM delays WHERE delay_weekdays > 1
""",
)

SPLIT_RESTATEMENTS_SQL = """
WITH b AS (
  SELECT ticker, CAST(bar_time AS DATE) AS date, close, fetch_id, fetched_at FROM price_bars
  WHERE close IS NOT NULL AND NOT lower(CAST(close AS VARCHAR)) IN ('nan', '-nan') AND close > 0
),
firsts AS (
  SELECT ticker, date, close FROM b
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id DESC) = 1
),
lasts AS (
  SELECT ticker, date, close FROM b
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
r AS (
  SELECT f.ticker, f.date, f.close / l.close AS ratio FROM firsts f JOIN lasts l ON f.ticker = l.ticker AND f.date = l.date
),
out AS (SELECT * FROM r WHERE ratio < 0.99 OR ratio > 1.01),
ranked AS (
  SELECT ticker, date, ratio, row_number() OVER (PARTITION BY ticker ORDER BY ratio) AS k,
         count(*) OVER (PARTITION BY ticker) AS m
  FROM out
)
SELECT ticker, max(m) AS restated_dates, max(ratio) FILTER (WHERE k = (m + 1) // 2) AS median_ratio,
       max(date) AS last_restated_date
FROM ranked GROUP BY ticker HAVING max(m) >= 20
"""

PRICE_BARS_OUTSIDE_REQUEST_SQL = reference_sql(
    SQL_NORM,
    body="""
SELECT n.fetch_id, n.ticker, n.date, f.range_start, f.range_end, n.close
FROM norm n JOIN price_fetches f ON n.fetch_id = f.fetch_id
WHERE n.date > f.range_end OR (f.range_start IS NOT NULL AND n.date < f.range_start)
""",
)

PRICE_FETCH_FAILURES_SQL = """
WITH last_fail AS (
  SELECT ticker, fetched_at, status, message FROM price_fetches WHERE status <> 'ok'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
counts AS (
  SELECT ticker, count(*) AS requests, count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'empty') AS empty, count(*) FILTER (WHERE status = 'error') AS errors,
         count(*) FILTER (WHERE status = 'missing_columns') AS missing_columns
  FROM price_fetches GROUP BY ticker
)
SELECT c.*, l.fetched_at AS last_failure_at, l.status AS last_failure_status, l.message AS last_failure_message
FROM counts c LEFT JOIN last_fail l ON c.ticker = l.ticker
"""

UNLISTED_PRICE_TICKERS_SQL = reference_sql(
    SQL_UNIVERSE,
    body="""
SELECT ticker, count(*) AS bars, max(CAST(bar_time AS DATE)) AS last_date
FROM price_bars WHERE ticker NOT IN (SELECT symbol FROM universe) GROUP BY ticker
""",
)

PRICE_BARS_MERGE_LATEST_SQL = reference_sql(
    SQL_NORM,
    body="""
SELECT ticker, date, open, high, low, close, volume, fetch_id FROM norm
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
""",
)

PRICE_BARS_STREAM_STORE_SQL = reference_sql(
    SQL_NORM,
    body="""
SELECT ticker, date, open, high, low, close, volume FROM norm
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1
""",
)

FETCH_STATUS_BY_HOUR_SQL = """
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS hour_start, status, count(*) AS requests,
       count(DISTINCT ticker) AS tickers
FROM price_fetches GROUP BY 1, 2
"""

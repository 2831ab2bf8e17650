"""Jobs over a folder of landed tables that watch the price history's quality from load to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.operators.bad_ticks import judged_closes
from tickerhouse.operators.dependencies import column_dependencies as dependencies
from tickerhouse.operators.drift import load_sketches, value_drift
from tickerhouse.operators.trading_days import trading_calendar
from tickerhouse.operators.trading_days import trading_day_coverage as coverage
from tickerhouse.plans.common import SQL_NORM, landed, price_points, reference_sql
from tickerhouse.plans.prices import landed_answers
from tickerhouse.plans.quality_history import update_quality
from tickerhouse.sinks.tables import append_new, replace_table
from tickerhouse.sources.master_index import parse_master_index
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir, new_warehouse


def quality_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report's row of each ticker after each load that brought it prices."""
    wh = new_warehouse(spark, "quality-history")
    update_quality(wh, landed_answers(landed(spark, folder).price_bars))
    return wh.read("quality_history")


def trading_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's completeness in real trading days; the days are stored as ``trading_day``."""
    wh = new_warehouse(spark, "trading-days")
    ensure_checkpoint_dir(spark)
    prices = price_points(spark, folder)
    calendar = trading_calendar(prices).checkpoint(eager=True)
    replace_table(wh, "trading_day", calendar.where("is_trading_day"))
    return coverage(prices, calendar)


def update_load_sketches(wh: Warehouse, bars: DataFrame) -> None:
    """Store a summary of each new load's values in ``load_sketch``. Loads up to the latest one stored are passed over."""
    done = wh.read("load_sketch", missing_ok=True).agg(F.max("load_date")).first()[0]
    new = bars if done is None else bars.where(F.to_date("fetched_at") > F.lit(done))
    append_new(wh, "load_sketch", load_sketches(new), ("load_date", "column_name"), unique=True)


def load_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each load's prices and volumes are distributed unlike those of all earlier loads."""
    wh = new_warehouse(spark, "load-drift")
    update_load_sketches(wh, landed(spark, folder).price_bars)
    return value_drift(wh.read("load_sketch"))


def clean_price_history(wh: Warehouse, prices: DataFrame) -> DataFrame:
    """Store ``prices`` without bad ticks as ``clean_price``; return the bad ticks with the medians that they were judged by."""
    ensure_checkpoint_dir(wh.spark)
    judged = judged_closes(prices).checkpoint(eager=True)
    replace_table(wh, "clean_price", judged.where("NOT is_bad_tick"))
    return judged.where("is_bad_tick").select("ticker", "date", "close", "median_close", "spread")


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the landed tables and the parsed index identify rows or determine other columns."""
    inputs = landed(spark, folder)
    tables = {name: getattr(inputs, name) for name in ("symbol_listing", "company_entries", "price_fetches", "corporate_actions")}
    ensure_checkpoint_dir(spark)
    tables["raw_filing_index"] = parse_master_index(inputs.index_pages).checkpoint(eager=True)
    found = [(name, ",".join(some), what) for name, df in tables.items() for some, what in dependencies(df)]
    return spark.createDataFrame(found, "table_name string, columns string, determines string")


# Reference SQL (DuckDB) of the trading-day job; tests compare the job with it.
TRADING_DAY_COVERAGE_SQL = reference_sql(
    SQL_NORM,
    body="""
, days AS (SELECT DISTINCT ticker, date FROM points)
, spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM days GROUP BY ticker)
, priced AS (SELECT date, count(*) AS n FROM days WHERE isodow(date) < 6 GROUP BY date)
, trading AS (
  SELECT date FROM priced p WHERE 2 * n >= (SELECT count(*) FROM spans s WHERE p.date BETWEEN s.first_date AND s.last_date)
)
, expected AS (
  SELECT s.ticker, t.date, d.date IS NULL AS missing,
         count(d.date) OVER (PARTITION BY s.ticker ORDER BY t.date) AS present
  FROM spans s JOIN trading t ON t.date BETWEEN s.first_date AND s.last_date
  LEFT JOIN days d ON d.ticker = s.ticker AND d.date = t.date
)
, runs AS (SELECT ticker, present, count(*) FILTER (WHERE missing) AS n, count(*) AS days FROM expected GROUP BY ticker, present)
, counted AS (SELECT ticker, sum(days) AS days, sum(n) AS missing, max(n) AS longest FROM runs GROUP BY ticker)
SELECT s.*, CAST(coalesce(days, 0) AS BIGINT) AS trading_days, CAST(coalesce(missing, 0) AS BIGINT) AS missing_days,
       CASE WHEN days > 0 THEN (days - missing) / days END AS completeness, CAST(coalesce(longest, 0) AS BIGINT) AS longest_gap
FROM spans s LEFT JOIN counted c ON s.ticker = c.ticker
""",
)

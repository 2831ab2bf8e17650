"""Repair jobs over a folder of landed tables: each runs the daily loads first, then mends what they leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.plans.common import DEFAULT_AS_OF, landed
from tickerhouse.plans.index import replay_index_loads_in_one_pass
from tickerhouse.plans.index_jobs import REPLAY_FIRST_DAY, REPLAY_LAST_DAY
from tickerhouse.plans.price_jobs import REPLAY_START
from tickerhouse.plans.prices import store_replayed_prices
from tickerhouse.plans.reference import build_universe
from tickerhouse.plans.repair import backfill_index, repair_prices
from tickerhouse.warehouse import Warehouse, new_warehouse


def index_quarter_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The filings that the daily index loads lost and the backfill then stores."""
    wh = new_warehouse(spark, "index-backfill")
    pages = landed(spark, folder).index_pages
    replay_index_loads_in_one_pass(wh, pages, REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    return backfill_index(wh, pages).inserted


def price_history_repair(spark: SparkSession, folder: str, end=DEFAULT_AS_OF) -> DataFrame:
    """The bars that the daily price loads missed or stored without a close and the repair then stores."""
    wh = warehouse_after_daily_loads(spark, folder, end)
    return repair_prices(wh, landed(spark, folder).price_bars).repaired


def warehouse_after_daily_loads(spark: SparkSession, folder: str, end=DEFAULT_AS_OF) -> Warehouse:
    """A new warehouse whose ``raw_price`` is as the daily loads through ``end`` leave it."""
    wh = new_warehouse(spark, "price-repair")
    inputs = landed(spark, folder)
    build_universe(wh, inputs.symbol_listing)
    store_replayed_prices(wh, wh.read("dim_ticker"), inputs.price_bars, REPLAY_START, end)
    return wh

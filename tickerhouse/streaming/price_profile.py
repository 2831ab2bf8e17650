"""Keep each ticker's price profile current as vendor bars stream in.

Two streaming aggregations share the bar stream, each with its state in
Spark's state store under its own checkpoint:

* per ticker: first and last date, rows, near-zero closes and the sample
  deviation of close (all mergeable aggregates);
* per ticker: distinct dates, from a de-duplication on (ticker, date)
  followed by a count. The de-duplication state holds one entry per
  ticker and calendar day.

After each batch the updated groups are merged into the stored tables, so a
re-run batch writes the same values again. The profile is their join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.operators.quality import ZERO_CLOSE
from tickerhouse.plans.prices import landed_answers
from tickerhouse.sinks.tables import replace_table
from tickerhouse.sources.landed import landed_pattern
from tickerhouse.streaming.common import file_stream, run_available
from tickerhouse.warehouse import Warehouse, new_warehouse


def upsert(wh: Warehouse, name: str, updated: DataFrame, keys) -> None:
    """Replace the rows of ``updated``'s keys in table ``name`` and add new ones."""
    current = wh.read(name, missing_ok=True)
    kept = current.join(updated.select(*keys), list(keys), "left_anti")
    replace_table(wh, name, kept.unionByName(updated.select(*wh.schema(name).fieldNames())))


def start_profile(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, glob=None, files_per_batch=None):
    """Run both profile aggregations over every bar file available in ``source``."""
    bars = landed_answers(file_stream(spark, source, schemas.PRICE_BARS, glob=glob, files_per_batch=files_per_batch))
    points = bars.where(F.col("close").isNotNull()).select("ticker", "date", "close")
    rows = points.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("num_data_points"),
        F.count_if(F.col("close") <= ZERO_CLOSE).alias("num_zero_close"),
        F.stddev_samp("close").alias("std_close"),
    )
    days = points.dropDuplicates(["ticker", "date"]).groupBy("ticker").agg(F.count(F.lit(1)).alias("days"))
    run_available(
        rows.writeStream.outputMode("update").foreachBatch(
            lambda batch, _id: upsert(wh, "price_profile_rows", batch, ["ticker"])
        ),
        f"{checkpoint}/rows",
    )
    run_available(
        days.writeStream.outputMode("update").foreachBatch(
            lambda batch, _id: upsert(wh, "price_profile_days", batch, ["ticker"])
        ),
        f"{checkpoint}/days",
    )


def current_profile(wh: Warehouse) -> DataFrame:
    """The profile from the stored aggregates, in the columns of the batch price profile."""
    rows = wh.read("price_profile_rows", missing_ok=True)
    days = wh.read("price_profile_days", missing_ok=True)
    return rows.join(days, "ticker").select(
        "ticker",
        "first_date",
        "last_date",
        "num_data_points",
        "num_zero_close",
        "std_close",
        (F.col("num_data_points") - F.col("days")).alias("num_duplicate_dates"),
    )


def price_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed bars of ``folder`` through the profile aggregations; the current profile."""
    wh = new_warehouse(spark, "profile-stream")
    start_profile(spark, landed_pattern(folder, "price_bars"), wh, wh.path("_checkpoints/price_profile"))
    return current_profile(wh)

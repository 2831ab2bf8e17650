"""The real trading calendar, inferred from prices, and each ticker's completeness against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.functions import is_weekday


def _ticker_dates(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("close").isNotNull()).select("ticker", "date").distinct()


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Every date with a price: ``date``, whether it ``is_trading_day``, and the number of trading days ``so_far``.

    A weekday is a trading day if at least half of the tickers whose history covers it have a price. The tickers covering a
    date are those that began by then less those that ended before, so no calendar is built for each ticker.
    The running sums go over one row for each calendar date, however many prices there are.
    """
    days = _ticker_dates(prices)
    spans = days.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    none = F.lit(0).cast("long")
    events = (
        days.groupBy("date").agg(F.count("*").alias("priced")).select("date", "priced", none.alias("change"))
        .unionByName(spans.groupBy(F.col("first").alias("date")).agg(F.count("*").alias("change")).withColumn("priced", none))
        .unionByName(
            spans.groupBy(F.date_add("last", 1).alias("date")).agg((-F.count("*")).alias("change")).withColumn("priced", none)
        )
    )
    in_order = Window.orderBy("date")
    dates = events.groupBy("date").agg(F.sum("priced").alias("priced"), F.sum("change").alias("change"))
    covering = dates.withColumn("covering", F.sum("change").over(in_order)).where("priced > 0")
    trading = is_weekday(F.col("date")) & (2 * F.col("priced") >= F.col("covering"))
    return covering.select("date", trading.alias("is_trading_day")).select(
        "*", F.count_if("is_trading_day").over(in_order).alias("so_far")
    )


def trading_day_coverage(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker: the trading days that its history spans, those without a price, and the longest row of such days.

    ``calendar`` comes from :func:`trading_calendar` of the same prices. ``completeness`` is null without trading days.
    """
    days = _ticker_dates(prices).join(calendar, "date").withColumn("traded", F.col("is_trading_day").cast("int"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    before = F.first(F.col("so_far") - F.col("traded")).over(by_date)
    previous = F.max(F.when(F.col("is_trading_day"), F.col("so_far"))).over(
        by_date.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("so_far") - F.col("traded") - F.coalesce(previous, before)
    per_ticker = days.withColumn("_before", before).withColumn("_gap", gap).groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.max("so_far") - F.min("_before")).alias("trading_days"), F.sum("traded").alias("_traded"),
        F.max("_gap").alias("longest_gap"),
    )
    return per_ticker.select(
        "ticker", "first_date", "last_date", "trading_days", (F.col("trading_days") - F.col("_traded")).alias("missing_days"),
        F.try_divide(F.col("_traded"), F.col("trading_days")).alias("completeness"), "longest_gap",
    )

"""Find tickers that share one price history, such as a company's old and new symbol.

Two such tickers have the same returns on the same days, whatever their price levels. Every few days, three returns in a
row are rounded and hashed with their dates; only tickers that share such a key are compared. A pair with
60 common days and one day in twenty off shares about ten keys, so hardly any is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_DAYS, LEAST_EQUAL, TOLERANCE = 60, 0.95, 1e-6
KEY_RETURNS, KEY_EVERY = 3, 4


def daily_returns(prices: DataFrame) -> DataFrame:
    """``ticker``, ``date`` and ``change``, the return since the ticker's previous row, of positive finite closes."""
    usable = prices.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    return usable.select("ticker", "date", (F.col("close") / previous - 1).alias("change"))


def candidate_pairs(returns: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of tickers that share a key of rounded returns.

    Returns are rounded on two grids that are half a step apart, so a border between two equal returns on one is none on the other.
    """
    moved = returns.where("change IS NOT NULL AND change <> 0")
    in_order = Window.partitionBy("ticker").orderBy("date")
    row = [[F.lag(c, i).over(in_order) for i in range(KEY_RETURNS)] for c in ("date", "change")]
    steps = [F.array(*[F.floor(x / (10 * tolerance) + shift) for x in row[1]]) for shift in (0.0, 0.5)]
    keys = moved.select("ticker", "date", F.array(*row[0]).alias("dates"), F.array(*steps).alias("grids")).where(
        (F.pmod(F.xxhash64("date"), F.lit(KEY_EVERY)) == 0) & F.element_at("dates", KEY_RETURNS).isNotNull()
    ).select("ticker", "dates", F.posexplode("grids").alias("grid", "steps"))
    keys = keys.select("ticker", F.xxhash64("dates", "grid", "steps").alias("key"))
    other = keys.select(F.col("ticker").alias("b"), "key")
    return keys.withColumnRenamed("ticker", "a").join(other, "key").where("a < b").select("a", "b").distinct()


def renamed_tickers(
    prices: DataFrame, least_days: int = LEAST_DAYS, least_equal: float = LEAST_EQUAL, tolerance: float = TOLERANCE
) -> DataFrame:
    """Pairs of tickers with the same returns: ``old_ticker``, ``new_ticker``, ``common_days`` and ``equal_days``.

    ``prices`` has one row for each ticker and date. Days on which both tickers have a return other than 0 are compared. A pair needs
    ``least_days`` of them, and returns within ``tolerance`` on the ``least_equal`` part of them. The old
    ticker is the one whose prices end first; if both end on one day, the smaller name.
    """
    returns = daily_returns(prices)
    moved = returns.where("change IS NOT NULL AND change <> 0")
    last = returns.groupBy("ticker").agg(F.max("date").alias("last"))
    side = lambda name: moved.select(F.col("ticker").alias(name), "date", F.col("change").alias(f"{name}_change"))
    compared = candidate_pairs(returns, tolerance).join(side("a"), "a").join(side("b"), ["b", "date"])
    equal = F.abs(F.col("a_change") - F.col("b_change")) <= tolerance
    pairs = compared.groupBy("a", "b").agg(F.count("*").alias("common_days"), F.count_if(equal).alias("equal_days")).where(
        (F.col("common_days") >= least_days) & (F.col("equal_days") >= least_equal * F.col("common_days"))
    )
    ends = [last.select(F.col("ticker").alias(name), F.col("last").alias(f"{name}_last")) for name in "ab"]
    a_is_old = F.col("a_last") <= F.col("b_last")
    return pairs.join(ends[0], "a").join(ends[1], "b").select(
        F.when(a_is_old, F.col("a")).otherwise(F.col("b")).alias("old_ticker"),
        F.when(a_is_old, F.col("b")).otherwise(F.col("a")).alias("new_ticker"), "common_days", "equal_days",
    )

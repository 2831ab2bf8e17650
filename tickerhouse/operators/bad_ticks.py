"""Find closes that jump away from their neighbours and come straight back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIDE_ROWS, LEAST_SPREADS, LEAST_SHARE = 5, 10.0, 0.1


def judged_closes(
    prices: DataFrame, side: int = SIDE_ROWS, spreads: float = LEAST_SPREADS, share: float = LEAST_SHARE
) -> DataFrame:
    """Add ``median_close``, ``spread`` and ``is_bad_tick`` to prices with one row for each ticker and date.

    A row is compared with the ``side`` rows before and after it: their median close and, as spread, the median distance from
    it. A bad tick is more than ``spreads`` spreads and more than ``share`` of the median away. The medians follow a
    lasting step such as a split, so it is none. Rows with fewer neighbours on a side, and rows whose close is null or
    infinite, are no bad ticks; the latter are no neighbours either.
    """
    usable = F.col("close").isNotNull() & ~F.isnan("close") & (F.abs("close") < float("inf"))
    near = Window.partitionBy("ticker", usable).orderBy("date").rowsBetween(-side, side)
    closes = F.when(usable, F.collect_list("close").over(near))
    middle = lambda values: F.element_at(F.array_sort(values), side + 1)
    full = F.size("_closes") == 2 * side + 1
    judged = prices.withColumn("_closes", closes).withColumn("median_close", F.when(full, middle(F.col("_closes"))))
    away = F.transform("_closes", lambda c: F.abs(c - F.col("median_close")))
    judged = judged.withColumn("spread", F.when(full, middle(away)))
    far = F.abs(F.col("close") - F.col("median_close"))
    bad = (far > spreads * F.col("spread")) & (far > share * F.abs("median_close"))
    return judged.withColumn("is_bad_tick", F.coalesce(bad, F.lit(False))).drop("_closes")

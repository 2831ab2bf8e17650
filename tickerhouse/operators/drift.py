"""Notice when the values of a load are distributed unlike those of all earlier loads.

Each load leaves one small quantile sketch per column. Sketches merge, so a new load is compared with all
earlier ones without reading their bars again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
# Ranks are off by a quarter of a percent at most with near certainty; comparing at this many quantiles adds as much.
SKETCH_SIZE, QUANTILES = 2048, 400


def load_sketches(bars: DataFrame, columns=VALUE_COLUMNS) -> DataFrame:
    """One row per load day and column: ``row_count``, ``missing_count`` (null or NaN) and a ``sketch`` of the values."""
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    each = [
        F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count_if(v.isNull()).alias("missing_count"),
            F.when(F.count(v) > 0, F.kll_sketch_agg_double(v, SKETCH_SIZE)).alias("sketch"),
        )
        for c, v in value.items()
    ]
    loads = bars.groupBy(F.to_date("fetched_at").alias("load_date")).agg(F.array(*each).alias("columns"))
    return loads.select("load_date", F.explode("columns").alias("c")).select("load_date", "c.*")


def value_drift(sketches: DataFrame) -> DataFrame:
    """Each load's largest difference in rank from all earlier loads together, for each column.

    ``drift`` is the largest gap between the two shares of values up to any number, within 0.01. It is null if either side has
    no values.
    """
    earlier = Window.partitionBy("column_name").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    pairs = sketches.withColumn("earlier", F.kll_merge_agg_double("sketch").over(earlier))
    pairs = pairs.withColumn("earlier", F.when(F.kll_sketch_get_n_double("earlier") > 0, F.col("earlier")))
    # How many of a side's quantiles lie at or below a number tells that side's share of values up to it.
    ranks = F.array(*[F.lit(i / QUANTILES) for i in range(1, QUANTILES + 1)])
    sides = [
        pairs.where("sketch IS NOT NULL AND earlier IS NOT NULL").select(
            "load_date", "column_name", F.lit(step).alias("step"),
            F.explode(F.kll_sketch_get_quantile_double(side, ranks)).alias("value"),
        )
        for side, step in (("sketch", 1), ("earlier", -1))
    ]
    # The default frame takes in all equal values.
    up_to = Window.partitionBy("load_date", "column_name").orderBy("value")
    gaps = sides[0].unionByName(sides[1]).withColumn("gap", F.abs(F.sum("step").over(up_to)))
    drift = gaps.groupBy("load_date", "column_name").agg((F.max("gap") / QUANTILES).alias("drift"))
    counts = sketches.select("load_date", "column_name", "row_count", "missing_count")
    return counts.join(drift, ["load_date", "column_name"], "left")

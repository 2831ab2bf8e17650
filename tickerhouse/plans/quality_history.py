"""Keep the quality report current load by load, and keep what it said after each load.

A load is everything that arrived on one calendar day. Only the tickers that it touches are worked on, and their
earlier prices are not read again: a small summary of each ticker, its ``quality_state``, takes in the new
prices. Days are held as bits, so late days, repeated rows and re-sent histories fall into place.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.operators.quality import ZERO_CLOSE, is_recent, report_columns
from tickerhouse.sinks.tables import append_new, replace_table
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir

_STATE = schemas.QUALITY_STATE.fieldNames()
_GAPS = ["largest_gap_days", "num_gaps_gt_3_days", "num_gaps_gt_5_days"]
_MERGED = (
    "ticker string, load_date date, first_day long, day_bits binary, points long, zeros long, lowest double, highest double, "
    "center double, offsets double, squares double, last_day long, days long, deviation double, "
    "largest_gap_days long, num_gaps_gt_3_days long, num_gaps_gt_5_days long"
)


def load_summaries(bars: DataFrame) -> DataFrame:
    """Per ticker and load of normalized bars: counts, range, mean and squared deviations of close, and the distinct days."""
    points = bars.where(F.col("close").isNotNull())
    return points.groupBy("ticker", F.to_date("fetched_at").alias("load_date")).agg(
        F.count("*").alias("points"), F.count_if(F.col("close") <= ZERO_CLOSE).alias("zeros"),
        F.min("close").alias("lowest"), F.max("close").alias("highest"), F.avg("close").alias("mean"),
        (F.var_pop("close") * F.count("*")).alias("squares"), F.collect_set(F.unix_date("date")).alias("days"),
    )


def _gap_columns(days: np.ndarray, several_closes: bool) -> tuple:
    """The largest gap and the gaps over 3 and 5 days; two closes on the only day count as a gap of -1."""
    if len(days) == 1:
        return (-1, 0, 0) if several_closes else (None, None, None)
    gaps = np.diff(days) - 1
    return int(gaps.max()), int((gaps > 3).sum()), int((gaps > 5).sum())


def merge_loads(loads: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """Take one ticker's loads into its state, in order of time; one row for each load with the state after it.

    Squares are summed around the first load's mean, which keeps them exact for prices that hardly move.
    """
    out, row, days = [], None, np.zeros(0, np.int64)
    if len(state):
        row = state.iloc[0].to_dict()
        days = np.flatnonzero(np.unpackbits(np.frombuffer(row["day_bits"], np.uint8))) + row["first_day"]
    for load in loads.sort_values("load_date").itertuples():
        center = row["center"] if row else load.mean
        off = load.mean - center
        last = row or {"points": 0, "zeros": 0, "lowest": np.inf, "highest": -np.inf, "offsets": 0.0, "squares": 0.0}
        days = np.union1d(days, np.asarray(load.days, np.int64))
        row = {
            "ticker": load.ticker, "load_date": load.load_date, "first_day": days[0], "center": center,
            "points": last["points"] + load.points, "zeros": last["zeros"] + load.zeros,
            "lowest": min(last["lowest"], load.lowest), "highest": max(last["highest"], load.highest),
            "offsets": last["offsets"] + load.points * off,
            "squares": last["squares"] + load.squares + load.points * off * off,
        }
        n = row["points"]
        spread = max(row["squares"] - row["offsets"] ** 2 / n, 0.0)
        gaps = dict(zip(_GAPS, _gap_columns(days, row["lowest"] < row["highest"])))
        deviation = (spread / (n - 1)) ** 0.5 if n > 1 else None
        out.append({**row, **gaps, "last_day": days[-1], "days": len(days), "deviation": deviation, "day_bits": None})
    if out:
        present = np.zeros(days[-1] - days[0] + 1, np.uint8)
        present[days - days[0]] = 1
        out[-1]["day_bits"] = np.packbits(present).tobytes()
    columns = [field.split()[0] for field in _MERGED.split(", ")]
    frame = pd.DataFrame(out, columns=columns)
    return frame.astype({name: "Int64" for name in _GAPS})


def update_quality(wh: Warehouse, bars: DataFrame) -> int:
    """Bring ``fct_ticker_data_quality`` up to date with the loads in ``bars`` and append them to ``quality_history``.

    ``bars`` are normalized bars with ``fetched_at``; loads up to the latest one taken in before are passed over, so a
    load must be complete when it is taken in. One call may take in one load or many. The state is stored last, so a stopped update is
    finished by running it again. Returns the number of rows added to the history.
    """
    ensure_checkpoint_dir(wh.spark)
    state = wh.read("quality_state", missing_ok=True)
    done = state.agg(F.max("load_date")).first()[0]
    new = bars if done is None else bars.where(F.to_date("fetched_at") > F.lit(done))
    loads = load_summaries(new).checkpoint(eager=True)
    if loads.isEmpty():
        return 0
    touched = loads.select("ticker").distinct()
    known = state.join(touched, "ticker", "left_semi")
    merged = loads.groupBy("ticker").cogroup(known.groupBy("ticker")).applyInPandas(merge_loads, _MERGED)
    merged = merged.checkpoint(eager=True)
    facts = merged.select(
        "ticker", "load_date", F.date_from_unix_date(F.col("first_day").cast("int")).alias("first_date"),
        F.date_from_unix_date(F.col("last_day").cast("int")).alias("last_date"), F.col("points").alias("num_data_points"),
        F.col("zeros").alias("num_zero_close"), F.col("days").alias("_days"), F.col("deviation").alias("_std"), *_GAPS, "day_bits",
    )
    rows = facts.select("load_date", "ticker", *report_columns(F.col("load_date")), "day_bits")
    _, count = append_new(wh, "quality_history", rows.drop("day_bits"), ("load_date", "ticker"), unique=True)

    latest_load = F.lit(loads.agg(F.max("load_date")).first()[0])
    kept = wh.read("fct_ticker_data_quality", missing_ok=True).join(touched, "ticker", "left_anti")
    current = kept.unionByName(rows.where("day_bits IS NOT NULL").drop("load_date", "day_bits"))
    replace_table(wh, "fct_ticker_data_quality", current.withColumn("has_recent_data", is_recent(latest_load)))
    others = state.join(touched, "ticker", "left_anti")
    replace_table(wh, "quality_state", others.unionByName(merged.where("day_bits IS NOT NULL").select(*_STATE)))
    return count

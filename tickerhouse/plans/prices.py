"""The incremental price load and the reports built on it.

One run plans every universe ticker at once (a left join of the universe
to the stored watermarks), answers the plan from the vendor, and appends
only new (ticker, date) keys. Progress is read back from the stored table;
there is no other checkpoint, so a run that stopped part-way is finished by
running it again.

The watermarks are the latest stored date per ticker, an aggregate over two
columns of ``raw_price`` itself, so nothing else can disagree with the table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.functions import as_date
from tickerhouse.operators import prices as P
from tickerhouse.operators.keyed import one_per_key
from tickerhouse.sinks.tables import append_new, append_rows, ensure_table
from tickerhouse.warehouse import ensure_checkpoint_dir
from tickerhouse.sources.providers import fetch_price_bars_live
from tickerhouse.warehouse import Warehouse


@dataclass
class PriceLoad:
    """What one price load did."""

    inserted: DataFrame  # the appended rows, checkpointed
    count: int
    summary: DataFrame  # price_load_summary
    outcomes: DataFrame | None  # per ticker of a live load: action, status, message, rows inserted
    totals: DataFrame  # price_load_totals


def landed_answers(price_bars: DataFrame) -> DataFrame:
    """Landed vendor answers normalized, with the answer's id and arrival time kept."""
    return P.normalize_price_bars(price_bars, keep=("fetch_id", "fetched_at"))


def load_prices(
    wh: Warehouse,
    dim_ticker: DataFrame,
    as_of,
    answers: DataFrame | None = None,
    vendor=None,
    concurrency: int = 8,
    report: bool = True,
) -> PriceLoad | None:
    """Run the daily price load for ``as_of`` into ``wh``'s ``raw_price``.

    The vendor is either ``answers``, landed bars with ``fetch_id`` and
    ``fetched_at`` (see :func:`landed_answers`), or ``vendor``, a callable
    ``(ticker, start, end) -> pandas.DataFrame`` run inside tasks. Its bars
    outside the asked range are not stored, and ``outcomes`` reports every failure.

    With ``report=False`` the rows are appended the same way but no report
    is built and nothing is returned.
    """
    ensure_table(wh, "raw_price")
    tickers = P.active_tickers(dim_ticker)
    watermarks = P.price_watermarks(wh.read("raw_price"))
    plan = P.plan_price_fetch(tickers, watermarks, as_of)
    if answers is not None:
        bars = P.answer_price_plan(plan, answers, as_of)
    elif vendor is not None:
        # Kept once: the bars and the outcomes both come from it, and a vendor is asked once.
        ensure_checkpoint_dir(wh.spark)
        plan = plan.checkpoint(eager=True)
        fetched = fetch_price_bars_live(plan, vendor, concurrency=concurrency).checkpoint(eager=True)
        bars = P.normalize_price_bars(fetched.where(F.col("status") == "ok"))
    else:
        raise ValueError("a price load needs landed answers or a vendor callable")
    inserted, count = append_prices(wh, bars, unique=answers is not None)
    if not report:
        return None
    summary = P.price_load_summary(tickers, inserted)
    outcomes = None if answers is not None else P.live_load_outcomes(plan, fetched, summary)
    return PriceLoad(inserted, count, summary, outcomes, P.price_load_totals(summary))


def append_prices(wh: Warehouse, bars: DataFrame, unique: bool = False) -> tuple[DataFrame, int]:
    """Keyed append of ``bars`` to ``raw_price``; returns the appended rows and their count. ``unique`` bars have no key twice.

    The bars are checkpointed once. The anti join reads only stored rows on
    or after their first date: a stored row with the same key has the same
    date, and each append writes files holding only its own dates, so a
    daily load reads a few days of the table, not all of it.
    """
    ensure_checkpoint_dir(wh.spark)
    batch = bars.checkpoint(eager=True)
    first_date = batch.agg(F.min("date")).first()[0]
    if first_date is None:
        return batch.limit(0), 0
    return append_new(
        wh, "raw_price", batch, schemas.RAW_PRICE_KEY, stored_where=F.col("date") >= F.lit(first_date), unique=unique
    )


def replay_price_loads(wh: Warehouse, dim_ticker: DataFrame, price_bars: DataFrame, run_days) -> None:
    """Run the daily load once per run day, in order, each over the table the previous run left.

    Each run sees only the answers that had arrived before its day.
    """
    answers = landed_answers(price_bars)
    for day in run_days:
        load_prices(wh, dim_ticker, day, answers=answers, report=False)


def weekdays_in(start, end) -> list[dt.date]:
    """Monday-to-Friday days from ``start`` through ``end``."""
    day, last = as_date(start), as_date(end)
    out = []
    while day <= last:
        if day.weekday() < 5:
            out.append(day)
        day += dt.timedelta(days=1)
    return out


def _weekday_on_or_after(day):
    """The day itself when Monday to Friday, else the next Monday."""
    return F.when(F.weekday(day) == 5, F.date_add(day, 2)).when(F.weekday(day) == 6, F.date_add(day, 1)).otherwise(day)


def replayed_price_rows(
    dim_ticker: DataFrame, answers: DataFrame, first_day, last_day, watermarks: DataFrame
) -> DataFrame:
    """The rows a daily load run on every weekday from ``first_day`` to ``last_day`` stores, in one pass.

    Returns raw_price rows plus ``run_day``, the run that appends each row.
    It equals running :func:`load_prices` on each run day in order, over the
    table the previous run left, because the daily rule has a closed form:

    * a (ticker, date) becomes eligible on the first run day that both comes
      after its earliest arrival and has a cutoff (the weekday before the run)
      on or after the date;
    * a run appends exactly its eligible dates that are later than the stored
      maximum, and that maximum is the latest date eligible on any earlier
      run day (a date that was not appended lies below one that was);
    * so a date is stored iff it is later than the table's first maximum
      (``watermarks``) and than every date that became eligible on an earlier
      run day, with the latest bar that had arrived before its run day.

    The work is an aggregate by (ticker, date), one window per ticker over
    its distinct dates (bounded by the calendar, so a heavy ticker does not
    grow it), and a join back to the answers on (ticker, date).
    """
    first_run = _weekday_on_or_after(F.lit(as_date(first_day)))
    last_run = F.lit(P.previous_weekday(as_date(last_day) + dt.timedelta(days=1)))

    def run_on_or_after(day):
        return F.greatest(first_run, _weekday_on_or_after(day))

    bars = answers.join(P.active_tickers(dim_ticker), "ticker", "left_semi")
    arrivals = bars.groupBy("ticker", "date").agg(F.min("fetched_at").alias("first_at"))
    visible_from = run_on_or_after(F.date_add(F.to_date("first_at"), 1))
    within_cutoff_from = run_on_or_after(F.date_add(_weekday_on_or_after(F.col("date")), 1))
    eligible = arrivals.select(
        "ticker", "date", F.greatest(visible_from, within_cutoff_from).alias("run_day")
    ).where(F.col("run_day") <= last_run)
    earlier = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("run_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    before = F.greatest(F.max("date").over(earlier), F.col("max_date"))
    stored_keys = eligible.join(watermarks, "ticker", "left").withColumn("_before", before).where(
        F.col("_before").isNull() | (F.col("date") > F.col("_before"))
    ).select("ticker", "date", "run_day")
    seen = bars.join(stored_keys, ["ticker", "date"]).where(F.col("fetched_at") < F.col("run_day").cast("timestamp_ntz"))
    latest = one_per_key(
        seen.select(*P.RAW_PRICE_COLUMNS, "run_day", "fetch_id", "fetched_at"),
        ["ticker", "date"],
        last=["fetched_at", "fetch_id"],
    )
    return latest.select(*P.RAW_PRICE_COLUMNS, "run_day")


def replay_price_loads_in_one_pass(
    wh: Warehouse, dim_ticker: DataFrame, price_bars: DataFrame, first_day, last_day
) -> list[dt.date]:
    """Store what the daily loads from ``first_day`` to ``last_day`` store, one keyed append per run day.

    Where only the final table matters, :func:`store_replayed_prices` writes it at once.

    The rows come from :func:`replayed_price_rows`, written once in a folder
    per run day, so each append reads its own day alone. They are all later
    than their ticker's stored rows and hold one row per key, which
    makes every append a keyed one. Returns the run days that
    appended rows (only the distinct run days reach the driver).
    """
    ensure_table(wh, "raw_price")
    watermarks = P.price_watermarks(wh.read("raw_price"))
    rows = replayed_price_rows(dim_ticker, landed_answers(price_bars), first_day, last_day, watermarks)
    path = wh.path(f"_replays/{uuid.uuid4().hex}")
    # Ranges spread a heavy first day over several tasks and keep small days in few files.
    ensure_checkpoint_dir(wh.spark)
    ranged = rows.checkpoint(eager=True).repartitionByRange("run_day", "ticker")
    ranged.write.partitionBy("run_day").parquet(path)
    by_day = wh.spark.read.schema(rows.schema).parquet(path)
    days = sorted(r["run_day"] for r in by_day.select("run_day").distinct().collect())
    for day in days:
        append_rows(wh, "raw_price", by_day.where(F.col("run_day") == F.lit(day)), sort_by=schemas.RAW_PRICE_KEY)
    return days


def store_replayed_prices(wh: Warehouse, dim_ticker: DataFrame, price_bars: DataFrame, first_day, last_day) -> None:
    """Store in a single append what the daily loads from ``first_day`` to ``last_day`` store together."""
    ensure_table(wh, "raw_price")
    watermarks = P.price_watermarks(wh.read("raw_price"))
    rows = replayed_price_rows(dim_ticker, landed_answers(price_bars), first_day, last_day, watermarks)
    append_rows(wh, "raw_price", rows, sort_by=schemas.RAW_PRICE_KEY)

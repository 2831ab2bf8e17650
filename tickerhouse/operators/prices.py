"""Price operators: normalize vendor bars, plan the incremental load, answer the plan, diagnose bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.functions import is_weekday, previous_weekday, timestamp_literal, weekdays_between
from tickerhouse.operators.keyed import one_per_key

PRICE_COLUMNS = ("open", "high", "low", "close")
RAW_PRICE_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


def normalize_price_bars(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Vendor bars in the ``raw_price`` shape.

    Column names are matched in any letter case. The day comes from ``date``
    or, for landed answers, ``bar_time``: the calendar day, time of day
    dropped with no zone shift. NaN prices become null. Extra columns are
    dropped unless named in ``keep``. A missing required column raises.
    """
    lowered = bars.toDF(*[c.lower() for c in bars.columns])
    day_source = "date" if "date" in lowered.columns else "bar_time" if "bar_time" in lowered.columns else None
    missing = [c for c in ("open", "high", "low", "close", "volume") if c not in lowered.columns]
    if day_source is None:
        missing.insert(0, "date")
    if missing:
        raise ValueError(f"vendor bars lack required columns: {', '.join(missing)}")
    if "ticker" not in lowered.columns:
        raise ValueError("vendor bars lack the ticker column")
    return lowered.select(
        "ticker",
        F.col(day_source).cast("date").alias("date"),
        *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("long").alias("volume"),
        *keep,
    )


def fetched_before(bars: DataFrame, as_of) -> DataFrame:
    """Answers that had arrived before ``as_of`` (a date means its midnight)."""
    return bars.where(F.col("fetched_at") < timestamp_literal(as_of))


def price_watermarks(raw_price: DataFrame) -> DataFrame:
    """The latest stored date per ticker."""
    return raw_price.groupBy("ticker").agg(F.max("date").alias("max_date"))


def active_tickers(dim_ticker: DataFrame) -> DataFrame:
    """Distinct non-null symbols, exactly as stored: no trimming or case folding."""
    return dim_ticker.select(F.col("symbol").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()


def plan_price_fetch(tickers: DataFrame, watermarks: DataFrame, as_of) -> DataFrame:
    """Plan each ticker as ``full``, ``incremental`` or ``up_to_date`` against the weekday before ``as_of``.

    Holes before the stored maximum are never planned.
    """
    cutoff = F.lit(previous_weekday(as_of))
    m = F.col("max_date")
    planned = tickers.join(watermarks, "ticker", "left")
    action = F.when(m.isNull(), "full").when(m < cutoff, "incremental").otherwise("up_to_date")
    return planned.select(
        "ticker",
        action.alias("action"),
        F.when(m.isNotNull() & (m < cutoff), F.date_add(m, 1)).alias("range_start"),
        F.when(m.isNull() | (m < cutoff), cutoff).alias("range_end"),
    )


def latest_bar_per_day(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the latest answer, ties to the larger fetch id."""
    return one_per_key(bars, ("ticker", "date"), last=("fetched_at", "fetch_id"))


def answer_price_plan(plan: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    """Answer a fetch plan from landed vendor bars.

    ``bars`` are normalized bars with ``fetch_id`` and ``fetched_at``. For each
    planned ticker, its bars inside the range that arrived before ``as_of``,
    one per day from the latest answer. Up-to-date tickers are not asked.
    The plan holds one row per ticker, so Spark's adaptive planner broadcasts
    it once its real size is known, or splits a skewed ticker's partition.
    """
    asked = plan.where(F.col("action") != "up_to_date").select("ticker", "range_start", "range_end")
    inside = (F.col("date") <= F.col("range_end")) & (
        F.col("range_start").isNull() | (F.col("date") >= F.col("range_start"))
    )
    answered = fetched_before(bars, as_of).join(asked, "ticker").where(inside)
    return latest_bar_per_day(answered.select(*RAW_PRICE_COLUMNS, "fetch_id", "fetched_at")).select(*RAW_PRICE_COLUMNS)


def price_load_summary(tickers: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per visited ticker: rows inserted and their date range; nothing inserted means skipped."""
    per = inserted.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("inserted"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return tickers.join(per, "ticker", "left").select(
        "ticker",
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
        "first_date",
        "last_date",
        (F.coalesce(F.col("inserted"), F.lit(0)) == 0).alias("skipped"),
    )


def live_load_outcomes(plan: DataFrame, fetched: DataFrame, summary: DataFrame) -> DataFrame:
    """Per planned ticker of a live load: action, status, message, rows_inserted, first_date and last_date.

    A ticker that was up to date was not asked and counts as ``ok``.
    """
    answers = fetched.groupBy("ticker").agg(F.max("status").alias("status"), F.max("message").alias("message"))
    return plan.select("ticker", "action").join(answers, "ticker", "left").join(summary, "ticker", "left").select(
        "ticker", "action", F.coalesce("status", F.lit("ok")).alias("status"), "message",
        F.coalesce("inserted", F.lit(0)).cast("long").alias("rows_inserted"), "first_date", "last_date",
    )


def price_load_totals(summary: DataFrame, first_n: int = 10) -> DataFrame:
    """One row: tickers visited, rows inserted, skipped tickers and the first ``first_n`` of them by name.

    The first skipped names come from a bounded top-k aggregate, never from a
    full list of skipped tickers.
    """
    skipped = summary.where(F.col("skipped")).select("ticker")
    first = (
        skipped.orderBy("ticker")
        .limit(first_n)
        .agg(F.sort_array(F.collect_list("ticker")).alias("first_skipped"))
        .select(
            F.lit(None).cast("long").alias("tickers"),
            F.lit(None).cast("long").alias("total_inserted"),
            F.lit(None).cast("long").alias("skipped_count"),
            "first_skipped",
        )
    )
    totals = summary.agg(
        F.count(F.lit(1)).alias("tickers"),
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("long").alias("total_inserted"),
        F.count_if(F.col("skipped")).alias("skipped_count"),
    ).withColumn("first_skipped", F.lit(None).cast("array<string>"))
    # Two one-row aggregates combined by a union and a final aggregate, not a join.
    return totals.unionByName(first).agg(
        F.max("tickers").alias("tickers"),
        F.max("total_inserted").alias("total_inserted"),
        F.max("skipped_count").alias("skipped_count"),
        F.coalesce(F.max("first_skipped"), F.array().cast("array<string>")).alias("first_skipped"),
    )


def price_bar_rejects(bars: DataFrame) -> DataFrame:
    """Landed bars breaking basic price rules, each with every reason in a fixed order."""
    close = F.col("close")
    is_nan = F.isnan

    def bad_nan(c: str):
        return F.col(c).isNotNull() & is_nan(F.col(c))

    date = F.col("bar_time").cast("date")
    rules = [
        ("null_close", close.isNull() | is_nan(close)),
        ("nonpositive_close", close.isNotNull() & ~is_nan(close) & (close <= 0)),
        ("nan_price", bad_nan("open") | bad_nan("high") | bad_nan("low")),
        ("weekend", ~is_weekday(date)),
        (
            "high_below_low",
            F.col("high").isNotNull()
            & F.col("low").isNotNull()
            & ~is_nan(F.col("high"))
            & ~is_nan(F.col("low"))
            & (F.col("high") < F.col("low")),
        ),
        ("null_volume", F.col("volume").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return bars.select("ticker", date.alias("date"), "fetch_id", reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def conflicting_price_dates(points: DataFrame) -> DataFrame:
    """(ticker, date) keys delivered with more than one distinct close."""
    return (
        points.groupBy("ticker", "date")
        .agg(
            F.count_distinct("close").alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("versions") > 1)
    )


def _next_weekday(day):
    return F.when(F.weekday(day) == 5, F.date_add(day, 2)).when(F.weekday(day) == 6, F.date_add(day, 1)).otherwise(day)


def _previous_weekday_or_same(day):
    return F.when(F.weekday(day) == 5, F.date_sub(day, 1)).when(F.weekday(day) == 6, F.date_sub(day, 2)).otherwise(day)


def price_history_holes(points: DataFrame) -> DataFrame:
    """Runs of missing weekdays inside each ticker's history.

    Between two neighbouring present dates every day is missing, so the
    weekdays strictly between them form one run. Only distinct dates are
    windowed (at most one row per calendar day per ticker); no calendar is
    exploded.
    """
    days = points.select("ticker", "date").distinct()
    w = Window.partitionBy("ticker").orderBy("date")
    pairs = days.select("ticker", "date", F.lead("date").over(w).alias("next_date")).where(
        F.col("next_date").isNotNull()
    )
    count = weekdays_between(F.col("date"), F.date_sub("next_date", 1))
    return pairs.where(count > 0).select(
        "ticker",
        _next_weekday(F.date_add("date", 1)).alias("hole_start"),
        _previous_weekday_or_same(F.date_sub("next_date", 1)).alias("hole_end"),
        count.alias("weekdays"),
    )


def price_bars_outside_request(bars: DataFrame, fetches: DataFrame) -> DataFrame:
    """Bars dated after their request's range end, or before its start when it has one."""
    joined = bars.join(fetches.select("fetch_id", "range_start", "range_end"), "fetch_id")
    outside = (F.col("date") > F.col("range_end")) | (
        F.col("range_start").isNotNull() & (F.col("date") < F.col("range_start"))
    )
    return joined.where(outside).select("fetch_id", "ticker", "date", "range_start", "range_end", "close")


def late_bars(bars: DataFrame, fetches: DataFrame) -> DataFrame:
    """Bars that first arrived, in an incremental request, more than one weekday after their day."""
    incremental = fetches.where(F.col("range_start").isNotNull()).select("fetch_id")
    first_seen = (
        bars.join(incremental, "fetch_id", "left_semi")
        .groupBy("ticker", "date")
        .agg(F.min("fetched_at").alias("first_seen"))
    )
    delay = weekdays_between(F.col("date"), F.col("first_seen").cast("date"))
    return first_seen.select("ticker", "date", "first_seen", delay.alias("delay_weekdays")).where(
        F.col("delay_weekdays") > 1
    )


def split_restatements(bars: DataFrame, min_dates: int = 20, band: float = 0.01) -> DataFrame:
    """Tickers whose history was re-sent at new adjusted prices.

    Per (ticker, date) the ratio of the first delivered close to the last;
    a ticker qualifies with at least ``min_dates`` ratios outside
    ``[1 - band, 1 + band]``. ``median_ratio`` is the lower median of those.
    """
    usable = bars.where(F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") > 0))
    per_day = usable.groupBy("ticker", "date").agg(
        F.min(F.struct("fetched_at", (-F.col("fetch_id")).alias("neg_id"), "close")).alias("first"),
        F.max(F.struct("fetched_at", "fetch_id", "close")).alias("last"),
    )
    ratios = per_day.select(
        "ticker", "date", (F.col("first.close") / F.col("last.close")).alias("ratio")
    ).where((F.col("ratio") < 1 - band) | (F.col("ratio") > 1 + band))
    return (
        ratios.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("restated_dates"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ratio)").alias("median_ratio"),
            F.max("date").alias("last_restated_date"),
        )
        .where(F.col("restated_dates") >= min_dates)
    )


def price_fetch_failures(fetches: DataFrame) -> DataFrame:
    """Per ticker: requests by outcome and the latest failure (status other than ok)."""
    failed = F.col("status") != "ok"
    latest_failure = F.max(
        F.when(failed, F.struct("fetched_at", "fetch_id", "status", "message"))
    )
    return (
        fetches.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status") == "ok").alias("ok"),
            F.count_if(F.col("status") == "empty").alias("empty"),
            F.count_if(F.col("status") == "error").alias("errors"),
            F.count_if(F.col("status") == "missing_columns").alias("missing_columns"),
            latest_failure.alias("_last"),
        )
        .select(
            "ticker",
            "requests",
            "ok",
            "empty",
            "errors",
            "missing_columns",
            F.col("_last.fetched_at").alias("last_failure_at"),
            F.col("_last.status").alias("last_failure_status"),
            F.col("_last.message").alias("last_failure_message"),
        )
    )


def unlisted_price_tickers(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Tickers with vendor bars that are not exactly a universe symbol."""
    listed = universe.select(F.col("symbol").alias("ticker"))
    return (
        bars.groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("bars"), F.max(F.col("bar_time").cast("date")).alias("last_date"))
        .join(listed, "ticker", "left_anti")
    )


def merge_latest(current: DataFrame, answers: DataFrame) -> DataFrame:
    """Upsert answers into a current-price table: each (ticker, date) holds the latest delivered bar.

    Both sides carry ``fetch_id`` and ``fetched_at``; the later answer wins,
    ties to the larger fetch id. Merging is associative and idempotent, so
    one batch or many give the same table.
    """
    cols = [*RAW_PRICE_COLUMNS, "fetch_id", "fetched_at"]
    return latest_bar_per_day(current.select(*cols).unionByName(answers.select(*cols)))

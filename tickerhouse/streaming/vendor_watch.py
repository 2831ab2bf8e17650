"""Watch the price vendor's request log as a stream and raise an alert for tickers that keep failing or get no answer.

Between batches each ticker leaves one row: since when it has had no answer, and its failures since then. A batch
continues from these rows, so it does not matter how the log is cut into batches. The number of the last batch is
stored with them, and alerts are stored by key, so a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.sinks.tables import append_new, ensure_table, replace_table
from tickerhouse.sources.landed import landed_pattern
from tickerhouse.streaming.common import file_stream, run_available
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir, new_warehouse

FAILURES, SILENT_DAYS = 3, 7
ALERT_KEY = ("ticker", "kind", "since")


def watch_requests(wh: Warehouse, batch: DataFrame, batch_id: int, failures: int = FAILURES, days: int = SILENT_DAYS) -> None:
    """Store the alerts that a batch of requests raises, and where each ticker stands after it.

    ``repeated``: the ``failures``-th failure in a row, since the first of them. ``silent``: no answer in the ``days`` days after
    an answer, or after a ticker's first request if that failed; raised once any request is later than that. Neither
    is raised again before the ticker has had an answer.
    """
    ensure_checkpoint_dir(wh.spark)
    ensure_table(wh, "vendor_alert")
    state = wh.read("vendor_watch", missing_ok=True)
    before, latest_before = state.agg(F.max("batch"), F.max("latest")).first()
    if before is not None and before >= batch_id:
        return
    log = batch.where(F.col("ticker").isNotNull()).select(
        "ticker", "fetched_at", "fetch_id", F.coalesce(F.col("status") == "ok", F.lit(False)).alias("answered")
    ).checkpoint(eager=True)
    if log.isEmpty():
        return
    latest = max(filter(None, [log.agg(F.max("fetched_at")).first()[0], latest_before]))
    latest = F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz")

    # Each answer begins a new spell; the first spell of a batch goes on from the stored one.
    in_order = Window.partitionBy("ticker").orderBy("fetched_at", "fetch_id")
    spells = log.withColumn("spell", F.count_if("answered").over(in_order))
    known = state.select("ticker", F.lit(0).cast("long").alias("spell"), "quiet_since", "failures", "failing_since",
                         F.lit(True).alias("stored"))
    failed = Window.partitionBy("ticker", "spell").orderBy("fetched_at", "fetch_id")
    nth = spells.where("NOT answered").withColumn("nth", F.row_number().over(failed))
    rows = nth.join(known, ["ticker", "spell"], "left").withColumn("nth", F.col("nth") + F.coalesce("failures", F.lit(0)))
    first_failure = F.coalesce("failing_since", F.first("fetched_at").over(failed))
    repeated = rows.withColumn("since", first_failure).where(F.col("nth") == failures).select(
        "ticker", F.lit("repeated").alias("kind"), "since", F.col("fetched_at").alias("alerted_at")
    )

    per_spell = spells.groupBy("ticker", "spell").agg(
        F.min("fetched_at").alias("begun"), F.count_if(~F.col("answered")).alias("new_failures"),
        F.min(F.when(~F.col("answered"), F.col("fetched_at"))).alias("first_failure"),
    )
    joined = per_spell.join(known, ["ticker", "spell"], "full").select(
        "ticker", "spell",
        # A stored spell without this time has had its alert.
        F.when(F.col("stored"), F.col("quiet_since")).otherwise(F.col("begun")).alias("quiet_since"),
        (F.coalesce("failures", F.lit(0)) + F.coalesce("new_failures", F.lit(0))).alias("failures"),
        F.coalesce("failing_since", "first_failure").alias("failing_since"), "begun",
    )
    following = Window.partitionBy("ticker").orderBy("spell")
    due = F.col("quiet_since") + F.make_dt_interval(F.lit(days))
    ended = joined.withColumn("next_answer", F.lead("begun").over(following)).withColumn("due", due)
    ended = ended.withColumn("is_silent", F.coalesce(F.coalesce("next_answer", latest) > F.col("due"), F.lit(False)))
    ended = ended.checkpoint(eager=True)
    silent = ended.where("is_silent").select(
        "ticker", F.lit("silent").alias("kind"), F.col("quiet_since").alias("since"), F.col("due").alias("alerted_at")
    )
    append_new(wh, "vendor_alert", repeated.unionByName(silent), ALERT_KEY)
    standing = ended.where("next_answer IS NULL").select(
        "ticker", F.when(~F.col("is_silent"), F.col("quiet_since")).alias("quiet_since"), "failures", "failing_since",
        latest.alias("latest"), F.lit(batch_id).cast("long").alias("batch"),
    )
    replace_table(wh, "vendor_watch", standing)


def start_vendor_watch(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str, glob=None, files_per_batch=None):
    """Run the watch over every file of the request log available in ``source``; resumes from ``checkpoint``."""
    log = file_stream(spark, source, schemas.PRICE_FETCHES, glob=glob, files_per_batch=files_per_batch)
    return run_available(log.writeStream.foreachBatch(lambda batch, i: watch_requests(wh, batch, i)), checkpoint)


def vendor_failure_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed request log of ``folder``; all alerts."""
    wh = new_warehouse(spark, "vendor-watch")
    start_vendor_watch(spark, landed_pattern(folder, "price_fetches"), wh, wh.path("_checkpoints/vendor_watch"))
    return wh.read("vendor_alert")

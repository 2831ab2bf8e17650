"""The incremental filing-index load.

Quarters after the stored watermark are planned, their fetched documents
parsed, and new keyed rows appended. The watermark is the largest
(year, quarter) of the stored rows, taken from their filing dates, so a
misdated row can move it; quarters at or before it are not revisited
unless the latest one is reopened.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.functions import as_date, timestamp_literal
from tickerhouse.operators.index import plan_index_quarters, watermark_number
from tickerhouse.sinks.tables import append_new, ensure_table
from tickerhouse.sources.master_index import parsed_with_documents, readable_documents
from tickerhouse.sources.providers import fetch_texts_live
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir

# Among parsed rows sharing a key, the row from the earliest document quarter
# and fetch wins, so each inserted row is reported under one quarter.
ROW_PREFERENCE = ("doc_year", "doc_quarter", "fetched_at", "page_id", "line_no")

# Order of rows in written index files: by filing date first, so each row
# group covers a narrow range of dates.
FILED_ORDER = ("date_filed", "cik", "form_type", "filename")


@dataclass
class IndexLoad:
    inserted: DataFrame  # appended rows with doc_year and doc_quarter
    count: int
    per_quarter: DataFrame  # (year, quarter, inserted) by document quarter
    failures: DataFrame | None = None  # live loads: (year, quarter, url, http_status, message) of files not obtained


def fetched_index_pages(plan: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetched master-index files as index documents: one page per planned quarter."""
    return plan.select("year", "quarter", "url").join(fetched, "url").select(
        (F.col("year") * 4 + F.col("quarter") - 1).cast("long").alias("page_id"), "year", "quarter",
        F.lit(1).alias("page_no"), "http_status", "fetched_at", "body", "url", "message",
    )


def fetch_quarters(plan: DataFrame, fetcher) -> tuple[DataFrame, DataFrame]:
    """Ask ``fetcher`` for the index file of every planned quarter: the documents, and the failures with their errors."""
    ensure_checkpoint_dir(plan.sparkSession)
    asked = fetched_index_pages(plan, fetch_texts_live(plan.select("url"), fetcher)).checkpoint(eager=True)
    good = F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
    return asked, asked.where(~good).select("year", "quarter", "url", "http_status", "message")


def load_filing_index(
    wh: Warehouse, pages: DataFrame | None, as_of, from_year: int = 1994, reopen_latest: bool = False, fetcher=None
) -> IndexLoad:
    """Run the index load for ``as_of`` over ``wh``'s ``raw_filing_index``.

    Documents count when fetched before ``as_of`` with status 200; failed and
    headerless documents are skipped. The quarter plan is broadcast: it has
    at most one row per calendar quarter since ``from_year``.

    Without ``pages``, ``fetcher``, a callable from a URL to (status, text), is
    asked for the file of every planned quarter; failed ones are in ``failures``.

    Over a non-empty table the parsed rows are checkpointed, and the keyed
    append compares them only with stored rows filed within their range of
    filing dates (the date is part of the key, so nothing is missed).
    Appended files are sorted by filing date, so Parquet row-group
    statistics let that scan skip the rest of the index instead of
    shuffling all of its keys.
    """
    ensure_table(wh, "raw_filing_index")
    ensure_checkpoint_dir(wh.spark)
    stored = wh.read("raw_filing_index")
    watermark = watermark_number(stored)
    plan = plan_index_quarters(wh.spark, watermark, as_of, from_year, reopen_latest)
    failures = None
    if fetcher is not None:
        asked, failures = fetch_quarters(plan, fetcher)
        visible = readable_documents(asked)
    else:
        visible = readable_documents(pages).where(F.col("fetched_at") < timestamp_literal(as_of))
    docs = visible.join(F.broadcast(plan.select("year", "quarter")), ["year", "quarter"], "left_semi")
    parsed = parsed_with_documents(docs)
    low = high = None
    if watermark is not None:
        # Something is stored: bound the comparison (an empty table needs none).
        parsed = parsed.checkpoint(eager=True)
        low, high = parsed.agg(F.min("date_filed"), F.max("date_filed")).first()
    inserted, count = append_new(
        wh,
        "raw_filing_index",
        parsed,
        schemas.RAW_FILING_INDEX_KEY,
        first=list(ROW_PREFERENCE),
        extra=("doc_year", "doc_quarter"),
        stored_where=None if low is None else F.col("date_filed").between(F.lit(low), F.lit(high)),
        sort_by=FILED_ORDER,
    )
    # Quarters whose rows were all stored before, or count under an earlier quarter, show 0.
    quarter = [F.col("doc_year").alias("year"), F.col("doc_quarter").alias("quarter")]
    per_quarter = (
        parsed.select(*quarter, F.lit(0).alias("n")).distinct()
        .unionByName(inserted.select(*quarter, F.lit(1).alias("n")))
        .groupBy("year", "quarter").agg(F.sum("n").alias("inserted"))
    )
    return IndexLoad(inserted, count, per_quarter, failures)


def arrival_days(pages: DataFrame, start, end) -> list[dt.date]:
    """Days in [start, end] on which the visible documents or the planned quarters change.

    A daily load between two such days finds the same documents, the same
    planned quarters and an already-updated table, so it appends nothing;
    replaying only these days stores the same table as replaying every day.
    Only distinct fetch days come back to the driver.
    """
    first, last = as_date(start), as_date(end)
    fetch_days = {
        r["d"]
        for r in readable_documents(pages)
        .select(F.to_date("fetched_at").alias("d"))
        .where((F.col("d") >= F.lit(first)) & (F.col("d") <= F.lit(last)))
        .distinct()
        .collect()
    }
    # The run of day D plans through the quarter of D + 1, so the plan grows on
    # the last day of each quarter.
    quarter_ends = set()
    day = first
    while day <= last:
        if (day + dt.timedelta(days=1)).day == 1 and (day + dt.timedelta(days=1)).month in (1, 4, 7, 10):
            quarter_ends.add(day)
        day += dt.timedelta(days=1)
    return sorted(fetch_days | quarter_ends | {first})


def replay_index_loads(wh: Warehouse, pages: DataFrame, start, end, from_year: int = 1994) -> list[int]:
    """Replay the daily index load from ``start`` through ``end``.

    The run of day D uses ``as_of`` = D + 1 at midnight, so documents fetched
    up to the end of D are visible. Days on which nothing can change are
    skipped (see :func:`arrival_days`).
    """
    counts = []
    for day in arrival_days(pages, start, end):
        counts.append(load_filing_index(wh, pages, day + dt.timedelta(days=1), from_year).count)
    return counts


def replay_index_loads_in_one_pass(wh: Warehouse, pages: DataFrame, start, end, from_year: int = 1994) -> int:
    """Store what :func:`replay_index_loads` stores, with one parse and one keyed append.

    Returns the number of rows appended. It rests on three facts about the
    daily rule:

    * the run of day D sees documents fetched by the end of D and plans
      through the quarter of D + 1, so a document is first eligible on the
      later of its fetch day (or ``start``) and the day before its quarter
      begins;
    * the watermark never goes down, so a document not loaded on that day
      (its quarter at or below the watermark) is never loaded;
    * a run moves the watermark to the largest filing quarter among the rows
      of the documents it loads (a row whose key was already stored has the
      same filing date, so the same quarter).

    The parsed rows are checkpointed once. Only the largest row quarter per
    (run day, document quarter) reaches the driver, which is bounded by the
    calendar, not by the data; the watermark is stepped through those run
    days there, and the (run day, quarter) pairs that load are broadcast
    back to pick the rows. Among rows sharing a key the earliest run wins,
    then the same preference as the daily load.
    """
    ensure_table(wh, "raw_filing_index")
    ensure_checkpoint_dir(wh.spark)
    first, last = as_date(start), as_date(end)
    watermark = watermark_number(wh.read("raw_filing_index"))
    visible = readable_documents(pages).where(F.col("fetched_at") < timestamp_literal(last + dt.timedelta(days=1)))
    quarter_begins = F.make_date("doc_year", F.col("doc_quarter") * 3 - 2, F.lit(1))
    run_day = F.greatest(F.lit(first), F.to_date("fetched_at"), F.date_sub(quarter_begins, 1))
    doc_q = F.col("doc_year") * 4 + F.col("doc_quarter") - 1
    rows = (
        parsed_with_documents(visible)
        .withColumn("run_day", run_day)
        .withColumn("_doc_q", doc_q)
        .where((F.col("run_day") <= F.lit(last)) & (F.col("_doc_q") >= from_year * 4))
        .checkpoint(eager=True)
    )
    summary = (
        rows.groupBy("run_day", "_doc_q")
        .agg(F.max(F.col("year") * 4 + F.col("quarter") - 1).alias("_row_q"))
        .orderBy("run_day", "_doc_q")
        .collect()
    )
    loaded = []
    mark = watermark
    day, moved = None, None
    for r in summary + [None]:
        if r is None or r["run_day"] != day:
            if moved is not None:
                mark = moved if mark is None else max(mark, moved)
            if r is None:
                break
            day, moved, floor = r["run_day"], None, (from_year * 4 - 1 if mark is None else mark)
        if r["_doc_q"] > floor:
            loaded.append((r["run_day"], int(r["_doc_q"])))
            moved = r["_row_q"] if moved is None else max(moved, r["_row_q"])
    if not loaded:
        return 0
    pairs = wh.spark.createDataFrame(loaded, "run_day date, _doc_q int")
    chosen = rows.join(F.broadcast(pairs), ["run_day", "_doc_q"], "left_semi")
    _, count = append_new(
        wh,
        "raw_filing_index",
        chosen,
        schemas.RAW_FILING_INDEX_KEY,
        first=["run_day", *ROW_PREFERENCE],
        sort_by=FILED_ORDER,
    )
    return count


def lost_index_rows(stored: DataFrame, pages: DataFrame, as_of) -> DataFrame:
    """Per document quarter, the parsed index rows of documents visible before ``as_of`` that were never stored.

    After a replay of the daily load every visible document of a planned
    quarter has been loaded, so a row still missing was lost to the
    watermark rule: its quarter had been reached or passed by the time the
    document arrived. Returns year, quarter (the document's), documents
    (distinct documents with a lost row), lost_rows (distinct lost keys)
    and the first and last fetch time among those documents. Lines the
    parser rejects are reported by the parse rejects, not here.

    One anti join on the key against the stored table, then an aggregate
    by document quarter whose distinct counts are computed in two partial
    steps, so a quarter holding most of the index is still spread over
    many tasks.
    """
    key = list(schemas.RAW_FILING_INDEX_KEY)
    visible = readable_documents(pages).where(F.col("fetched_at") < timestamp_literal(as_of))
    lost = parsed_with_documents(visible).join(stored.select(*key), key, "left_anti")
    return lost.groupBy(F.col("doc_year").alias("year"), F.col("doc_quarter").alias("quarter")).agg(
        F.count_distinct("page_id").alias("documents"),
        F.count_distinct(*key).alias("lost_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )

"""The filing text load: recompute the queue, fetch each URL once, append new records.

The queue is recomputed from the stored tables on every run, so a stopped
run is finished by running it again. Record keys are found and
deduplicated on keys and fetch ids; the text is joined in once, for the
rows that will actually be appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.functions import ARCHIVE_ROOT, accession_from_filename
from tickerhouse.operators.checks import Rule, run_checks
from tickerhouse.operators.filings import filing_download_queue, record_keys, records_from_keys
from tickerhouse.operators.keyed import new_rows, one_per_key
from tickerhouse.sinks.tables import append_counted, ensure_table, replace_table
from tickerhouse.sources.providers import fetch_texts_live
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir

# Among records sharing (ticker, accession), the smallest of these wins.
RECORD_PREFERENCE = ("form_type", "filing_date", "cik", "fetch_id")


@dataclass
class FilingLoad:
    appended: DataFrame
    count: int
    repeated_accessions: int  # accessions stored under more than one ticker after the run
    outcomes: DataFrame | None = None  # live loads: per queued (ticker, accession) its status, message and text


def rebuild_queue(wh: Warehouse) -> DataFrame:
    """Replace ``stg_filing_download_queue`` from the stored index, companies and filings."""
    ensure_table(wh, "raw_filing")
    queue = filing_download_queue(wh.read("raw_filing_index"), wh.read("dim_cik"), wh.read("raw_filing"))
    replace_table(wh, "stg_filing_download_queue", queue)
    return wh.read("stg_filing_download_queue")


def fetched_filing_docs(fetched: DataFrame) -> DataFrame:
    """Fetched filing texts (one row per URL) in the shape of landed fetches, with the fetch's message."""
    return fetched.select(
        F.xxhash64("url").alias("fetch_id"), F.substring("url", len(ARCHIVE_ROOT) + 1, 1 << 30).alias("filename"),
        "http_status", "fetched_at", "body", "message",
    )


def live_text_outcomes(queue: DataFrame, fetched: DataFrame) -> DataFrame:
    """What became of each queued (ticker, accession): ``stored`` with its text, ``empty`` or ``failed``.

    If several queued files share a (ticker, accession), the outcome is that of the file whose text is
    stored. It is ``empty`` or ``failed`` only if none could be stored. Files are compared without their texts.
    """
    got = F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
    status = F.when(~got, "failed").when(F.length("body") == 0, "empty").otherwise("stored")
    answers = fetched.select("filename", "fetch_id", "message", status.alias("status"))
    tried = queue.join(answers, "filename").select(
        "ticker", "cik", accession_from_filename(F.col("filename")).alias("accession"), "form_type",
        F.col("date_filed").alias("filing_date"), "status", "message", "filename", "fetch_id",
    )
    order = F.array_position(F.array(F.lit("stored"), F.lit("empty"), F.lit("failed")), F.col("status"))
    chosen = one_per_key(tried, schemas.RAW_FILING_KEY, first=[order, *RECORD_PREFERENCE])
    texts = fetched.select("filename", "body")
    return chosen.join(texts, "filename").select(
        "ticker", "cik", "accession", "form_type", "filing_date", "status", "message",
        F.when(F.col("status") == "stored", F.col("body")).alias("content"),
    )


def load_filing_texts(wh: Warehouse, filing_docs: DataFrame | None, downloaded_at, fetcher=None) -> FilingLoad:
    """Fetch and store text for every queued filing not stored yet.

    Each filename's text is its latest good fetch; failed or empty fetches
    give no record and do not stop the run. Only new (ticker, accession)
    keys are appended. Without ``filing_docs``, ``fetcher``, a callable from a URL to
    (status, text), is asked once for each queued URL.
    """
    ensure_table(wh, "raw_filing")
    stored = wh.read("raw_filing")
    queue = rebuild_queue(wh)
    outcomes = None
    if fetcher is not None:
        ensure_checkpoint_dir(wh.spark)
        fetched = fetch_texts_live(queue.select(F.col("full_url").alias("url")), fetcher)
        filing_docs = fetched_filing_docs(fetched).checkpoint(eager=True)
        outcomes = live_text_outcomes(queue, filing_docs)
    keys = new_rows(record_keys(queue, filing_docs), stored, schemas.RAW_FILING_KEY, first=list(RECORD_PREFERENCE))
    records = records_from_keys(keys, filing_docs, downloaded_at)
    appended, count = append_counted(wh, "raw_filing", records, sort_by=schemas.RAW_FILING_KEY)
    check = run_checks({"raw_filing": wh.read("raw_filing")}, [Rule("raw_filing", ("accession",), "unique")])
    repeated = check.first()["failures"]
    return FilingLoad(appended, count, int(repeated), outcomes)

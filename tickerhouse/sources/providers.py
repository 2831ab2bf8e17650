"""Live fetching inside cluster tasks through user-supplied callables.

A provider is a plain Python callable. Spark spreads the requests over
``concurrency`` tasks with ``repartition`` and calls the provider from
``mapInPandas``, so at most ``concurrency`` requests are in flight. Each
answer leaves the task before the next request, so a task holds one at a time. Every
failure comes back as a row with a status and a message instead of
stopping the job.

Spark may retry a task, so a request can be repeated: land the results
(write them) before depending on them.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIVE_BAR_SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, volume bigint, "
    "status string, message string"
)
LIVE_DOC_SCHEMA = "url string, http_status int, body string, fetched_at timestamp_ntz, message string"

PriceVendor = Callable[[str, "dt.date | None", dt.date], pd.DataFrame]
TextFetcher = Callable[[str], tuple[int, "str | None"]]

REQUIRED_BAR_COLUMNS = ("date", "open", "high", "low", "close", "volume")


def _bars_from_answer(ticker: str, answer: pd.DataFrame | None) -> tuple[pd.DataFrame, str, str | None]:
    if answer is None or len(answer) == 0:
        return pd.DataFrame(), "empty", None
    frame = answer.reset_index() if "date" not in [str(c).lower() for c in answer.columns] else answer
    frame = frame.rename(columns={c: str(c).lower() for c in frame.columns})
    missing = [c for c in REQUIRED_BAR_COLUMNS if c not in frame.columns]
    if missing:
        return pd.DataFrame(), "missing_columns", "missing " + ",".join(missing)
    out = frame[list(REQUIRED_BAR_COLUMNS)].copy()
    # Values of other types raise here, where the failure is still the ticker's own.
    out["date"] = pd.to_datetime(out["date"]).dt.date
    for column in ("open", "high", "low", "close"):
        out[column] = pd.to_numeric(out[column]).astype("float64")
    out["volume"] = pd.to_numeric(out["volume"]).astype("Int64")
    out.insert(0, "ticker", ticker)
    return out, "ok", None


def fetch_price_bars_live(plan: DataFrame, vendor: PriceVendor, concurrency: int = 8) -> DataFrame:
    """Ask ``vendor`` for every planned ticker's range inside tasks; bars and failures as rows.

    A ticker with no bars in its range, missing columns or an error gives one row with a
    null date and its status. ``vendor(ticker, start, end)`` gets inclusive
    dates; ``start`` is None for a full-history request. Bars outside the asked
    range are dropped: storing a later one would make the next load skip the days before it.
    """
    asked = plan.where(F.col("action") != "up_to_date").select("ticker", "range_start", "range_end")

    columns = ["ticker", *REQUIRED_BAR_COLUMNS, "status", "message"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ticker, start, end in batch[["ticker", "range_start", "range_end"]].itertuples(index=False):
                start = None if pd.isna(start) else start
                try:
                    bars, status, message = _bars_from_answer(ticker, vendor(ticker, start, end))
                    if status == "ok":
                        bars = bars[(bars["date"] <= end) & (start is None or bars["date"] >= start)]
                except Exception as exc:  # a failed request is a row, not a failed job
                    bars, status, message = pd.DataFrame(), "error", f"{type(exc).__name__}: {exc}"
                if bars.empty:
                    bars = pd.DataFrame({"ticker": [ticker], "date": [None]})
                yield bars.assign(status=status, message=message).reindex(columns=columns)

    return asked.repartition(concurrency).mapInPandas(run, LIVE_BAR_SCHEMA)


def fetch_texts_live(urls: DataFrame, fetcher: TextFetcher, concurrency: int = 8) -> DataFrame:
    """Fetch each distinct ``url`` once inside tasks: status, body, arrival time, error message."""
    distinct = urls.select("url").distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                try:
                    status, body = fetcher(url)
                    status, message = None if status is None else int(status), None
                    if body is not None:
                        body.encode()  # raises if it is not a text that can be stored
                except Exception as exc:  # a failed request is a row, not a failed job
                    status, body, message = None, None, f"{type(exc).__name__}: {exc}"
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                row = pd.DataFrame(
                    [(url, status, body, now, message)], columns=["url", "http_status", "body", "fetched_at", "message"]
                )
                yield row.astype({"http_status": "Int32"})

    return distinct.repartition(concurrency).mapInPandas(run, LIVE_DOC_SCHEMA)


def decoded(data: bytes, charset: str | None) -> str:
    """A text by the first of its declared charset, UTF-8 and Latin-1 that fits."""
    for name in (charset, "utf-8"):
        try:
            return data.decode(name) if name else data.decode("ascii")
        except (UnicodeDecodeError, LookupError):
            continue
    return data.decode("latin-1")


class HttpTextFetcher:
    """GET a URL (http, https or ftp) with a timeout, a few retries on 429, 5xx and lost connections, and a pause between requests.

    Text is decoded by the answer's own charset, else as UTF-8, else as Latin-1, which fits any bytes.
    The archive asks clients to identify themselves, so a ``user_agent`` is required.
    """

    def __init__(self, user_agent: str, timeout: float = 30.0, retries: int = 2, pause: float = 0.1):
        self.user_agent = user_agent
        self.timeout = timeout
        self.retries = retries
        self.pause = pause

    def __call__(self, url: str) -> tuple[int, str | None]:
        attempt = 0
        while True:
            request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    body = decoded(response.read(), response.headers.get_content_charset())
                    time.sleep(self.pause)
                    return response.status or 200, body  # FTP has no status
            except urllib.error.HTTPError as err:
                if err.code not in (429, 500, 502, 503, 504) or attempt >= self.retries:
                    return err.code, None
            except OSError:  # a timeout or a lost connection
                if attempt >= self.retries:
                    raise
            attempt += 1
            time.sleep(self.pause * (2**attempt))

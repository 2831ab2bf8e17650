"""Column expressions built from Spark's own functions."""

from tickerhouse.functions.dates import (
    as_date,
    as_timestamp,
    timestamp_literal,
    is_weekday,
    previous_weekday,
    quarter_number,
    weekdays_between,
)
from tickerhouse.functions.text import (
    ARCHIVE_ROOT,
    MASTER_INDEX_URL,
    accession_from_filename,
    archive_url,
    header_value,
    normalize_ticker,
    pad_cik,
)

__all__ = [
    "ARCHIVE_ROOT",
    "MASTER_INDEX_URL",
    "accession_from_filename",
    "archive_url",
    "as_date",
    "as_timestamp",
    "timestamp_literal",
    "header_value",
    "is_weekday",
    "normalize_ticker",
    "pad_cik",
    "previous_weekday",
    "quarter_number",
    "weekdays_between",
]

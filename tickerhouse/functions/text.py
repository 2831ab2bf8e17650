"""String expressions shared by the loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of every archive URL: the queue appends the index path to it.
ARCHIVE_ROOT = "https://www.sec.gov/Archives/"

# Quarterly master index location; year and quarter are filled in.
MASTER_INDEX_URL = "https://www.sec.gov/Archives/edgar/full-index/{year}/QTR{quarter}/master.idx"


def pad_cik(cik: Column) -> Column:
    """Left-pad a company number with zeros to 10 characters.

    ``lpad`` truncates longer strings, so values of 10 characters or more
    are kept whole.
    """
    return F.when(F.length(cik) < 10, F.lpad(cik, 10, "0")).otherwise(cik)


def normalize_ticker(ticker: Column) -> Column:
    """Remove leading and trailing space characters (tabs stay) and lower-case."""
    return F.lower(F.trim(ticker))


def accession_from_filename(filename: Column) -> Column:
    """The last '/'-separated segment of an index path with every '.txt' removed."""
    return F.replace(F.substring_index(filename, "/", -1), F.lit(".txt"), F.lit(""))


def archive_url(filename: Column) -> Column:
    """Full URL of an index path; null in, null out."""
    return F.concat(F.lit(ARCHIVE_ROOT), filename)


def header_value(content: Column, label: str) -> Column:
    """Value after ``label`` on the first line carrying it, trimmed of spaces and tabs.

    Null when the label does not occur in the text.
    """
    pattern = label.replace("(", r"\(").replace(")", r"\)") + r"([^\n]*)"
    value = F.regexp_extract(content, pattern, 1)
    return F.when(F.instr(content, label) > 0, F.trim(value, F.lit(" \t")))

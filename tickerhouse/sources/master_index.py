"""Quarterly master-index documents into ``raw_filing_index`` rows.

A document is a preamble, a header line beginning ``CIK|``, a line of
dashes, then one pipe-separated line per filing. The parse is built from
Spark string and array functions; each document is exploded into its lines
inside one task, so no line ever crosses a shuffle on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.functions import pad_cik

INDEX_COLUMNS = ("cik", "company_name", "form_type", "date_filed", "filename", "year", "quarter")

# Header line that starts the filing lines of a master index; only a line feed ends a line.
HEADER_PATTERN = r"(?md)^CIK\|"


def index_date(text):
    """A real calendar day of the years 1 to 9999, written ``yyyy-MM-dd`` or ``yyyyMMdd``, else null."""
    written = F.when(text.rlike(r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})\z"), text)
    return F.coalesce(F.try_to_date(written, "yyyy-MM-dd"), F.try_to_date(written, "yyyyMMdd"))


def readable_documents(pages: DataFrame) -> DataFrame:
    """Fetched documents worth parsing: status 200 with a body."""
    return pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def with_header(docs: DataFrame) -> DataFrame:
    """Add ``header_at``, the character position of the first line beginning 'CIK|' (0 if none)."""
    return docs.withColumn("header_at", F.regexp_instr("body", F.lit(HEADER_PATTERN)))


def index_lines(docs: DataFrame, keep: tuple[str, ...] = ("page_id", "year", "quarter", "fetched_at")) -> DataFrame:
    """Every line after the header of each document that has one.

    Columns: the document columns in ``keep`` (renamed with a ``doc_``
    prefix for ``year``/``quarter``), ``line_no`` (1-based within the body,
    lines split at line feeds) and ``line``.
    """
    headed = with_header(docs).where(F.col("header_at") > 0)
    prefix = F.substr(F.col("body"), F.lit(1), F.col("header_at") - 1)
    lines_before = F.length(prefix) - F.length(F.replace(prefix, F.lit("\n"), F.lit("")))
    rest = F.split(F.substr(F.col("body"), F.col("header_at")), "\n", -1)
    renamed = [F.col(c).alias(f"doc_{c}") if c in ("year", "quarter") else F.col(c) for c in keep]
    exploded = headed.select(
        *renamed,
        (lines_before + 1).alias("_header_line"),
        F.posexplode(F.slice(rest, 2, F.greatest(F.size(rest) - 1, F.lit(1)))).alias("_pos", "line"),
    )
    return exploded.select(
        *[c if c not in ("year", "quarter") else f"doc_{c}" for c in keep],
        (F.col("_header_line") + 1 + F.col("_pos")).cast("int").alias("line_no"),
        "line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split index lines into fields and keep the well-formed ones.

    A line is kept with exactly five '|'-separated fields (none trimmed) and
    a readable date. The company number is padded to 10 characters; year and
    quarter come from the filing date, not from the document.
    """
    fields = F.split(F.col("line"), r"\|", -1)
    split = lines.withColumn("_f", fields).where(F.size("_f") == 5)
    dated = split.withColumn("date_filed", index_date(F.col("_f")[3])).where(F.col("date_filed").isNotNull())
    extra = [c for c in lines.columns if c not in ("line",)]
    return dated.select(
        *extra,
        pad_cik(F.col("_f")[0]).alias("cik"),
        F.col("_f")[1].alias("company_name"),
        F.col("_f")[2].alias("form_type"),
        "date_filed",
        F.col("_f")[4].alias("filename"),
        F.year("date_filed").alias("year"),
        F.quarter("date_filed").alias("quarter"),
    )


def parse_master_index(pages: DataFrame) -> DataFrame:
    """``raw_filing_index`` rows of every readable document; repeated lines give repeated rows."""
    return parse_lines(index_lines(readable_documents(pages), keep=())).select(*INDEX_COLUMNS)


def parsed_with_documents(pages: DataFrame) -> DataFrame:
    """Parsed rows with the document they came from: page_id, doc_year, doc_quarter, fetched_at, line_no."""
    return parse_lines(index_lines(readable_documents(pages)))


def index_parse_rejects(pages: DataFrame) -> DataFrame:
    """Index lines and documents the parser drops, each with a reason.

    ``no_header`` for a readable document without a header line;
    ``field_count`` for a line that does not split into five fields;
    ``bad_date`` for five fields whose date is not a real day. Empty lines
    and lines made only of dashes are not considered.
    """
    docs = readable_documents(pages)
    headerless = with_header(docs).where(F.col("header_at") == 0).select(
        "page_id",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
        F.lit("no_header").alias("reason"),
    )
    lines = index_lines(docs, keep=("page_id",)).where((F.col("line") != "") & ~F.col("line").rlike(r"\A-+\z"))
    fields = F.split(F.col("line"), r"\|", -1)
    reason = F.when(F.size(fields) != 5, "field_count").when(index_date(fields[3]).isNull(), "bad_date")
    bad = lines.select("page_id", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
    return headerless.unionByName(bad)


def misdated_index_rows(pages: DataFrame) -> DataFrame:
    """Parsed rows whose own quarter differs from the quarter of the document that listed them."""
    parsed = parsed_with_documents(pages)
    return parsed.where(
        (F.col("year") != F.col("doc_year")) | (F.col("quarter") != F.col("doc_quarter"))
    ).select("page_id", "doc_year", "doc_quarter", "cik", "form_type", "date_filed", "filename")

"""Declared data tests: not-null, unique and composite-key checks over stored tables.

Per table, all not-null counts come from one aggregate. A unique or key
check counts the distinct non-null values (or complete key tuples) that
occur more than once, with a ``groupBy`` whose partial step runs before the
shuffle. The results of every check are unioned into one DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    table: str
    columns: tuple[str, ...]
    check: str  # 'not_null', 'unique' or 'key'


def _rules(table: str, not_null: Sequence[str] = (), unique: Sequence[str] = (), key: Sequence[str] = ()):
    out = [Rule(table, (c,), "not_null") for c in not_null]
    out += [Rule(table, (c,), "unique") for c in unique]
    if key:
        out.append(Rule(table, tuple(key), "key"))
    return out


# The declared tests of the stored tables, plus the composite keys of the raw tables.
DECLARED_RULES: tuple[Rule, ...] = tuple(
    _rules("raw_price", not_null=("ticker", "date", "close"))
    + _rules("raw_filing_index", not_null=("cik", "form_type", "date_filed", "filename"))
    + _rules("raw_filing", not_null=("ticker", "cik", "accession"), unique=("accession",))
    + _rules("dim_cik", not_null=("ticker", "cik"))
    + _rules("fct_ticker_data_quality", not_null=("ticker",), unique=("ticker",))
    + _rules("raw_price", key=("ticker", "date"))
    + _rules("raw_filing_index", key=("cik", "form_type", "date_filed", "filename"))
    + _rules("raw_filing", key=("ticker", "accession"))
)


def _result(table: str, columns: Sequence[str], check: str, failures) -> list:
    return [
        F.lit(table).alias("table"),
        F.lit(",".join(columns)).alias("columns"),
        F.lit(check).alias("check"),
        failures.cast("long").alias("failures"),
    ]


def _not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """All not-null checks of one table from a single aggregate, one output row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_n{i}").alias("n")) for i, c in enumerate(columns)])
    )
    return counts.select(per_column.alias("_r")).select(
        F.lit(table).alias("table"),
        F.col("_r.c").alias("columns"),
        F.lit("not_null").alias("check"),
        F.col("_r.n").cast("long").alias("failures"),
    )


def _repeats(df: DataFrame, table: str, columns: Sequence[str], check: str) -> DataFrame:
    repeated = (
        df.select(*columns)
        .dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("_f")).select(*_result(table, columns, check, F.col("_f")))


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = DECLARED_RULES) -> DataFrame:
    """One row per check: table, columns (joined by ','), check, failures, passed."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for r in rules:
        if r.check == "not_null":
            by_table.setdefault(r.table, []).append(r.columns[0])
    for table, cols in by_table.items():
        parts.append(_not_null(tables[table], table, cols))
    for r in rules:
        if r.check in ("unique", "key"):
            parts.append(_repeats(tables[r.table], r.table, r.columns, r.check))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def failed_checks(results: DataFrame) -> DataFrame:
    return results.where(~F.col("passed"))

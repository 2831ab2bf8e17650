"""Writes to stored tables: create if missing, keyed append, full replace, CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.utils import AnalysisException

from tickerhouse.operators.keyed import new_rows
from tickerhouse.warehouse import Warehouse, ensure_checkpoint_dir


def ensure_table(wh: Warehouse, name: str) -> None:
    """Create an empty stored table if it does not exist; an existing one is left alone."""
    if wh.exists(name):
        return
    wh.spark.createDataFrame([], wh.schema(name)).write.parquet(wh.new_version(name))


def append_rows(wh: Warehouse, name: str, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
    """Append already-checked rows, all or none; files are sorted by ``sort_by`` for min/max pruning.

    They go to a folder of their own, which readers use once it is complete.
    """
    ensure_table(wh, name)
    out = rows.select(*wh.schema(name).fieldNames())
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(wh.new_append(name))


def append_counted(wh: Warehouse, name: str, rows: DataFrame, sort_by: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Append rows already known to be new; return them, checkpointed, and their count.

    The rows are checkpointed to the cluster's checkpoint folder before the
    write. They are usually found with an anti join against the table being
    appended to; without that cut, a later look at them would re-run the
    join against the grown table and find nothing.
    """
    ensure_checkpoint_dir(wh.spark)
    added = rows.checkpoint(eager=True)
    count = added.count()
    if count:
        append_rows(wh, name, added, sort_by=sort_by)
    return added, count


def append_new(
    wh: Warehouse,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    first: Sequence[Column | str] = (),
    last: Sequence[Column | str] = (),
    extra: Sequence[str] = (),
    stored_where: Column | None = None,
    sort_by: Sequence[str] | None = None,
    unique: bool = False,
) -> tuple[DataFrame, int]:
    """Append the rows of ``batch`` whose key is new to table ``name``; return them and their count.

    ``first``/``last`` choose among batch rows sharing a key (see
    :func:`one_per_key`). ``extra`` keeps columns beyond the table's own in
    the returned rows, for reports; they are not stored.

    ``stored_where`` limits the stored rows the batch is compared with. The
    caller vouches that every stored row sharing a key with the batch
    passes it, as a bound on a date key at the batch's first date does; the
    filter then reaches the Parquet scan, which skips files whose footers
    lie outside it. ``sort_by`` orders the written files (default: the key).
    ``unique`` says that the batch has no key twice, which saves an aggregation.
    """
    ensure_table(wh, name)
    existing = wh.read(name)
    if stored_where is not None:
        existing = existing.where(stored_where)
    own = list(wh.schema(name).fieldNames())
    columns = own + [c for c in extra if c not in own]
    added = new_rows(batch, existing, keys, first=first, last=last, unique=unique).select(*columns)
    return append_counted(wh, name, added, sort_by=keys if sort_by is None else sort_by)


def replace_table(wh: Warehouse, name: str, df: DataFrame) -> int:
    """Replace a stored table in full and return its row count.

    The rows are written once, as a new version, which becomes the table when
    it is complete. Until then, and after a failure at any point, readers see
    the old table. ``df`` may read the table that it replaces.
    """
    df.select(*wh.schema(name).fieldNames()).write.mode("errorifexists").parquet(wh.new_version(name))
    return wh.read(name).count()


def export_csv(
    df: DataFrame,
    path: str,
    quote_all: bool = False,
    keep_existing_column: str | None = None,
) -> bool:
    """Write ``df`` as one CSV file with a header into folder ``path``; return whether it wrote.

    With ``keep_existing_column``, an existing export that has that column
    and at least one row is left alone. Values are written unchanged (Spark's
    writer would trim surrounding spaces by default). With ``quote_all``,
    every non-null field is quoted and inner quotes are doubled; nulls stay empty.
    """
    spark = df.sparkSession
    if keep_existing_column is not None:
        try:
            current = spark.read.csv(path, header=True)
            if keep_existing_column in current.columns and not current.isEmpty():
                return False
        except AnalysisException:
            pass
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", quote_all)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return True

"""Dated copies of all stored tables, and their return into a warehouse.

A backup is a folder of Parquet tables named by its date and time. Its list of tables is written
last, so a backup that was cut short is never listed or restored.
"""

from __future__ import annotations

import datetime as dt

from tickerhouse import schemas
from tickerhouse.sinks.tables import replace_table
from tickerhouse.warehouse import Warehouse

CONTENTS = "_contents"


def _complete(wh: Warehouse, root: str, name: str) -> bool:
    path = wh.spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{CONTENTS}/_SUCCESS")
    return path.getFileSystem(wh.spark._jsc.hadoopConfiguration()).exists(path)


def list_backups(wh: Warehouse, root: str) -> list[str]:
    """The names of the complete backups in folder ``root``, oldest first."""
    marks = wh.spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/{CONTENTS}/_SUCCESS")
    found = marks.getFileSystem(wh.spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getParent().getName() for status in found or [])


def back_up(wh: Warehouse, root: str, now: dt.datetime | None = None) -> str:
    """Copy every stored table to a new folder in ``root``; return the backup's name."""
    name = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H%M%S.%f")
    tables = [table for table in schemas.STORED if wh.exists(table)]
    for table in tables:
        wh.read(table).write.mode("errorifexists").parquet(f"{root}/{name}/{table}")
    listed = wh.spark.createDataFrame([(table,) for table in tables], "name string")
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{name}/{CONTENTS}")
    return name


def restore(wh: Warehouse, root: str, name: str) -> dict[str, int]:
    """Make the tables of a backup the stored ones again; return their row counts.

    An unknown or unfinished backup is an error before any table is touched.
    Tables that the backup does not have stay as they are.
    """
    if not _complete(wh, root, name):
        raise LookupError(f"{root} has no complete backup {name}; it has {', '.join(list_backups(wh, root)) or 'none'}")
    tables = [row.name for row in wh.spark.read.parquet(f"{root}/{name}/{CONTENTS}").collect()]
    copies = {t: wh.spark.read.schema(wh.schema(t)).parquet(f"{root}/{name}/{t}") for t in sorted(tables)}
    return {table: replace_table(wh, table, copy) for table, copy in copies.items()}

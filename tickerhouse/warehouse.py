"""Where stored tables live.

A :class:`Warehouse` is a root folder on any Hadoop-compatible file system
(HDFS, object store, or a local folder in tests). Each stored table is a
folder of Parquet folders: versions, and appends to them. Spark marks a folder
that was written to the end with a ``_SUCCESS`` file; the newest such
version and its marked appends are the table. A write that fails half-way leaves no mark, so none of its rows are seen.
Old versions stay until someone deletes them; :meth:`Warehouse.old_versions` lists them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerhouse import schemas


class Warehouse:
    """A folder of Parquet tables with fixed schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _complete_folders(self, name: str) -> list[str]:
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/v*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def versions(self, name: str) -> list[str]:
        """The folders of a table's complete versions, oldest first, without what was appended to them."""
        return [folder for folder in self._complete_folders(name) if "+" not in folder.rsplit("/", 1)[1]]

    def folders(self, name: str) -> list[str]:
        """All folders that make up the table now: its newest version and the complete appends to it."""
        last = self.versions(name)[-1:]
        return [folder for folder in self._complete_folders(name) if last and folder.split("+")[0] == last[0]]

    def old_versions(self, name: str) -> list[str]:
        """Folders that no new reader uses and that may be deleted once running readers have ended."""
        used = set(self.folders(name))
        return [folder for folder in self._complete_folders(name) if folder not in used]

    def new_version(self, name: str) -> str:
        """The folder for a table's next version."""
        last = self.versions(name)[-1:]
        number = int(last[0].rsplit("/v", 1)[1].split("-")[0]) + 1 if last else 1
        return f"{self.path(name)}/v{number:08d}-{uuid.uuid4().hex[:8]}"

    def new_append(self, name: str) -> str:
        """The folder for rows added to a table's newest version."""
        return f"{self.versions(name)[-1]}+{uuid.uuid4().hex[:12]}"

    def schema(self, name: str) -> StructType:
        return schemas.STORED[name]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, missing_ok: bool = False, schema: StructType | None = None) -> DataFrame:
        """Scan a stored table; a missing one is an error unless ``missing_ok``."""
        schema = schema or self.schema(name)
        folders = self.folders(name)
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        if not missing_ok:
            raise LookupError(f"the warehouse {self.root} has no table {name}")
        return self.spark.createDataFrame([], schema)


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's stored tables, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the directory set on the
    SparkContext), which a cluster points at shared storage. Each call returns
    a new subfolder, so runs never see each other's tables.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running a load"
        )
    return f"{base.rstrip('/')}/tickerhouse-{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set the SparkContext folder from the session setting."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(base)


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a fresh scratch folder."""
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, scratch_root(spark, purpose))

"""Loading the input tables and finding a shared folder for job output.

Tables are parquet files named ``<name>.parquet`` under one folder. Only the
columns a job names are read, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# How much of a stream's waiting files one batch takes. Every batch has fixed costs, so small files are read together.
BATCH_BYTES = 2 << 30


def read_table(
    spark: SparkSession, root: str, name: str, columns: list[str] | tuple[str, ...] | None = None, schema: str | None = None
) -> DataFrame:
    """``spark.read.parquet('<root>/<name>.parquet')``, optionally projected.

    With a ``schema`` the columns and types are fixed: files that have others stop the job, and columns they lack are null.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The table ``<root>/<name>.parquet`` as a stream of files, whether it is a folder of part files or one file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(target).isDirectory():
        return reader.parquet(path)
    # Spark takes only folders as stream paths: read the parent, and of it this file alone.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def utc_micros(text: str) -> int:
    """Microseconds since 1970 of an ISO date and time in UTC, whatever the session's time zone is."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate tables and results there, so a lost executor never
    takes state with it. The folder must be set by whoever creates the session.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder for one job run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


class SharedFiles:
    """Small text files in a folder of the session's file systems, for what is too small to be a table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """The files in the folder; none if it does not exist."""
        folder = self._path(self.folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(folder)) if self._files.exists(folder) else []

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(f"{self.folder}/{name}"))
        try:
            return self._text.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> bool:
        """Write a new file, which appears whole or not at all. False if there is one of that name."""
        target, draft = self._path(f"{self.folder}/{name}"), self._path(f"{self.folder}-drafts/{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        self._files.mkdirs(target.getParent())
        return not self._files.exists(target) and self._files.rename(draft, target)

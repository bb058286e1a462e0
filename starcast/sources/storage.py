"""Table storage on the cluster's shared file system.

Results reused by several steps are written under ``spark.checkpoint.dir`` rather
than cached. A materialized table survives executor loss, truncates the lineage and has a known size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.session import run_concurrently, releasing_shuffles

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# By default Parquet buffers 100 rows before its first page size check, too many for multi-megabyte packed rows.
LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}


@dataclass(frozen=True)
class Folder:
    """A folder of named Parquet tables. Each write overwrites only the target table."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def claim(self, name: str) -> str:
        """Reserve an output name and return its path, which is then safe to overwrite.

        A hidden marker file records this library's ownership. Existing data without one raises ``FileExistsError``.
        """
        fs, marker = (self / f".{name}.starcast")._locate()
        if not fs.exists(marker):
            if fs.exists((self / name)._locate()[1]):
                raise FileExistsError(
                    f"{(self / name).path} exists and is not an output of this library"
                )
            fs.createNewFile(marker)
        return (self / name).path

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write a table with any extra Parquet ``options`` and return a DataFrame that reads it back."""
        writer = rows.write.mode("overwrite").options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS, **options
        )
        with releasing_shuffles(rows.sparkSession):
            writer.partitionBy(*partition_by).parquet(self.claim(name))
        return self.read(name, rows.schema)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently."""
        return run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def write_once(self, name: str, rows: DataFrame) -> DataFrame:
        """Like ``write``, but reuse the table if a previous run already committed it."""
        return (
            self.read(name, rows.schema) if self.has(name) else self.write(name, rows)
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet((self / name).path)

    def names(self, pattern: str) -> list[str]:
        """List the names of files and folders that match a glob pattern."""
        fs, glob_path = (self / pattern)._locate()
        return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]

    def remember(self, setting: str, value: object) -> str:
        """Return the setting's persisted value, storing ``value`` in a marker file if none exists yet."""
        if markers := self.names(f".{setting}=*"):
            return markers[0].partition("=")[2]
        fs, marker = (self / f".{setting}={value}")._locate()
        fs.createNewFile(marker)
        return str(value)

    def finished(self, pattern: str) -> list[str]:
        """List the names of committed tables (those with a ``_SUCCESS`` marker) that match a glob pattern."""
        fs, marker_glob = (self / pattern / "_SUCCESS")._locate()
        return [
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(marker_glob) or []
        ]

    def has(self, *names: str) -> bool:
        """Return whether all the named tables are committed."""
        return all(self.finished(name) for name in names)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


_scratch: ContextVar[Folder | None] = ContextVar("scratch", default=None)


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="starcast-")).as_uri()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


def new_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder under the checkpoint directory."""
    return (
        Folder(spark, get_checkpoint_root(spark))
        / f"starcast-{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    The table is deleted when the enclosing ``scratch_scope`` exits or, if there is none, on application exit.
    """
    scratch_dir = _scratch.get()
    table_dir = (
        scratch_dir / uuid.uuid4().hex
        if scratch_dir
        else new_folder(rows.sparkSession, "scratch")
    )
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**LARGE_ROW_OPTIONS).parquet(table_dir.path)
    if not scratch_dir:
        fs, path = table_dir._locate()
        fs.deleteOnExit(path)
    return table_dir.spark.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder for the block and delete it on exit.

    Tables materialized inside are read through ``spark``, and must not be used afterwards.
    """
    folder = new_folder(spark, "scratch")
    token = _scratch.set(folder)
    try:
        yield
    finally:
        _scratch.reset(token)
        fs, path = folder._locate()
        fs.delete(path, True)

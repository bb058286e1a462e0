"""Versioned Parquet tables with incremental, idempotent writes.

Each version has its own folder, visible to readers only once committed. Retrying an interrupted write
overwrites that folder, so no rows are lost or duplicated. Write cost is proportional to the size of the change.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import StructType

from starcast.operators.joins import lookup
from starcast.session import shuffle_partitions
from starcast.sources.storage import Folder


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of a table into subfolders by an ID ``column``, so that selective reads scan few files."""

    folder: Folder
    column: str

    @cached_property
    def count(self) -> int:
        """The number of buckets, fixed at the shuffle partition count of the first session to use the table."""
        return int(
            self.folder.remember("buckets", shuffle_partitions(self.folder.spark))
        )

    def of_row(self) -> Column:
        return expr(
            f"int(pmod(xxhash64(bigint({self.column})), {self.count})) AS bucket"
        )

    def touched_by(self, df: DataFrame) -> set[int]:
        return {row.bucket for row in df.select(self.of_row()).distinct().collect()}


@dataclass(frozen=True)
class AppendTable:
    """A table read as the union of its versions. ``schema`` is a DDL string; ``options`` go to the Parquet writer."""

    folder: Folder
    schema: str
    buckets: BucketSpec | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def versions(self, before: float = math.inf) -> list[int]:
        committed_versions = (
            int(name.removeprefix("version="))
            for name in self.folder.finished("version=*")
        )
        return sorted(version for version in committed_versions if version < before)

    def buckets_of(self, version: int) -> set[int]:
        return {
            int(name.removeprefix("bucket="))
            for name in self.folder.names(f"version={version}/bucket=*")
        }

    def write(self, version: int, df: DataFrame) -> None:
        df = df.to(StructType.fromDDL(self.schema))
        if self.buckets:
            bucketed_df = df.select("*", self.buckets.of_row()).hint(
                "rebalance", "bucket"
            )
            df = bucketed_df.sortWithinPartitions("bucket", self.buckets.column)
        self.folder.write(
            f"version={version}",
            df,
            partition_by=["bucket"] if self.buckets else [],
            **self.options,
        )

    def read_versions(
        self, versions: Sequence[int], buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given versions with a ``version`` column, pruning partitions to ``buckets`` if provided."""
        spark = self.folder.spark
        schema = f"{self.schema}, version long"
        if not versions or buckets is not None and not buckets:
            return spark.createDataFrame([], schema).limit(0)
        paths = [(self.folder / f"version={version}").path for version in versions]
        reader = spark.read.schema(f"{schema}, bucket int" if self.buckets else schema)
        df = reader.option("basePath", self.folder.path).parquet(*paths)
        if buckets is not None:
            df = df.filter(f"bucket IN ({', '.join(map(str, buckets))})")
        return df.drop("bucket") if self.buckets else df

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        return self.read_versions(self.versions(), buckets).drop("version")


class KeyedTable:
    """A merge-on-read table that exposes the latest row for each ``key``.

    Version 0 is the initial snapshot. To delete a key, write a tombstone: a row for which ``alive`` is false.
    The table is compacted every ``compact_after`` versions to keep reads fast. If ``bucket_by`` names an ID
    column in the key, compaction and key lookups scan only the affected buckets. Cleanup of old versions is
    left to the table owner's retention policy.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: list[str],
        alive: str = "true",
        compact_after: int = 64,
        bucket_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.key = key
        self.alive = alive
        self.compact_after = compact_after
        self._buckets = BucketSpec(folder, bucket_by) if bucket_by else None
        self._snapshots = AppendTable(
            folder / "snapshots", schema, self._buckets, options or {}
        )
        self._changes = AppendTable(
            folder / "changes", schema, self._buckets, options or {}
        )

    def initialize(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot if no snapshot exists yet."""
        if not self._snapshots.versions():
            self._snapshots.write(0, build_snapshot())

    def next_version(self) -> int:
        return max(self._changes.versions(), default=0) + 1

    def write(self, version: int, changes_df: DataFrame) -> None:
        """Upsert one row per key. Only the latest version may be overwritten."""
        if len(pending_versions := self._uncompacted(version)) >= self.compact_after:
            buckets = self._touched_by(self._changes.read_versions(pending_versions))
            self._snapshots.write(version - 1, self._rows(version, buckets))
        self._changes.write(version, changes_df)

    def read(
        self,
        before: float = math.inf,
        keys: DataFrame | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read the table state prior to version ``before``. ``keys`` filters rows on some or all key columns."""
        df = self._rows(before, None if keys is None else self._touched_by(keys), keys)
        return df if with_deleted else df.filter(self.alive)

    def unmerged(self, before: float = math.inf) -> DataFrame:
        """Return unmerged rows, including superseded rows and tombstones. A key's highest ``version`` is current."""
        return self._compacted(before, None).unionByName(
            self._changes.read_versions(self._uncompacted(before))
        )

    def _touched_by(self, df: DataFrame) -> set[int] | None:
        """Return the buckets that the keys in ``df`` hash to, or None for all buckets."""
        return (
            self._buckets.touched_by(df)
            if self._buckets and self._buckets.column in df.columns
            else None
        )

    def _rows(
        self, before: float, buckets: set[int] | None, keys: DataFrame | None = None
    ) -> DataFrame:
        versions = self._uncompacted(before)
        snapshot_df, changes_df = self._compacted(
            before, buckets
        ), self._changes.read_versions(versions, buckets)
        if keys is not None:
            snapshot_df, changes_df = self._select(snapshot_df, keys), self._select(
                changes_df, keys
            )
        if len(versions) > 1:
            value_cols = [name for name in changes_df.columns if name not in self.key]
            latest_df = changes_df.groupBy(self.key).agg(
                max_by(struct(*value_cols), "version").alias("row")
            )
            changes_df = latest_df.select(*self.key, "row.*")
        return (
            snapshot_df.join(changes_df, self.key, "left_anti")
            .unionByName(changes_df)
            .select(snapshot_df.columns)
            .drop("version")
        )

    def _select(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join ``df`` to ``keys``. Only a partial key can be skewed, so a full key uses a plain join."""
        join_fn = DataFrame.join if set(keys.columns) == set(self.key) else lookup
        return join_fn(df, keys, keys.columns, "left_semi")

    def _compacted(self, before: float, buckets: set[int] | None) -> DataFrame:
        """Read each bucket from the latest snapshot that contains it."""
        snapshot_versions = self._snapshots.versions(before)
        if not self._buckets or len(snapshot_versions) < 2:
            return self._snapshots.read_versions(snapshot_versions[-1:], buckets)
        remaining_buckets = set(
            range(self._buckets.count) if buckets is None else buckets
        )
        snapshot_dfs = [self._snapshots.read_versions([])]
        while remaining_buckets and snapshot_versions:
            version = snapshot_versions.pop()
            matched_buckets = remaining_buckets & self._snapshots.buckets_of(version)
            snapshot_dfs.append(
                self._snapshots.read_versions([version], matched_buckets)
            )
            remaining_buckets -= matched_buckets
        return reduce(DataFrame.union, snapshot_dfs)

    def _uncompacted(self, before: float) -> list[int]:
        """Return the change versions written since the latest snapshot."""
        snapshot_version = max(self._snapshots.versions(before), default=0)
        return [
            version
            for version in self._changes.versions(before)
            if version > snapshot_version
        ]

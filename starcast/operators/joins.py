"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from starcast.functions.numeric import deterministic_uniform
from starcast.kernels.payloads import pack_groups, unpack_group
from starcast.session import shuffle_partitions

# Row counts above which a key is hot: in a lookup, and on either side of a many-to-many join, respectively.
ROWS_PER_SALT = 2_000
TILE_SIDE = 1_024

SAMPLED_ROWS_PER_HOT_KEY = 64

# If there are more hot keys than this, only those with at least 1 / MAX_HOT_KEYS of their total load are salted.
MAX_HOT_KEYS = 10_000

# Maximum on-disk bytes of a table that one task may load into a hash table.
HASHED_BYTES_PER_TASK = 32 << 20


def size_in_bytes(table: DataFrame) -> int:
    """Return the file size of a materialized table, or Spark's size estimate for a derived DataFrame."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(table) <= threshold


def assign_salt(rows: DataFrame, n_salts: str) -> Column:
    """Assign each row to one of ``n_salts`` salt buckets (a single bucket if ``n_salts`` is null).

    Only integer columns are hashed, because they are deterministic across task retries, unlike
    floating-point sums and random numbers.
    """
    integer_cols = ", ".join(
        name for name, dtype in rows.dtypes if dtype in ("int", "bigint")
    )
    return expr(f"int(pmod(xxhash64({integer_cols}), coalesce({n_salts}, 1)))")


def explode_salts(n_salts: str) -> Column:
    """Replicate each row to all ``n_salts`` salt buckets (a single bucket if ``n_salts`` is null)."""
    return expr(f"explode(sequence(0, int(coalesce({n_salts}, 1)) - 1))")


def _estimate_key_counts(
    rows: DataFrame, keys: list[str], threshold: int, sample_by: str | None = None
) -> DataFrame:
    """Estimate each key's ``count`` from a sample large enough to detect keys with ``threshold`` rows.

    The counts only affect partitioning, so sampling error cannot change a result.
    """
    fraction = min(SAMPLED_ROWS_PER_HOT_KEY / threshold, 1.0)
    if sample_by is None:
        sample = rows.select(keys).sample(fraction, seed=0)
    else:
        sample = rows.filter(deterministic_uniform(sample_by, seed=0) < fraction)
    return sample.groupBy(keys).agg((count("*") / fraction).alias("count"))


def _select_largest_keys(keys: DataFrame, size: str) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` keys, collected once so both sides of a join see the same set, or None if empty."""
    largest = keys.limit(MAX_HOT_KEYS + 1).toArrow()
    if largest.num_rows > MAX_HOT_KEYS:
        total = keys.selectExpr(f"sum({size})").first()[0]
        largest = keys.filter(expr(size) >= total / MAX_HOT_KEYS).toArrow()
    return (
        broadcast(keys.sparkSession.createDataFrame(largest))
        if largest.num_rows
        else None
    )


def _find_hot_keys(counts: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys whose ``count`` is too large for one task, each with its number of salts."""
    n_salts = f"least(ceil(count / {ROWS_PER_SALT}), {4 * shuffle_partitions(counts.sparkSession)}) AS n_salts"
    aliased_cols = [f"{name} AS hot_{name}" for name in (*keys, "count")]
    return _select_largest_keys(
        counts.filter(f"count > {ROWS_PER_SALT}").selectExpr(*aliased_cols, n_salts),
        "hot_count",
    )


def _is_hot(keys: list[str]) -> Column:
    return expr(" AND ".join(f"{key} <=> hot_{key}" for key in keys))


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], salt: Column
) -> DataFrame:
    return rows.join(hot_keys, _is_hot(keys), "left").select(
        *rows.columns, salt.alias("salt")
    )


@dataclass(frozen=True)
class LookupJoin:
    """A many-to-one join, planned once and reusable for any table with the same join keys.

    A small table is broadcast. Otherwise the rows of each hot key, including null, are salted across tasks.
    The join is then a shuffle hash join if the table's partitions are small enough, and a sort-merge join if not.
    """

    keys: list[str]
    strategy: Literal["broadcast", "shuffle_hash"] | None
    hot_keys: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        table: DataFrame,
        on: str | list[str],
        sample_by: str | None = None,
    ) -> LookupJoin:
        """Plan the join from a sample of ``rows``. Sampling evaluates them, so they should be materialized or cheap.

        If they come from an upstream join, pass its key as ``sample_by`` to push the sampling below that join.
        """
        keys = [on] if isinstance(on, str) else on
        return cls.from_counts(
            _estimate_key_counts(rows, keys, ROWS_PER_SALT, sample_by), table, keys
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, table: DataFrame, keys: list[str]
    ) -> LookupJoin:
        """Plan the join from each key's exact or estimated row ``count``. ``counts`` is evaluated only if needed."""
        if fits_broadcast(table):
            return cls(keys, "broadcast")
        fits_hash_join = (
            size_in_bytes(table)
            <= shuffle_partitions(table.sparkSession) * HASHED_BYTES_PER_TASK
        )
        return cls(
            keys,
            "shuffle_hash" if fits_hash_join else None,
            _find_hot_keys(counts, keys),
        )

    def in_key_order(self) -> LookupJoin:
        """Prefer sort-merge to shuffle hash, so copies of a wide row are adjacent and compress in a later shuffle."""
        return self if self.strategy == "broadcast" else replace(self, strategy=None)

    def join(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        keys = self.keys
        if self.hot_keys is not None:
            rows = _add_salt(rows, self.hot_keys, keys, assign_salt(rows, "n_salts"))
            table = _add_salt(table, self.hot_keys, keys, explode_salts("n_salts"))
            keys = [*keys, "salt"]
        return rows.join(
            table.hint(self.strategy) if self.strategy else table, keys, how
        ).drop("salt")


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with skewed keys to a table that has one row per key."""
    return LookupJoin.prepare(rows, table, on).join(rows, table, how)


def join_lookups(
    rows: DataFrame,
    tables_by_key: dict[str, DataFrame],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join several lookup tables, given as a mapping from join key to table.

    If ``rows`` is expensive to compute, pass a materialized table with the same keys as ``like`` for hot key detection.
    """
    joined = rows
    for key, table in tables_by_key.items():
        joined = LookupJoin.prepare(rows if like is None else like, table, key).join(
            joined, table, how
        )
    return joined


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with regular keys and the rows with hot keys (None if there are no hot keys)."""
    hot_keys = _find_hot_keys(_estimate_key_counts(rows, [key], ROWS_PER_SALT), [key])
    if hot_keys is None:
        return rows, None
    return rows.join(hot_keys, _is_hot([key]), "left_anti"), rows.join(
        hot_keys, _is_hot([key]), "left_semi"
    )


def group_round_robin(
    rows: DataFrame, number: str, n_groups: float = math.inf
) -> GroupedData:
    """Group by the 0-based id column ``number``, partitioning round-robin since few groups would hash unevenly."""
    return rows.repartitionById(
        min(n_groups, shuffle_partitions(rows.sparkSession)), number
    ).groupBy(number)


def map_groups(
    rows: DataFrame,
    number: str,
    n_groups: int,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` in one task per 0-based group id ``number``, holding the group in memory and streaming output."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(pa.Table.from_batches(list(batches)))

    return (
        rows.repartitionById(n_groups, number)
        .groupBy(number)
        .applyInArrow(process_group, schema)
    )


def pack_for_shuffle(
    rows: DataFrame, number: str, func: Callable
) -> tuple[DataFrame, Callable]:
    """Pack numeric rows for a shuffle by ``number``, and wrap ``func`` to accept a packed group.

    Only double columns may contain nulls, which are unpacked as NaN.
    """
    columns = rows.columns
    packed = rows.mapInArrow(
        partial(pack_groups, number=number), f"{number} int, payload binary"
    )
    return packed, lambda group: func(unpack_group(group, columns))


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to a small set of ``keys``, so a later join does not shuffle rows that cannot match."""
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return table.join(broadcast(keys), keys.columns, "left_semi")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Perform a many-to-many inner join in tiles of up to about ``TILE_SIDE`` rows per side.

    A hot key is salted on both sides, and each combination of two salts becomes a separate join key.
    ``key_counts`` bounds each key's row counts as ``n_left`` and ``n_right``; if omitted, they are estimated.
    """
    if key_counts is None:
        fraction = min(SAMPLED_ROWS_PER_HOT_KEY / TILE_SIDE, 1.0)
        tagged_keys = left.selectExpr(key, "1 AS n_left", "0 AS n_right").union(
            right.selectExpr(key, "0", "1")
        )
        estimates = [
            (F.sum(side) / fraction).alias(side) for side in ("n_left", "n_right")
        ]
        key_counts = tagged_keys.sample(fraction, seed=0).groupBy(key).agg(*estimates)
    grids = key_counts.selectExpr(
        key,
        f"greatest(ceil(n_left / {TILE_SIDE}), 1) AS n_tile_rows",
        f"greatest(ceil(n_right / {TILE_SIDE}), 1) AS n_tile_columns",
    )
    grids = _select_largest_keys(
        grids.filter("n_tile_rows * n_tile_columns > 1"), "n_tile_rows * n_tile_columns"
    )
    join_keys = [key] if grids is None else [key, "tile_row", "tile_column"]

    def partition_by_tile(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        if grids is not None:
            salts = assign_salt(rows, f"n_{salt_col}s").alias(salt_col), explode_salts(
                f"n_{replica_col}s"
            ).alias(replica_col)
            rows = rows.join(grids, key, "left").select(*rows.columns, *salts)
        # Set the partition count explicitly: the cost depends on the output size, which Spark cannot estimate.
        return rows.repartition(shuffle_partitions(rows.sparkSession), *join_keys)

    tiled_left = partition_by_tile(left, "tile_row", "tile_column")
    tiled_right = partition_by_tile(right, "tile_column", "tile_row")
    return tiled_left.join(tiled_right.hint("merge"), join_keys).drop(
        "tile_row", "tile_column"
    )

"""Ranking and row numbering without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starcast.operators.joins import lookup
from starcast.sources.storage import materialize


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column named by ``rank``.

    Spark also applies the window group limit before the shuffle, so a hot group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(f"{rank} <= {k}")


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into evenly sized partitions, adding the partition id ``slice`` and a ``sequence`` counter within it.

    The result is materialized because partition boundaries can change between evaluations.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS sequence",
        )
    )


def compute_partition_offsets(
    df: DataFrame, partition_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """For each partition of a group, compute the ``offset`` that maps ``sequence`` to a 1-based position in the group.

    The running sum processes one row per partition rather than every input row.
    """
    partition_stats = df.groupBy(*group_cols, *partition_cols).agg(
        expr("count(*) AS n"), expr("min(sequence) AS first")
    )
    running_count = F.sum("n").over(
        Window.partitionBy(*group_cols).orderBy(*partition_cols)
    )
    return materialize(
        partition_stats.select(
            *group_cols,
            *partition_cols,
            (running_count + expr("1 - n - first")).alias("offset"),
        )
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. ``order_by`` must leave no ties."""
    partitioned = range_partition(df, [*group_cols, *order_by])
    with_offsets = lookup(
        partitioned,
        compute_partition_offsets(partitioned, ["slice"], group_cols),
        [*group_cols, "slice"],
    )
    return with_offsets.selectExpr(*df.columns, "sequence + offset AS position")

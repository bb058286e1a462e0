"""CSV exports of predictions (sorted numerically by user, then item) and test pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcast.operators.joins import lookup
from starcast.operators.ordering import compute_partition_offsets
from starcast.schema import USER_ITEM_KEY
from starcast.session import shuffle_partitions
from starcast.sources.storage import SUCCESS_MARKER_OPTIONS, Folder, materialize
from starcast.sources.text import with_sequence, with_file_metadata

# The header expected by downstream consumers.
EXPORT_HEADER = ("UserId", "MovieId", "Pred_rating")
EXPORT_NAME = "predictions"

# Spark pads part file numbers to five digits. Above this limit, file name order would not match row order.
MAX_FILES = 100_000


def write_predictions(
    predictions: DataFrame, output: Folder, single_file: bool = False
) -> None:
    """Write or overwrite the ``predictions`` folder in ``output``. Rows are globally sorted in file name order.

    ``single_file`` writes all rows to one file in a single task, so use it only for small exports.
    """
    df = predictions.select(*USER_ITEM_KEY, "prediction")
    if single_file:
        partitioned_df = df.repartition(1)
    elif shuffle_partitions(output.spark) > MAX_FILES:
        partitioned_df = df.repartitionByRange(MAX_FILES, *USER_ITEM_KEY)
    else:
        partitioned_df = df.repartitionByRange(*USER_ITEM_KEY)
    writer = (
        partitioned_df.sortWithinPartitions(USER_ITEM_KEY)
        .toDF(*EXPORT_HEADER)
        .write.options(**SUCCESS_MARKER_OPTIONS)
    )
    writer.csv(output.claim(EXPORT_NAME), mode="overwrite", header=True)


def write_test_pairs(pairs: DataFrame, output: Folder) -> None:
    """Write or overwrite the ``test_pairs`` folder in ``output``, in the input format of the rating jobs."""
    writer = (
        pairs.select(USER_ITEM_KEY)
        .toDF(*EXPORT_HEADER[:2])
        .write.options(**SUCCESS_MARKER_OPTIONS)
    )
    writer.csv(output.claim("test_pairs"), mode="overwrite", header=True)


def read_predictions(output: Folder) -> DataFrame:
    """Read exported predictions, adding a 1-based ``row_no`` across all files in file name order."""
    lines = with_sequence(
        with_file_metadata(output.spark.read.text((output / EXPORT_NAME).path))
    )
    parsed_df = materialize(
        lines.filter(lines.line != ",".join(EXPORT_HEADER))
        .selectExpr("file_uri", "split", "sequence", "split(line, ',') AS parts")
        .selectExpr(
            "* EXCEPT (parts)",
            "bigint(parts[0]) AS user_id",
            "bigint(parts[1]) AS item_id",
            "double(parts[2]) AS prediction",
        )
    )
    split_key = ["file_uri", "split"]
    joined_df = lookup(
        parsed_df, compute_partition_offsets(parsed_df, split_key), split_key
    )
    return joined_df.selectExpr(
        *USER_ITEM_KEY, "sequence + offset AS row_no", "prediction"
    )

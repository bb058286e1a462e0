"""Input and output helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.cleaning import Holdout, rating_matrix
from starcast.operators.joins import lookup
from starcast.sources.storage import Folder, materialize, new_folder
from starcast.sources.tables import read_table

LIST_LENGTH = 10
MIN_LIKED_RATING = 4.0


def read_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Read and clean the ``ratings`` table, then split it into train and test sets using ``test_pairs``."""
    return Holdout.split(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "test_pairs"),
    )


def read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the full ``ratings`` table."""
    return rating_matrix(read_table(spark, data_dir, "ratings"))


def get_liked_pairs(holdout: Holdout) -> DataFrame:
    """Return the held-out pairs rated at least ``MIN_LIKED_RATING`` by users in the training set."""
    users = materialize(holdout.train.select("user_id").distinct())
    return materialize(
        lookup(
            holdout.test.filter(f"rating >= {MIN_LIKED_RATING}"),
            users,
            "user_id",
            "left_semi",
        )
    )


def resolve_output_folder(
    spark: SparkSession, output: str | None, label: str
) -> Folder:
    return Folder(spark, output) if output else new_folder(spark, label)

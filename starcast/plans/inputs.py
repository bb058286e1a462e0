"""Jobs for validating, cleaning and splitting the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.cleaning import audit, dedupe, latest_pairs
from starcast.operators.feed import RatingTable
from starcast.plans.common import resolve_output_folder, read_holdout
from starcast.sources.export import write_test_pairs
from starcast.sources.tables import read_table
from starcast.sources.text import (
    PAIR_FIELDS,
    RATING_FIELDS,
    parse_line_table,
    get_rejected_lines,
)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from both archived text inputs, with their source location and rejection reason."""
    rejected_ratings, rejected_pairs = (
        get_rejected_lines(
            parse_line_table(read_table(spark, data_dir, table_name), fields)
        ).selectExpr(
            f"'{table_name}' AS source_table", "line_no", "file_name", "line", "reason"
        )
        for table_name, fields in (
            ("rating_lines", RATING_FIELDS),
            ("test_pair_lines", PAIR_FIELDS),
        )
    )
    return resolve_output_folder(spark, output, "validation").write(
        "quarantine", rejected_ratings.union(rejected_pairs)
    )


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations: duplicate pairs, null or out-of-range ratings and unrated test pairs."""
    return audit(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "test_pairs"),
    )


def dedupe_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate by user and item, writing each pair's highest valid rating and its count of valid rows."""
    return resolve_output_folder(spark, output, "clean").write(
        "ratings", dedupe(read_table(spark, data_dir, "ratings"))
    )


def make_test_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the latest 20% of each user's rated items as test pairs and write them as text for the rating jobs."""
    pairs = latest_pairs(read_table(spark, data_dir, "ratings"))
    write_test_pairs(pairs, resolve_output_folder(spark, output, "test-pairs"))
    return pairs


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``train`` and ``test`` tables for reuse across models and return their union, labeled by subset."""
    return (
        read_holdout(spark, data_dir)
        .save(resolve_output_folder(spark, output, "holdout"))
        .labeled()
    )


def merge_rating_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored rating table. The merge is idempotent."""
    table = RatingTable(resolve_output_folder(spark, output, "ratings"))
    table.start_from(read_table(spark, data_dir, "ratings"))
    table.merge(read_table(spark, data_dir, "rating_events"))
    return table.read().drop("rated_at")

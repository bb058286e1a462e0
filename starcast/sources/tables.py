"""Readers for input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the table's existing and newly arriving files in size-limited micro-batches."""
    # The file source treats a plain path as a directory. A glob also matches a single file.
    pattern = f"{data_dir}/{name}.{{parquet}}"
    schema = read_table(spark, data_dir, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )

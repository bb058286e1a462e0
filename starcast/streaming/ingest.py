"""Streaming ingestion of ratings files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by

from starcast.operators.joins import lookup
from starcast.session import run_concurrently
from starcast.sources.storage import Folder, materialize
from starcast.sources.tables import BYTES_PER_BATCH
from starcast.sources.text import (
    RATING_FIELDS,
    with_sequence,
    parse_lines,
    get_rejected_with_line_numbers,
    materialize_parsed,
    with_file_metadata,
)
from starcast.sources.versioned import AppendTable
from starcast.streaming.job import StreamJob


def stream_landing_files(
    spark: SparkSession,
    path: str,
    line_separator: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the lines of new files under ``path``. Each file must arrive complete and under a new name."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return with_file_metadata(reader.text(path, lineSep=line_separator))


class RatingFileIngest(StreamJob):
    """Appends each file from ``stream_landing_files`` to ``ratings`` once, and malformed lines to ``quarantine``.

    The first line of each file is its header. The result has one row per file, with counts covering every line.
    """

    def __init__(self, output: Folder):
        super().__init__(output)
        count_fields = "n_lines long, n_skipped long, n_loaded long, n_rejected long"
        self.ratings = AppendTable(
            output / "ratings",
            "user_id long, item_id long, rating double, file_uri string",
        )
        self.quarantine = AppendTable(
            output / "quarantine",
            "file_name string, line_no long, line string, reason string",
        )
        self.files = AppendTable(
            output / "files", f"file_uri string, {count_fields}, mean_rating double"
        )

    def capture(self, batch_df: DataFrame) -> DataFrame:
        return materialize(with_sequence(batch_df))

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        headers = (
            batch_df.filter("split = 0")
            .groupBy("file_uri")
            .agg(min_by("line", "sequence").alias("header"))
        )
        lines_with_header = lookup(batch_df, materialize(headers), "file_uri")
        parsed = materialize_parsed(
            parse_lines(lines_with_header, RATING_FIELDS, col("header")).drop("header")
        )
        file_stats = parsed.groupBy("file_uri").agg(
            expr("count(*) AS n_lines"),
            expr("count_if(status = 'skipped') AS n_skipped"),
            expr("count_if(status = 'loaded') AS n_loaded"),
            expr("avg(rating) FILTER (WHERE status = 'loaded') AS mean_rating"),
        )
        run_concurrently(
            self.output.spark,
            lambda: self.ratings.write(version, parsed.filter("status = 'loaded'")),
            lambda: self.quarantine.write(
                version, get_rejected_with_line_numbers(parsed)
            ),
        )
        self.files.write(
            version,
            file_stats.selectExpr("*", "n_lines - n_skipped - n_loaded AS n_rejected"),
        )

    def result(self) -> DataFrame:
        return self.files.read()

"""Readers for ratings and test pairs in comma-separated text files.

Fields are parsed by position, extra fields are ignored and quotes are treated literally. Spark's CSV reader is
not used because a stray quote in an ignored field would invalidate the line, and it parses "NaN" as a number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    trim,
    when,
)

from starcast.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    Field,
    starts_with_fields,
)
from starcast.operators.joins import lookup
from starcast.operators.ordering import compute_partition_offsets
from starcast.schema import USER_ITEM_KEY, RATING_COLUMNS, RatingScale
from starcast.sources.storage import Folder, materialize

Fields = Sequence[Field]
PAIR_FIELDS = (
    Field("user_id", INTEGER_PATTERN, "bigint"),
    Field("item_id", INTEGER_PATTERN, "bigint"),
)
RATING_FIELDS = (*PAIR_FIELDS, Field("rating", DECIMAL_PATTERN, "double"))


class MalformedLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


@dataclass(frozen=True)
class TextOptions:
    """Options for reading a text file or a folder of text files.

    header: treat the first line as a header, dropping it and every identical line.
    strict: fail on malformed lines in addition to quarantining them.
    line_separator: the line delimiter. Defaults to any standard line ending.
    """

    header: bool = True
    strict: bool = False
    line_separator: str | None = None


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text scan with its ``file_uri`` and ``split``, the start offset of its input split."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def file_name() -> Column:
    """Extract the URL-decoded file name from ``file_uri``. Plus signs are literal in a URI and are preserved."""
    return expr(
        "url_decode(replace(substring_index(file_uri, '/', -1), '+', '%2B')) AS file_name"
    )


def with_sequence(lines: DataFrame) -> DataFrame:
    """Add a ``sequence`` column that increments within each split. ``lines`` must come directly from the scan."""
    return lines.withColumn("sequence", monotonically_increasing_id())


def parse_lines(lines: DataFrame, fields: Fields, header: Column) -> DataFrame:
    """Parse each ``line`` into typed columns for ``fields`` and add a ``status`` column.

    The status is ``skipped`` for blank lines and headers, ``loaded`` for valid lines, or the first rejection reason.
    Field values are only meaningful for loaded lines.
    """
    line = col("line")
    typed_df = lines.withColumns(
        {
            field.name: field.value(line, position)
            for position, field in enumerate(fields)
        }
    )
    status = (
        when((trim(line) == "") | line.eqNullSafe(header), "skipped")
        .when(
            reduce(
                and_,
                [field.in_range() for field in fields],
                starts_with_fields(line, fields),
            ),
            "loaded",
        )
        .when(size(split(line, ",", len(fields))) < len(fields), "too_few_fields")
    )
    for n_fields, field in enumerate(fields, 1):
        status = status.when(
            ~(starts_with_fields(line, fields[:n_fields]) & field.in_range()),
            f"bad_{field.name}",
        )
    return typed_df.withColumn("status", status)


def materialize_parsed(parsed_df: DataFrame) -> DataFrame:
    """Materialize parsed lines, setting the raw text to null for those that loaded successfully."""
    return materialize(
        parsed_df.withColumn("line", expr("if(status = 'loaded', NULL, line)"))
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("status NOT IN ('loaded', 'skipped')").withColumnRenamed(
        "status", "reason"
    )


def get_rejected_with_line_numbers(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their per-file ``line_no`` and ``reason``. ``parsed_df`` must be materialized."""
    rejected_df = lookup(
        get_rejected_lines(parsed_df),
        compute_partition_offsets(parsed_df, ["split"], ["file_uri"]),
        ["file_uri", "split"],
    )
    return rejected_df.select(
        file_name(), expr("sequence + offset AS line_no"), "line", "reason"
    )


def parse_line_table(lines: DataFrame, fields: Fields) -> DataFrame:
    """Apply ``parse_lines`` to a table of raw lines, using the line with the lowest ``line_no`` as the header."""
    return parse_lines(
        lines, fields, lit(lines.agg(min_by("line", "line_no")).first()[0])
    )


def _read_first_line(text_df: DataFrame, line_separator: str | None) -> str | None:
    """Return the first line of a text scan, reading its files in name order."""
    for uri in sorted(map(unquote, text_df.inputFiles())):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)
        file_df = text_df.sparkSession.read.text(escaped_path, lineSep=line_separator)
        if first_row := file_df.filter("_metadata.file_block_start = 0").first():
            return first_row.value
    return None


def _parse_files(
    spark: SparkSession, path: str, fields: Fields, options: TextOptions
) -> DataFrame:
    text_df = spark.read.text(path, lineSep=options.line_separator)
    header = (
        _read_first_line(text_df, options.line_separator) if options.header else None
    )
    return parse_lines(with_sequence(with_file_metadata(text_df)), fields, lit(header))


def _quarantine(
    parsed_df: DataFrame, output: Folder, name: str, strict: bool
) -> DataFrame:
    """Write rejected lines to ``quarantine/<name>`` in ``output`` and return the valid lines."""
    parsed_df = materialize_parsed(parsed_df)
    malformed_df = (
        (output / "quarantine")
        .write(name, get_rejected_with_line_numbers(parsed_df))
        .filter("reason != 'off_scale'")
    )
    if strict and (first_error := malformed_df.orderBy("file_name", "line_no").first()):
        raise MalformedLineError(
            f"{first_error.file_name}, line {first_error.line_no}: {first_error.reason}"
        )
    return parsed_df.filter("status = 'loaded'")


def read_ratings(
    path: str,
    output: Folder,
    options: TextOptions = TextOptions(),
    scale: RatingScale | None = None,
) -> DataFrame:
    """Ratings as the files have them, with repeats. Malformed lines go to ``quarantine/ratings`` in ``output``.

    Given a ``scale``, so do ratings off that scale, but these do not fail a strict read.
    """
    parsed_df = _parse_files(output.spark, path, RATING_FIELDS, options)
    if scale:
        is_out_of_range = (col("status") == "loaded") & ~scale.holds()
        parsed_df = parsed_df.withColumn(
            "status", when(is_out_of_range, "off_scale").otherwise(col("status"))
        )
    return _quarantine(parsed_df, output, "ratings", options.strict).select(
        RATING_COLUMNS
    )


def read_test_pairs(
    path: str, output: Folder, options: TextOptions = TextOptions()
) -> DataFrame:
    """Pairs as the files have them, with repeats. Malformed lines go to ``quarantine/test_pairs`` in ``output``."""
    parsed_df = _parse_files(output.spark, path, PAIR_FIELDS, options)
    return _quarantine(parsed_df, output, "test_pairs", options.strict).select(
        USER_ITEM_KEY
    )


def load_ratings(
    path: str, output: Folder, options: TextOptions = TextOptions()
) -> DataFrame:
    """Load ratings files into the ``ratings`` table in ``output``."""
    return output.write("ratings", read_ratings(path, output, options))


def load_test_pairs(
    path: str, output: Folder, options: TextOptions = TextOptions()
) -> DataFrame:
    """Load deduplicated pairs into the ``test_pairs`` table in ``output``, with occurrence counts in ``n_lines``."""
    pairs = read_test_pairs(path, output, options)
    return output.write(
        "test_pairs", pairs.groupBy(USER_ITEM_KEY).agg(count("*").alias("n_lines"))
    )

"""Strict parsing of the leading comma-separated fields of a text line."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

# Patterns for ids and ratings. A cast alone would also accept tabs, "NaN", "1d" and hexadecimal numbers.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


@dataclass(frozen=True)
class Field:
    name: str
    form: str
    type: str

    def value(self, line: Column, position: int) -> Column:
        """Parse the number at a zero-based position, or return null. Valid only if ``starts_with_fields`` matches."""
        return substring_index(
            substring_index(line, ",", position + 1), ",", -1
        ).try_cast(self.type)

    def in_range(self) -> Column:
        """Check that this field's column holds a finite number. Values that overflow fail the check."""
        return expr(f"coalesce(abs(double({self.name})) < double('inf'), false)")


def starts_with_fields(line: Column, fields: Sequence[Field]) -> Column:
    """Check that the line's leading fields match the patterns of ``fields``, ignoring surrounding spaces."""
    return line.rlike(
        r"\A" + ",".join(f" *{field.form} *" for field in fields) + r"(?:,|\z)"
    )

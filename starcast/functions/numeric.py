"""Arithmetic on ratings, similarities and vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, signum, when

# Floating-point sums vary slightly with row order. Values are rounded to these decimal places
# before they are ranked or compared, so that results do not depend on the partitioning.
SIMILARITY_DECIMALS = 12
RATING_DECIMALS = 9


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero. Never returns -0.0, and avoids the per-row BigDecimal that ``F.round`` allocates."""
    scale = 10.0**decimals
    return signum(value) * floor(F.abs(value) * scale + 0.5) / scale + 0.0


def round_and_clip_correlation(
    value: Column, decimals: int = SIMILARITY_DECIMALS
) -> Column:
    """Round a cosine similarity or correlation and clip it to [-1, 1]. Nulls are preserved."""
    return when(F.abs(value) > 1, signum(value)).otherwise(
        round_half_away(value, decimals)
    )


def apply_case_amplification(similarity: Column, rho: Column | float) -> Column:
    """Apply case amplification (Breese, Heckerman and Kadie, 1998): shrink weak similarities, preserving the sign."""
    return similarity * F.pow(F.abs(similarity), rho - 1)


def digit_count(count_col: str) -> Column:
    """Return the number of digits in a count: 1 for 1 to 9, 2 for 10 to 99, and 0 for null."""
    return coalesce(F.length(col(count_col).cast("string")), lit(0))


def dot(left: str, right: str, length: int, offset: int = 0) -> Column:
    """Compute the dot product over a slice of two array columns, unrolled to stay within whole-stage codegen."""
    return expr(
        " + ".join(
            f"{left}[{k}] * {right}[{k}]" for k in range(offset, offset + length)
        )
    )


def deterministic_uniform(*columns: str, seed: int) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1), so that task retries produce the same result."""
    return expr(
        f"shiftrightunsigned(xxhash64({seed}, {', '.join(columns)}), 11) / {2**53}D"
    )

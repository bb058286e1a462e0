"""Shared schema definitions: key columns and the rating scale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

USER_ITEM_KEY = ["user_id", "item_id"]
ITEM_PAIR_KEY = ["item_id", "neighbor_id"]
RATING_COLUMNS = ["user_id", "item_id", "rating"]


@dataclass(frozen=True)
class RatingScale:
    """The valid rating range, and the default prediction when both the user and the item are unknown."""

    low: float = 0.0
    high: float = 5.0
    neutral: float = 2.5

    def holds(self, col_name: str = "rating") -> Column:
        """Return a predicate that checks the column is in range, inclusive. Filtering on it drops null and NaN."""
        return col(col_name).between(self.low, self.high)


DEFAULT_SCALE = RatingScale()

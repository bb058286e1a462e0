"""Clean raw ratings into the matrix the models expect: one valid rating per user-item pair."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, when

from starcast.operators.joins import lookup, split_hot_keys
from starcast.operators.ordering import number_rows
from starcast.schema import USER_ITEM_KEY, RATING_COLUMNS, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import Folder, materialize


def dedupe(ratings: DataFrame, scale: RatingScale = DEFAULT_SCALE) -> DataFrame:
    """Return each pair's highest valid rating and its number of valid rows (``n_rows``)."""
    valid_ratings = ratings.filter(scale.holds())
    return valid_ratings.groupBy(USER_ITEM_KEY).agg(
        F.max("rating").alias("rating"), count("*").alias("n_rows")
    )


def _materialize_by_user(
    df: DataFrame, aggregate_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a per-pair aggregate partitioned by user. Only hot keys span multiple partitions.

    Later aggregations by user then shuffle one row per user rather than per rating, for any partition count.
    """
    regular_rows, hot_rows = split_hot_keys(df, "user_id")
    colocated = aggregate_pairs(regular_rows.repartition("user_id"))
    return materialize(
        colocated if hot_rows is None else colocated.union(aggregate_pairs(hot_rows))
    )


def rating_matrix(ratings: DataFrame, scale: RatingScale = DEFAULT_SCALE) -> DataFrame:
    """Deduplicate and materialize the ratings for training."""
    return _materialize_by_user(
        ratings, lambda df: dedupe(df, scale).select(RATING_COLUMNS)
    )


def checksum(ratings: DataFrame) -> str:
    """Return an order-independent checksum of deduplicated ratings."""
    return ratings.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(user_id, item_id, rating)), 0))"
    ).first()[0]


def latest_pairs(
    ratings: DataFrame, divisor: int = 5, scale: RatingScale = DEFAULT_SCALE
) -> DataFrame:
    """Return the latest n // ``divisor`` of each user's n rated items, by and with ``first_rated_at``.

    Pairs without a timestamp count as oldest. On ties, the higher item id counts as later.
    """
    first_rated = materialize(
        ratings.filter(scale.holds())
        .groupBy(USER_ITEM_KEY)
        .agg(F.min("rated_at").alias("first_rated_at"))
    )
    quotas = (
        first_rated.groupBy("user_id")
        .agg(F.expr(f"count(*) DIV {divisor} AS quota"))
        .filter("quota > 0")
    )
    eligible = lookup(first_rated, materialize(quotas), "user_id", "inner")
    ranked = number_rows(
        eligible, ["user_id"], [desc_nulls_last("first_rated_at"), desc("item_id")]
    )
    return ranked.filter("position <= quota").select(*USER_ITEM_KEY, "first_rated_at")


def _union_with_test_pairs(ratings: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Union ratings and test pairs. Grouping the result replaces a join and deduplicates in the same shuffle."""
    return ratings.selectExpr(*RATING_COLUMNS, "false AS listed").union(
        test_pairs.selectExpr(*USER_ITEM_KEY, "double(NULL)", "true")
    )


@dataclass(frozen=True)
class Holdout:
    """Disjoint train and test sets of deduplicated ratings."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def split(
        cls,
        ratings: DataFrame,
        test_pairs: DataFrame,
        scale: RatingScale = DEFAULT_SCALE,
    ) -> Holdout:
        """Hold out ``test_pairs``. Test pairs without a valid rating are excluded from both sets."""
        agg_exprs = F.max("rating").alias("rating"), F.max("listed").alias("listed")
        labeled = _materialize_by_user(
            _union_with_test_pairs(ratings.filter(scale.holds()), test_pairs),
            lambda df: df.groupBy(USER_ITEM_KEY)
            .agg(*agg_exprs)
            .filter("rating IS NOT NULL"),
        )
        return cls(
            labeled.filter("NOT listed").drop("listed"),
            labeled.filter("listed").drop("listed"),
        )

    @classmethod
    def load(cls, folder: Folder) -> Holdout:
        return cls(folder.read("train"), folder.read("test"))

    def save(self, folder: Folder) -> Holdout:
        """Write the ``train`` and ``test`` tables and return the reloaded holdout."""
        return Holdout(*folder.write_all(train=self.train, test=self.test))

    def labeled(self) -> DataFrame:
        """Union the train and test sets, labeled by a ``subset`` column."""
        return self.train.selectExpr("*", "'train' AS subset").union(
            self.test.selectExpr("*", "'test'")
        )


def audit(
    ratings: DataFrame, test_pairs: DataFrame, scale: RatingScale = DEFAULT_SCALE
) -> DataFrame:
    """Count the data quality issues that cleaning would fix or drop: one row (``check_name``, ``n``) per check."""
    valid_rating = when(scale.holds(), col("rating"))
    pair_stats = (
        _union_with_test_pairs(ratings, test_pairs)
        .groupBy(USER_ITEM_KEY)
        .agg(
            F.expr("count_if(NOT listed) AS n_rows"),
            F.expr("count_if(listed) AS n_listed"),
            count("rating").alias("n_filled"),
            count(valid_rating).alias("n_usable"),
            (F.min(valid_rating) < F.max(valid_rating)).alias("conflicting"),
        )
    )
    checks = {
        "rating_rows": "sum(n_rows)",
        "null_ratings": "sum(n_rows - n_filled)",
        "off_scale_ratings": "sum(n_filled - n_usable)",
        "repeated_pairs": "count_if(n_rows > 1)",
        "conflicting_pairs": "count_if(conflicting)",
        "test_rows": "sum(n_listed)",
        "repeated_test_pairs": "count_if(n_listed > 1)",
        "unrated_test_pairs": "count_if(n_listed > 0 AND n_usable = 0)",
    }
    totals = pair_stats.selectExpr(
        *[f"coalesce({expr}, 0) AS {name}" for name, expr in checks.items()]
    )
    return totals.unpivot([], list(checks), "check_name", "n")

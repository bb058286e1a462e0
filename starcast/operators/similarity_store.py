"""A persisted item similarity table, updated incrementally from the rating change feed.

For each pair it stores four sums over the co-raters. These are independent of the item means, so a changed rating
affects only the pairs of that item with the same user's other items. For each item it stores a count per rating
value. Similarity is derived from the pair sums and rating counts at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starcast.functions.numeric import round_and_clip_correlation
from starcast.kernels.pair_tiles import SUM_SCHEMA
from starcast.operators.feed import RatingTable
from starcast.operators.pair_tiles import compute_cosines, compute_updated_sums
from starcast.schema import ITEM_PAIR_KEY, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import Folder, materialize
from starcast.sources.versioned import KeyedTable

RATING_COUNT_KEY = ["item_id", "rating"]


def _sum_rating_counts(rating_counts: DataFrame) -> DataFrame:
    return (
        rating_counts.filter("rating IS NOT NULL")
        .groupBy(RATING_COUNT_KEY)
        .agg(F.sum("count").alias("count"))
    )


def _item_statistics(rating_counts: DataFrame) -> DataFrame:
    """Compute each item's ``count``, ``mean`` and ``norm``. The norm is exactly 0 if all its ratings are equal."""
    means = rating_counts.groupBy("item_id").agg(
        expr("sum(rating * count) / sum(count) AS mean")
    )
    norm = expr(
        "if(count(*) = 1, 0D, sqrt(sum(count * pow(rating - mean, 2)))) AS norm"
    )
    by_item = rating_counts.join(means, "item_id").groupBy("item_id")
    return by_item.agg(F.sum("count").alias("count"), F.max("mean").alias("mean"), norm)


class SimilarityStore:
    """Versioned ratings, pair sums and rating counts. The ratings are written last, which commits a refresh."""

    def __init__(self, folder: Folder, scale: RatingScale = DEFAULT_SCALE):
        self.ratings = RatingTable(folder / "ratings", scale)
        self.pairs = KeyedTable(
            folder / "pairs",
            SUM_SCHEMA,
            ITEM_PAIR_KEY,
            "n_coraters > 0",
            options={"compression": "zstd"},
        )
        self.tallies = KeyedTable(
            folder / "tallies",
            "item_id long, rating double, count long",
            RATING_COUNT_KEY,
            "count > 0",
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the tables from raw ratings, unless a previous run already did."""
        cleaned = self.ratings.start_from(ratings)
        inserts = cleaned.selectExpr("*", "double(NULL) AS old_rating")
        self.pairs.initialize(
            lambda: compute_updated_sums(inserts, self.pairs.unmerged(before=0))
        )
        self.tallies.initialize(lambda: cleaned.groupBy(RATING_COUNT_KEY).count())

    def refresh(self, events: DataFrame) -> None:
        """Upsert or delete the pairs affected by ``events``. Idempotent: replayed events have no effect."""
        version = self.ratings.next_version()
        changes = self.ratings.changes(events, version)
        if changes.isEmpty():
            return
        histories = self.ratings.histories(changes, version)
        self.pairs.write(
            version,
            compute_updated_sums(histories, self.pairs.unmerged(before=version)),
        )
        count_deltas = changes.selectExpr(
            "item_id", "stack(2, rating, 1, old_rating, -1) AS (rating, count)"
        )
        net_deltas = materialize(_sum_rating_counts(count_deltas))
        previous_counts = self.tallies.read(
            before=version, keys=net_deltas.select(RATING_COUNT_KEY)
        )
        self.tallies.write(
            version, _sum_rating_counts(net_deltas.unionByName(previous_counts))
        )
        self.ratings.write(version, changes)

    def read(self) -> DataFrame:
        version = self.ratings.next_version()
        pairs = compute_cosines(
            self.pairs.unmerged(before=version),
            _item_statistics(self.tallies.read(before=version)),
        )
        return pairs.select(
            *ITEM_PAIR_KEY,
            "n_coraters",
            round_and_clip_correlation(col("cosine")).alias("similarity"),
        )

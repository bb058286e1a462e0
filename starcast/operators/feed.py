"""Apply the change feed of rating inserts, updates and deletes.

An event with a null rating deletes the pair's rating, and one with an out-of-range rating is ignored.
The latest event per pair, by ``rated_at`` and then ``event_id``, applies regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from starcast.operators.cleaning import dedupe
from starcast.schema import USER_ITEM_KEY, RATING_COLUMNS, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import Folder, materialize
from starcast.sources.versioned import KeyedTable


def get_latest_events(
    events: DataFrame, scale: RatingScale = DEFAULT_SCALE
) -> DataFrame:
    """Return the latest valid event per pair, including deletes. Supports batch and streaming input."""
    valid_events = events.filter(scale.holds() | isnull("rating"))
    latest = valid_events.groupBy(USER_ITEM_KEY).agg(
        expr("max(struct(rated_at, event_id, rating)) AS event")
    )
    return latest.select(
        *USER_ITEM_KEY, "event.rating", "event.event_id", "event.rated_at"
    )


def get_current_ratings(
    events: DataFrame, scale: RatingScale = DEFAULT_SCALE
) -> DataFrame:
    """Return the current ratings from the feed alone, excluding deleted pairs."""
    return (
        get_latest_events(events, scale)
        .filter("rating IS NOT NULL")
        .select(RATING_COLUMNS)
    )


def apply_changes(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` (at most one per pair) into deduplicated ratings. A null rating deletes the pair."""
    unchanged = ratings.join(changes, USER_ITEM_KEY, "left_anti")
    return unchanged.select(RATING_COLUMNS).union(
        changes.select(RATING_COLUMNS).dropna()
    )


def apply_feed(
    ratings: DataFrame, events: DataFrame, scale: RatingScale = DEFAULT_SCALE
) -> DataFrame:
    """Apply the latest event per pair to deduplicated ratings."""
    return apply_changes(ratings, materialize(get_latest_events(events, scale)))


class RatingTable(KeyedTable):
    """The current rating of every pair, with the event that set it (null for the initial load).

    A deleted pair keeps a tombstone, so that an older, late-arriving event cannot restore it.
    """

    def __init__(self, folder: Folder, scale: RatingScale = DEFAULT_SCALE):
        schema = "user_id long, item_id long, rating double, event_id long, rated_at timestamp_ntz"
        super().__init__(
            folder,
            schema,
            USER_ITEM_KEY,
            alive="rating IS NOT NULL",
            bucket_by="user_id",
        )
        self.scale = scale

    def start_from(self, ratings: DataFrame) -> DataFrame:
        """Clean raw ratings and write them as the initial snapshot unless one exists, then return that snapshot."""
        self.initialize(lambda: dedupe(ratings, self.scale))
        return self.read(before=1).select(RATING_COLUMNS)

    def changes(self, events: DataFrame, version: int) -> DataFrame:
        """Return the rows that ``events`` change in the snapshot before ``version``, with their ``old_rating``."""
        latest = materialize(get_latest_events(events, self.scale))
        snapshot = self.read(
            before=version, keys=latest.select(USER_ITEM_KEY), with_deleted=True
        )
        previous = snapshot.selectExpr(
            *USER_ITEM_KEY,
            "rating AS old_rating",
            "struct(rated_at, event_id) AS old_event",
        )
        is_newer = (
            "old_event.event_id IS NULL OR struct(rated_at, event_id) > old_event"
        )
        return materialize(
            latest.join(previous, USER_ITEM_KEY, "left")
            .filter(is_newer)
            .drop("old_event")
        )

    def merge(self, events: DataFrame) -> None:
        """Merge events into the table. Idempotent: previously merged events have no effect."""
        version = self.next_version()
        changes = self.changes(events, version)
        if not changes.isEmpty():
            self.write(version, changes)

    def histories(self, changes: DataFrame, version: int) -> DataFrame:
        """Return all pairs of the users in ``changes``, with ``old_rating``, ``rating`` and a ``changed`` flag."""
        snapshot = self.read(before=version, keys=changes.select("user_id").distinct())
        unchanged = snapshot.join(changes, USER_ITEM_KEY, "left_anti").selectExpr(
            *RATING_COLUMNS, "rating AS old_rating"
        )
        combined = unchanged.union(changes.select(*RATING_COLUMNS, "old_rating"))
        rated_pairs = combined.filter("coalesce(rating, old_rating) IS NOT NULL")
        return materialize(
            rated_pairs.selectExpr("*", "NOT (rating <=> old_rating) AS changed")
        )

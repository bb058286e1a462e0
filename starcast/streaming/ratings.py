"""Streaming jobs that consume rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnotnull

from starcast.operators.cleaning import dedupe
from starcast.operators.feed import RatingTable, get_latest_events
from starcast.operators.joins import lookup
from starcast.operators.statistics import explode_sides, item_statistics
from starcast.schema import USER_ITEM_KEY, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import Folder
from starcast.sources.versioned import KeyedTable
from starcast.streaming.job import StreamJob, deduplicate_rating_events

SIDE_AND_ID = ["side", "id"]


class CurrentRatings(StreamJob):
    """Maintains the latest rating for each user-item pair, using only the event stream."""

    def __init__(self, output: Folder, scale: RatingScale = DEFAULT_SCALE):
        super().__init__(output, scale)
        self.table = RatingTable(output / "ratings", scale)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_events(stream, self.scale)

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.table.write(version, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class FallbackMeans(StreamJob):
    """Maintains the count and mean per user and item as events insert, update and delete the stored ``ratings``.

    Each batch adds its deltas to the running totals. Totals are decimals, so repeated additions and
    subtractions cause no floating-point drift.
    """

    def __init__(
        self, output: Folder, ratings: DataFrame, scale: RatingScale = DEFAULT_SCALE
    ):
        super().__init__(output, scale)
        schema = "side string, id long, n_ratings long, total decimal(38, 16), mean_rating double"
        self.ratings = RatingTable(output / "ratings", scale)
        self.totals = KeyedTable(
            output / "means", schema, SIDE_AND_ID, "n_ratings > 0", bucket_by="id"
        )
        initial_ratings = self.ratings.start_from(ratings)
        self.totals.initialize(
            lambda: self._add_up(self._terms(initial_ratings, "rating", 1))
        )

    @staticmethod
    def _terms(df: DataFrame, rating_col: str, sign: int) -> DataFrame:
        delta_exprs = (
            f"{sign}L AS n_ratings",
            f"CAST({sign} * {rating_col} AS decimal(28, 16)) AS total",
        )
        return explode_sides(
            df.filter(isnotnull(rating_col)).selectExpr(*USER_ITEM_KEY, *delta_exprs)
        )

    @staticmethod
    def _add_up(deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy(SIDE_AND_ID).agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total")
        )
        return totals.selectExpr(
            "*", "try_divide(double(total), n_ratings) AS mean_rating"
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        changes = self.ratings.changes(batch_df, version)
        deltas = self._terms(changes, "rating", 1).union(
            self._terms(changes, "old_rating", -1)
        )
        previous_totals = self.totals.read(
            before=version, keys=deltas.select(SIDE_AND_ID).distinct()
        )
        self.totals.write(
            version,
            self._add_up(deltas.unionByName(previous_totals.drop("mean_rating"))),
        )
        self.ratings.write(version, changes)

    def result(self) -> DataFrame:
        return self.totals.read().drop("total")


class DailyItemRatings(StreamJob):
    """Computes each item's daily event count and mean rating, joined with its mean in the stored ``ratings``."""

    def __init__(
        self, output: Folder, ratings: DataFrame, scale: RatingScale = DEFAULT_SCALE
    ):
        super().__init__(output, scale)
        schema = "rated_on date, item_id long, n_events long, mean_rating double, stored_mean double"
        self.days = KeyedTable(output / "days", schema, ["rated_on", "item_id"])
        means = item_statistics(dedupe(ratings, scale)).selectExpr(
            "item_id", "item_mean AS stored_mean"
        )
        self.stored_means = output.write_once("stored_means", means)

    def transform(self, stream: DataFrame) -> DataFrame:
        grouped = deduplicate_rating_events(stream, self.scale).groupBy(
            expr("date(rated_at) AS rated_on"), "item_id"
        )
        return grouped.agg(
            count("*").alias("n_events"), avg("rating").alias("mean_rating")
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        self.days.write(version, lookup(batch_df, self.stored_means, "item_id"))

    def result(self) -> DataFrame:
        return self.days.read()


class ColdStartExits(StreamJob):
    """Tracks the first valid event and the event count of users and items absent from the stored ``ratings``."""

    def __init__(
        self, output: Folder, ratings: DataFrame, scale: RatingScale = DEFAULT_SCALE
    ):
        super().__init__(output, scale)
        schema = "side string, id long, first_event_id long, warm_at timestamp_ntz, n_events long"
        self.exits = KeyedTable(output / "exits", schema, SIDE_AND_ID)
        self.known = output.write_once(
            "known",
            explode_sides(
                ratings.filter(scale.holds()).select(USER_ITEM_KEY)
            ).distinct(),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        grouped = explode_sides(deduplicate_rating_events(stream, self.scale)).groupBy(
            SIDE_AND_ID
        )
        first_events = grouped.agg(
            expr("min(struct(rated_at, event_id)) AS first"),
            expr("count(*) AS n_events"),
        )
        return first_events.selectExpr(
            "* EXCEPT (first)",
            "first.event_id AS first_event_id",
            "first.rated_at AS warm_at",
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        known_ids = self.known.join(batch_df, SIDE_AND_ID, "left_semi")
        self.exits.write(version, batch_df.join(known_ids, SIDE_AND_ID, "left_anti"))

    def result(self) -> DataFrame:
        return self.exits.read()

"""Incremental updates to a factor model between full fits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform
from pyspark.sql.types import StructType

from starcast.kernels.least_squares import SOLUTION_SCHEMA
from starcast.operators import als
from starcast.operators.als import AlsParams
from starcast.operators.factors import FactorModel
from starcast.operators.feed import RatingTable
from starcast.operators.regression import RatingBlocks, solve_moments
from starcast.operators.user_shards import UserShards
from starcast.schema import USER_ITEM_KEY, RATING_COLUMNS, DEFAULT_SCALE, RatingScale
from starcast.session import run_concurrently
from starcast.sources.storage import Folder, materialize, scratch_scope
from starcast.sources.versioned import KeyedTable
from starcast.streaming.job import StreamJob


def _with_scalar_count(solutions: DataFrame) -> DataFrame:
    return solutions.withColumn("n_ratings", col("n_ratings")[0])


class OnlineFactors(StreamJob):
    """Fits a model on the stored ``ratings``, then updates the vectors affected by each micro-batch.

    The users in a batch are re-solved from their full rating histories, followed by the items in those
    histories. Each item stores its regression moments, so a batch only replaces its own users' contributions.
    The item's vector stays exact over all its raters, and the update cost is independent of its popularity.
    """

    def __init__(
        self,
        output: Folder,
        ratings: DataFrame,
        params: AlsParams = AlsParams(),
        scale: RatingScale = DEFAULT_SCALE,
    ):
        super().__init__(output, scale)
        self.rank = params.rank
        self.regression = params.regression()
        schema = "id long, n_ratings long, factors array<double>"
        self.ratings = RatingTable(output / "ratings", scale)
        table_options = {"key": ["id"], "alive": "n_ratings > 0", "bucket_by": "id"}
        self.users = KeyedTable(output / "users", schema, **table_options)
        self.items = KeyedTable(
            output / "items", f"{schema}, moments array<double>", **table_options
        )

        initial_ratings = self.ratings.start_from(ratings)
        with scratch_scope(output.spark):
            self.users.initialize(lambda: als.fit(initial_ratings, params).users)
            self.items.initialize(
                lambda: self._solve_items(
                    self._item_moments(initial_ratings, self.users.read(before=1))
                )
            )
        # A new item uses the mean item vector until it is first solved.
        mean_exprs = [
            f"coalesce(avg(factors[{k}]), {int(k == 0)})" for k in range(self.rank)
        ]
        self.average_item = list(
            self.items.read(before=1).selectExpr(*mean_exprs).first()
        )

    def _item_moments(self, ratings: DataFrame, users: DataFrame) -> DataFrame:
        """Aggregate item moments within user shards to avoid shuffling a user's vector with every rating."""
        return UserShards.prepare(ratings, [self.regression]).item_moments(users)

    def _solve_items(self, moments: DataFrame) -> DataFrame:
        unsolved = moments.to(StructType.fromDDL(SOLUTION_SCHEMA))
        return _with_scalar_count(solve_moments(unsolved, [self.regression]))

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        changes = self.ratings.changes(batch_df, version)
        histories = self.ratings.histories(changes, version)
        new_ratings = histories.select(RATING_COLUMNS).dropna()
        old_ratings = histories.selectExpr(
            *USER_ITEM_KEY, "old_rating AS rating"
        ).dropna()
        user_ids, item_ids = (
            histories.selectExpr(f"{key} AS id").distinct() for key in USER_ITEM_KEY
        )
        old_items = materialize(self.items.read(before=version, keys=item_ids))

        def update_users() -> DataFrame:
            factors = coalesce("factors", lit(self.average_item))
            items = item_ids.join(old_items, "id", "left").withColumn(
                "factors", factors
            )
            blocks = RatingBlocks.for_side(new_ratings, "user", self.regression)
            users = materialize(
                _with_scalar_count(blocks.solve(blocks.parcels_of(items)))
            )
            self.users.write(
                version, user_ids.join(users, "id", "left").fillna(0, "n_ratings")
            )
            return users

        added, removed = run_concurrently(
            self.output.spark,
            lambda: self._item_moments(new_ratings, update_users()),
            lambda: self._item_moments(
                old_ratings, self.users.read(before=version, keys=user_ids)
            ),
        )
        moments = added.union(
            removed.withColumn("moments", transform("moments", lambda value: -value))
        )
        moments = moments.unionByName(old_items.select("id", "moments"))
        self.items.write(version, self._solve_items(moments))
        self.ratings.write(version, changes)

    def model(self) -> FactorModel:
        """Return the model as of the last fully applied batch."""
        version = self.ratings.next_version()
        return FactorModel(
            self.users.read(before=version),
            self.items.read(before=version).drop("moments"),
            self.rank,
        )

    def result(self) -> DataFrame:
        return self.model().vectors()

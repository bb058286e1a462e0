"""A fitted latent factor model that predicts ratings as the dot product of user and item vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.functions.numeric import dot
from starcast.operators.joins import LookupJoin, lookup, prefilter_by_keys
from starcast.operators.retrieval import top_dot_products, nearest_by_cosine
from starcast.sources.storage import Folder, materialize


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a user table and an item table, labeled by a ``side`` column."""
    return users.selectExpr("'user' AS side", "*").unionByName(
        items.selectExpr("'item' AS side", "*")
    )


@dataclass(frozen=True)
class FactorModel:
    """Materialized user and item tables of ``id``, ``n_ratings`` and ``factors`` (a vector of length ``rank``)."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def load(cls, folder: Folder) -> FactorModel:
        items = folder.read("items")
        first_item = items.first()
        return cls(
            folder.read("users"), items, len(first_item.factors) if first_item else 1
        )

    @classmethod
    def add_users(cls, folder: Folder, users: DataFrame) -> FactorModel:
        """Append vectors for users not yet in the saved model and return the reloaded model."""
        users.write.mode("append").parquet((folder / "users").path)
        return cls.load(folder)

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        return folder.has("users", "items")

    def save(self, folder: Folder) -> FactorModel:
        """Write the ``users`` and ``items`` tables and return the reloaded model."""
        return FactorModel(
            *folder.write_all(users=self.users, items=self.items), self.rank
        )

    def narrowed_to(self, pairs: DataFrame) -> FactorModel:
        """Prefilter the model to the users and items in a small batch of pairs."""
        users = prefilter_by_keys(self.users, pairs.selectExpr("user_id AS id"))
        return FactorModel(
            users,
            prefilter_by_keys(self.items, pairs.selectExpr("item_id AS id")),
            self.rank,
        )

    def vectors(self) -> DataFrame:
        return union_sides(self.users, self.items)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_factors``, ``item_factors`` and the unclamped ``prediction`` (null for cold-start pairs)."""
        items = self.items.selectExpr("id AS item_id", "factors AS item_factors")
        users = self.users.selectExpr("id AS user_id", "factors AS user_factors")
        with_item_factors = (
            LookupJoin.prepare(pairs, items, "item_id")
            .in_key_order()
            .join(pairs, items)
        )
        with_factors = LookupJoin.prepare(pairs, users, "user_id").join(
            with_item_factors, users
        )
        return with_factors.withColumn(
            "prediction", dot("user_factors", "item_factors", self.rank)
        )

    def recommend(
        self, rated_pairs: DataFrame, n: int = 10, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the exact top ``n`` items not in ``rated_pairs`` per trained user, optionally limited to ``users``."""
        vectors = self.users
        if users is not None:
            vectors = materialize(
                lookup(
                    vectors,
                    users.selectExpr("user_id AS id").distinct(),
                    "id",
                    "left_semi",
                )
            )
        excluded = rated_pairs.selectExpr("user_id AS id", "item_id AS match_id")
        top_items = top_dot_products(vectors, self.items, self.rank, n, excluded)
        return top_items.toDF("user_id", "item_rank", "item_id", "score")

    def audiences(self, rated_pairs: DataFrame, n: int = 10) -> DataFrame:
        """Return the exact top ``n`` users not in ``rated_pairs`` per trained item."""
        excluded = rated_pairs.selectExpr("item_id AS id", "user_id AS match_id")
        top_users = top_dot_products(self.items, self.users, self.rank, n, excluded)
        return top_users.toDF("item_id", "user_rank", "user_id", "score")

    def similar_items(self, n: int = 10) -> DataFrame:
        """Return each item's ``n`` approximate nearest neighbors by cosine. Items with a zero vector have none."""
        neighbors = nearest_by_cosine(self.items, self.rank, n)
        return neighbors.toDF("item_id", "neighbor_rank", "neighbor_id", "similarity")

"""Item-based nearest neighbors (Sarwar et al., 2001).

A user's rating of an item is predicted as the weighted average of their own ratings of the ``k`` items
with the highest weights for it. Neighbors are ranked by signed weight, so an unrelated item (weight 0)
ranks above a negatively correlated one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, explode, expr, isnull, lit, when

from starcast.functions.numeric import RATING_DECIMALS, round_half_away
from starcast.kernels.neighbors import average_neighbors, raw_predictions
from starcast.operators.coldstart import (
    MeanModel,
    mean_prediction,
    mean_prediction_source,
)
from starcast.operators.histories import ShardedHistories, RankedAggregation
from starcast.operators.joins import (
    fits_broadcast,
    lookup,
    prefilter_by_keys,
    tiled_join,
)
from starcast.operators.metrics import build_report, rmse
from starcast.operators.ordering import top_k
from starcast.operators.similarity import (
    RHO,
    ZERO_NORM_WEIGHT,
    ItemSimilarity,
    has_few_targets,
    weight,
)
from starcast.schema import USER_ITEM_KEY, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import Folder, materialize

NEIGHBOR_EXPRS = (
    "item_id AS neighbor_id",
    "rating AS neighbor_rating",
    "unit IS NULL AS neighbor_flat",
)


@dataclass(frozen=True)
class KnnParams:
    """KNN hyperparameters. ``on_zero_weight`` sets the fallback when all weights are 0 and the average is undefined."""

    k: int = 20
    rho: float = RHO
    zero_norm_weight: float = ZERO_NORM_WEIGHT
    on_zero_weight: Literal["item_mean", "nan"] = "item_mean"

    def __post_init__(self) -> None:
        if self.k < 1 or self.rho < 1:
            raise ValueError("k and rho must be at least 1")
        if self.on_zero_weight not in ("item_mean", "nan"):
            raise ValueError("on_zero_weight must be 'item_mean' or 'nan'")


def _top_k_by_weight(
    candidates: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    return top_k(
        candidates, group_cols, [desc("weight"), "neighbor_id"], k, "neighbor_rank"
    )


def _weighted_average(condition: str = "true") -> Column:
    """Return an aggregate for the weighted average of neighbor ratings, which is null if all weights are 0."""
    weighted_sum = f"sum(neighbor_rating * weight) FILTER (WHERE {condition})"
    abs_weight_sum = f"sum(abs(weight)) FILTER (WHERE {condition})"
    return round_half_away(
        expr(f"try_divide({weighted_sum}, {abs_weight_sum})"), RATING_DECIMALS
    )


def _compute_raw_predictions(chosen: DataFrame) -> DataFrame:
    n_negative = expr("int(count_if(weight < 0)) AS n_negative")
    return chosen.groupBy(USER_ITEM_KEY).agg(
        _weighted_average().alias("raw_prediction"), n_negative
    )


def _compute_grid_averages(
    chosen: DataFrame, grid: dict[str, tuple[int, float]]
) -> DataFrame:
    """Compute each pair's weighted average for every named (k, rho) in ``grid``."""
    averages = [
        _weighted_average(f"neighbor_rank <= {k} AND rho = {rho}D").alias(name)
        for name, (k, rho) in grid.items()
    ]
    return chosen.groupBy(USER_ITEM_KEY).agg(*averages)


def _on_scale_or_mean(average_col: str, scale: RatingScale) -> Column:
    """Replace an out-of-range average with the mean prediction. It is uninformative, so it is not clamped."""
    return when(scale.holds(average_col), col(average_col)).otherwise(
        mean_prediction(scale)
    )


@dataclass(frozen=True)
class ItemKnn:
    """A fitted item-based KNN model. Unless stated otherwise, its methods require distinct (user, item) pairs."""

    means: MeanModel
    similarity: ItemSimilarity | ShardedHistories
    params: KnnParams = KnnParams()

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        params: KnnParams = KnnParams(),
        scale: RatingScale = DEFAULT_SCALE,
        targets: DataFrame | None = None,
        on_demand: bool | None = None,
    ) -> ItemKnn:
        """Fit on deduplicated ratings. Passing ``targets`` restricts the model to those pairs and reduces the cost.

        With ``on_demand`` (the default for many ``targets``), item pairs are computed per call instead of stored,
        provided ``ShardedHistories`` suits the ratings. Precomputing the pairs is cheaper for many small calls.
        """
        means = MeanModel.fit(train, scale)
        if on_demand is None:
            on_demand = targets is not None and not has_few_targets(targets, train)
        if on_demand and ShardedHistories.suit(train, means.users, means.items):
            return cls(means, ShardedHistories.pack(train, means.items), params)
        return cls(means, ItemSimilarity.fit(train, means, targets), params)

    @classmethod
    def load(
        cls,
        folder: Folder,
        params: KnnParams = KnnParams(),
        scale: RatingScale = DEFAULT_SCALE,
    ) -> ItemKnn:
        """Load a saved model. Its data is independent of ``params``, so they may differ from those used to fit it."""
        means = MeanModel.load(folder, scale)
        on_demand = folder.has("layout") and folder.read("layout").first().on_demand
        return cls(
            means,
            (
                ShardedHistories.load(folder, means.items)
                if on_demand
                else ItemSimilarity.load(folder)
            ),
            params,
        )

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Return whether a complete model is saved, by checking for the means, which are written last."""
        return MeanModel.is_saved(folder)

    def save(self, folder: Folder) -> None:
        self.similarity.save(folder)
        on_demand = lit(isinstance(self.similarity, ShardedHistories))
        folder.write(
            "layout",
            folder.spark.range(1, numPartitions=1).select(on_demand.alias("on_demand")),
        )
        self.means.save(folder)

    def narrowed_to(self, pairs: DataFrame) -> ItemKnn:
        """Filter the model to the rows that a small batch of pairs needs, to avoid shuffling the rest."""
        if isinstance(self.similarity, ShardedHistories):
            return replace(self, means=self.means.narrowed_to(pairs))
        users = pairs.select("user_id")
        items = pairs.selectExpr("item_id AS target_id")
        links = self.similarity.links
        if fits_broadcast(items) and not fits_broadcast(links):
            links = links.filter(
                col("item_id").isin(items) | col("neighbor_id").isin(items)
            )
        similarity = replace(
            self.similarity,
            ratings=prefilter_by_keys(self.similarity.ratings, users),
            links=links,
        )
        return ItemKnn(self.means.narrowed_to(pairs), similarity, self.params)

    def _candidates(self, pairs: DataFrame, k: int) -> DataFrame:
        """For each warm pair, return a superset of the user's top ``k`` other items, with their ``similarity``."""
        items = self.means.items.selectExpr("item_id", "norm = 0 AS flat")
        requests = lookup(
            pairs.select(USER_ITEM_KEY).dropna(), items, "item_id", "inner"
        )
        candidates = tiled_join(
            requests,
            self.similarity.ratings.selectExpr("user_id", *NEIGHBOR_EXPRS),
            "user_id",
        )
        if self.similarity.heavy is not None:
            candidates = candidates.unionByName(self._heavy_candidates(requests, k))
        scored = self.similarity.between(candidates.filter("item_id != neighbor_id"))
        return scored.withColumn(
            "similarity", expr("if(flat OR neighbor_flat, NULL, similarity)")
        )

    def _heavy_candidates(self, requests: DataFrame, k: int) -> DataFrame:
        """Return candidate neighbors for the requested pairs whose user is a heavy rater.

        All pairs with a zero-norm (``flat``) item have the same weight, so only the lowest ids among them are needed.
        """
        histories = self.similarity.heavy.selectExpr("user_id", *NEIGHBOR_EXPRS)
        lowest_ids = materialize(
            top_k(
                histories, ["user_id", "neighbor_flat"], ["neighbor_id"], k + 1, "place"
            )
        )
        heavy_requests = materialize(
            lookup(
                requests,
                lowest_ids.select("user_id").distinct(),
                "user_id",
                "left_semi",
            )
        )
        tied = tiled_join(heavy_requests, lowest_ids.drop("place"), "user_id").filter(
            "flat OR neighbor_flat"
        )
        return tied.unionByName(
            tiled_join(
                heavy_requests.filter("NOT flat"),
                histories.filter("NOT neighbor_flat"),
                "user_id",
            )
        )

    def neighbors(self, pairs: DataFrame) -> DataFrame:
        """Return the neighbors used to predict each warm pair. Ties are broken by the lower ``neighbor_id``."""
        params = self.params
        if isinstance(self.similarity, ShardedHistories):
            top_neighbors = self.similarity.heaviest(
                pairs, params.k, [params.rho], params.zero_norm_weight
            )
        else:
            weights = weight(params.rho, params.zero_norm_weight)
            top_neighbors = _top_k_by_weight(
                self._candidates(pairs, params.k).withColumn("weight", weights),
                USER_ITEM_KEY,
                params.k,
            )
        return top_neighbors.select(
            *USER_ITEM_KEY, "neighbor_rank", "neighbor_id", "weight", "neighbor_rating"
        )

    def _averages(self, pairs: DataFrame) -> DataFrame:
        """Return one average per pair with ``neighbors``. Sharded histories compute it in the task that picks them."""
        if not isinstance(self.similarity, ShardedHistories):
            return _compute_raw_predictions(self.neighbors(pairs))
        k, rho = self.params.k, self.params.rho
        agg = RankedAggregation(
            partial(raw_predictions, k=k, rho=rho, decimals=RATING_DECIMALS),
            _compute_raw_predictions,
            "user_id long, item_id long, raw_prediction double, n_negative int",
        )
        return self.similarity.heaviest(
            pairs, k, [rho], self.params.zero_norm_weight, agg
        ).dropDuplicates(USER_ITEM_KEY)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` and its ``source`` to every pair.

        The source is ``knn``; ``out_of_range`` or ``zero_weight``, where an unusable average falls back to
        the item's mean; or a cold-start rule. Also adds the columns of ``MeanModel.describe``, the
        weighted average (``raw_prediction``) and the number of negative weights in it (``n_negative``).
        """
        averages = self._averages(pairs)
        source = (
            when(isnull("n_negative"), mean_prediction_source())
            .when(isnull("raw_prediction"), "zero_weight")
            .when(self.means.scale.holds("raw_prediction"), "knn")
            .otherwise("out_of_range")
        )
        prediction = _on_scale_or_mean("raw_prediction", self.means.scale)
        if self.params.on_zero_weight == "nan":
            prediction = when(source == "zero_weight", float("nan")).otherwise(
                prediction
            )
        enriched = self.means.describe(pairs).join(averages, USER_ITEM_KEY, "left")
        return enriched.withColumns({"prediction": prediction, "source": source})

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``source`` to materialized requests, allowing duplicate pairs and null users."""
        pairs = materialize(requests.select(USER_ITEM_KEY).dropna().distinct())
        predictions = materialize(
            self.narrowed_to(pairs)
            .predict(pairs)
            .select(*USER_ITEM_KEY, "prediction", "source")
        )
        identified = lookup(
            requests.filter("user_id IS NOT NULL"), predictions, USER_ITEM_KEY
        )
        anonymous = self.means.predict(requests.filter("user_id IS NULL"))
        columns = [*requests.columns, "prediction", "source"]
        return identified.select(columns).union(anonymous.select(columns))

    def sweep(
        self, test: DataFrame, ks: Sequence[int], rhos: Sequence[float]
    ) -> DataFrame:
        """Compute RMSE on ``test`` for every combination of ``k`` and ``rho``, using a single candidate search."""
        grid = {
            f"average_{i}": (k, float(rho))
            for i, (k, rho) in enumerate(product(ks, rhos))
        }
        if isinstance(self.similarity, ShardedHistories):
            agg = RankedAggregation(
                partial(
                    average_neighbors, rhos=rhos, grid=grid, decimals=RATING_DECIMALS
                ),
                partial(_compute_grid_averages, grid=grid),
                ", ".join(
                    [
                        "user_id long",
                        "item_id long",
                        *[f"{name} double" for name in grid],
                    ]
                ),
            )
            averages = self.similarity.heaviest(
                test, max(ks), rhos, self.params.zero_norm_weight, agg
            )
        else:
            candidates = (
                self._candidates(test, max(ks))
                .withColumn("rho", explode(lit([float(rho) for rho in rhos])))
                .withColumn("weight", weight(col("rho"), self.params.zero_norm_weight))
            )
            averages = _compute_grid_averages(
                _top_k_by_weight(candidates, [*USER_ITEM_KEY, "rho"], max(ks)), grid
            )
        row_specs = [
            {
                "k": k,
                "rho": rho,
                "n_pairs": count("*"),
                "rmse": rmse(_on_scale_or_mean(name, self.means.scale)),
            }
            for name, (k, rho) in grid.items()
        ]
        return build_report(
            self.means.describe(test).join(averages, USER_ITEM_KEY, "left"), row_specs
        )

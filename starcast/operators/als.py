"""Explicit-feedback alternating least squares with weighted regularization (Zhou et al., 2008).

Each vector minimizes its squared errors plus ``regularization`` times its rating count times its squared
norm. This is the same objective as ``pyspark.ml``'s ALS, which is available through ``starcast.operators.mllib``.
This module adds what that implementation lacks: 64-bit ids, splitting a hot key across tasks, warm starts
from given vectors, resuming from checkpoints, and fitting several models in the same passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from starcast.kernels.least_squares import Regression
from starcast.operators.cleaning import checksum
from starcast.operators.factors import FactorModel
from starcast.operators.joins import lookup
from starcast.operators.regression import (
    BlockPartitioning,
    Precision,
    RatingBlocks,
    to_single_vector_batches,
)
from starcast.operators.user_shards import UserShards
from starcast.schema import RATING_COLUMNS
from starcast.session import run_concurrently
from starcast.sources.storage import Folder, materialize, scratch_scope

# With fixed initialization, component k of a user vector is (1 + id mod q) / q, where q is the k-th of these primes.
INIT_PRIMES = (11, 13, 17, 19, 23, 29, 31, 37, 41, 43)

# Iterations between checkpoints. Truncating the lineage bounds the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5

TEST_FOLD = 1
VECTOR_COLUMNS = ["id", "n_ratings", "factors"]


@dataclass(frozen=True)
class AlsParams:
    rank: int = 10
    iterations: int = 10
    regularization: float = 0.06
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")

    def regression(self, held_out_fold: int | None = None) -> Regression:
        return Regression(self.rank, self.regularization, held_out_fold)


def _seeded_init_exprs(seed: int, rank: int) -> list[str]:
    """Build SQL expressions that initialize a user vector to 1 followed by small random values.

    The first half-step then recovers the item means, and later steps learn the preferences. With few iterations,
    this generalizes better than fully random initialization.
    """
    return [
        f"xxhash64({seed}, {k}, id) / {10 * 2**63}D" if k else "1D" for k in range(rank)
    ]


def _fixed_init_exprs(rank: int) -> list[str]:
    """Build SQL expressions that initialize a user vector from ``INIT_PRIMES``, reproducible in any other system."""
    if rank > len(INIT_PRIMES):
        raise ValueError(f"the fixed start is defined up to rank {len(INIT_PRIMES)}")
    return [f"(1 + pmod(id, {prime})) / {prime}" for prime in INIT_PRIMES[:rank]]


@dataclass(frozen=True)
class Factorization:
    """Training ratings blocked by user and by item, and the models that are fitted on them together.

    Both user and item vectors are shuffled. This moves less data than ``UserShards`` only if items outnumber users.
    """

    by_user: RatingBlocks
    by_item: RatingBlocks
    models: Sequence[Regression]

    @classmethod
    def prepare(cls, train: DataFrame, models: Sequence[Regression]) -> Factorization:
        spark = train.sparkSession
        width = sum(model.rank for model in models)
        user_partitioning, item_partitioning = run_concurrently(
            spark,
            lambda: BlockPartitioning.plan(train, "user", width),
            lambda: BlockPartitioning.plan(train, "item", width),
        )
        by_user, by_item = run_concurrently(
            spark,
            lambda: RatingBlocks.pack(
                train, models, user_partitioning, readers=item_partitioning
            ),
            lambda: RatingBlocks.pack(
                train, models, item_partitioning, readers=user_partitioning
            ),
        )
        return cls(by_user, by_item, models)

    def _start(self, init_exprs: Sequence[str]) -> DataFrame:
        """Build batches of initial user vectors, with each component a SQL expression of the user's ``id``."""
        factors = f"array({', '.join(init_exprs)}) AS factors"
        return to_single_vector_batches(self.by_item.wanted().selectExpr("*", factors))

    def seeded_start(self, seed: int) -> DataFrame:
        return self._start(
            [
                expr
                for model in self.models
                for expr in _seeded_init_exprs(seed, model.rank)
            ]
        )

    def fixed_start(self) -> DataFrame:
        return self._start(
            [expr for model in self.models for expr in _fixed_init_exprs(model.rank)]
        )

    def solve_users(self, items: DataFrame) -> DataFrame:
        return self.by_user.solve(self.by_user.parcels_of(items))

    def run(
        self, users: DataFrame, iterations: int, precision: Precision = "float64"
    ) -> tuple[DataFrame, DataFrame]:
        """Alternate item and user solves, starting from batches of user vectors. Returns both sides, materialized."""
        for iteration in range(1, iterations):
            items = self.by_item.pass_on(users, precision)
            users = self.by_user.pass_on(
                items if iteration % CHECKPOINT_INTERVAL else materialize(items),
                precision,
            )
        items = materialize(self.by_item.solve(users))
        return materialize(self.solve_users(items)), items

    def fit(self, params: AlsParams) -> tuple[DataFrame, DataFrame]:
        """Call ``run`` with seeded initialization. Vectors are shuffled as float32, which halves the shuffle size."""
        return self.run(self.seeded_start(params.seed), params.iterations, "float32")

    def offset(self, index: int) -> int:
        """Return a model's start offset in the concatenated ``factors`` array."""
        return sum(model.rank for model in self.models[:index])

    def model(self, users: DataFrame, items: DataFrame, index: int = 0) -> FactorModel:
        """Extract the model at ``index`` from the solved user and item factors."""
        rank = self.models[index].rank
        exprs = (
            "id",
            f"n_ratings[{index}] AS n_ratings",
            f"slice(factors, {self.offset(index) + 1}, {rank}) AS factors",
        )
        return FactorModel(
            *(
                side.selectExpr(*exprs).filter("n_ratings > 0")
                for side in (users, items)
            ),
            rank,
        )


def with_test_fold(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, for models that hold out ``TEST_FOLD`` and are evaluated on it."""
    held_out = test.selectExpr(*RATING_COLUMNS, f"{TEST_FOLD} AS fold").dropna()
    return train.selectExpr(*RATING_COLUMNS, "0 AS fold").union(held_out)


def fit_items(shards: UserShards, params: AlsParams) -> DataFrame:
    """Fit and materialize all models' item factors with seeded initialization. Vectors are shuffled as float32."""
    fitted = [
        (offset, _fit_model_group(group, params)) for offset, group in shards.in_turns()
    ]
    return reduce(
        DataFrame.union,
        [
            items.withColumn("model", items["model"] + offset)
            for offset, items in fitted
        ],
    )


def _fit_model_group(shards: UserShards, params: AlsParams) -> DataFrame:
    """Fit and materialize the item factors of models that are trained in the same passes.

    A checkpoint also frees upstream shuffle files, so the interval shrinks as the number of models grows.
    """
    checkpoint_interval = max(CHECKPOINT_INTERVAL // len(shards.models), 1)
    items = shards.first_items(lambda rank: _seeded_init_exprs(params.seed, rank))
    for iteration in range(1, params.iterations):
        items = shards.next_items(
            items if iteration % checkpoint_interval else materialize(items), "float32"
        )
    return materialize(items)


def _persist_model(
    users: DataFrame, items: DataFrame, rank: int, folder: Folder | None
) -> FactorModel:
    """Build a model from materialized items, writing the user factors once: to ``folder`` or a scratch table."""
    users = users.select(VECTOR_COLUMNS)
    items = items.select(VECTOR_COLUMNS)
    return (
        FactorModel(users, items, rank).save(folder)
        if folder
        else FactorModel(materialize(users), items, rank)
    )


def build_factor_model(
    shards: UserShards, items: DataFrame, index: int = 0, folder: Folder | None = None
) -> FactorModel:
    """Build the model at ``index``, solving its users from the materialized items. Saves it to ``folder`` if given."""
    shards, items = shards.only(index, items)
    return _persist_model(shards.users(items), items, shards.models[0].rank, folder)


def fit(
    train: DataFrame, params: AlsParams = AlsParams(), folder: Folder | None = None
) -> FactorModel:
    """Fit a model on materialized, deduplicated ratings. With a ``folder``, save it there and delete scratch data."""
    with scratch_scope(train.sparkSession) if folder else nullcontext():
        if train.selectExpr(
            "approx_count_distinct(user_id) < approx_count_distinct(item_id)"
        ).first()[0]:
            factorization = Factorization.prepare(train, [params.regression()])
            model = factorization.model(*factorization.fit(params))
            return model.save(folder) if folder else model
        shards = UserShards.prepare(train, [params.regression()])
        with shards.holding_ratings():
            return build_factor_model(shards, fit_items(shards, params), folder=folder)


def _checkpoint_iterations(
    shards: UserShards, folder: Folder, n_completed: int, n_iterations: int
) -> None:
    """Run and checkpoint the remaining iterations. Item factors are sent once for the user and next item solves."""
    checkpoint_columns = "id", "factors", "array(n_ratings) AS n_ratings"
    with shards.holding_ratings():
        restored_items = (
            shards.adopt(folder.read(f"items-{n_completed}")) if n_completed else None
        )
        items = materialize(
            shards.next_items(restored_items)
            if n_completed
            else shards.first_items(_fixed_init_exprs)
        )
        for iteration in range(n_completed + 1, n_iterations + 1):
            folder.write(f"items-{iteration}", items.selectExpr(*checkpoint_columns))
            with shards.holding(items):
                folder.write(
                    f"users-{iteration}",
                    shards.users(items).selectExpr(*checkpoint_columns),
                )
                if iteration < n_iterations:
                    items = materialize(shards.next_items(items))


def fit_resumable(
    train: DataFrame, folder: Folder, params: AlsParams = AlsParams()
) -> FactorModel:
    """Fit with fixed initialization and checkpoint each iteration's factors to ``folder``.

    Rerunning with the same ratings and folder resumes after the last completed iteration.
    Different ratings or settings use a separate subfolder, and so start from scratch.
    """
    folder = (
        folder
        / f"ratings-{checksum(train)}-rank-{params.rank}-regularization-{params.regularization}"
    )
    # User factors are written last, so they mark an iteration as complete.
    checkpoints = [
        int(name.removeprefix("users-")) for name in folder.finished("users-*")
    ]
    n_completed = min(max(checkpoints, default=0), params.iterations)
    if n_completed < params.iterations:
        with scratch_scope(train.sparkSession):
            _checkpoint_iterations(
                UserShards.prepare(train, [params.regression()]),
                folder,
                n_completed,
                params.iterations,
            )
    sides = (folder.read(f"{side}-{params.iterations}") for side in ("users", "items"))
    return FactorModel(
        *(
            side.selectExpr("id", "n_ratings[0] AS n_ratings", "factors")
            for side in sides
        ),
        params.rank,
    )


def fit_until_converged(
    train: DataFrame,
    test: DataFrame,
    params: AlsParams = AlsParams(iterations=20),
    plateau: float = 0.99,
) -> tuple[FactorModel, DataFrame]:
    """Fit with fixed initialization, stopping early once the loss is at least ``plateau`` times the previous loss.

    Runs at most ``params.iterations`` iterations. Returns the model and each iteration's ``loss``, ``train_rmse``
    and ``test_rmse``. The test metric excludes cold-start pairs and does not affect early stopping.
    """
    shards = UserShards.prepare(
        with_test_fold(train, test), [params.regression(TEST_FOLD)]
    )
    next_items = materialize(shards.first_items(_fixed_init_exprs))
    previous_loss = math.inf
    history = []
    for iteration in range(1, params.iterations + 1):
        items = next_items
        if iteration < params.iterations:
            (metrics,), next_items = shards.errors_and_next_items(items)
        else:
            (metrics,) = shards.errors(items)
        history.append((iteration, metrics.loss, metrics.train_rmse, metrics.test_rmse))
        if metrics.loss >= plateau * previous_loss:
            break
        previous_loss = metrics.loss
    schema = "iteration int, loss double, train_rmse double, test_rmse double"
    return build_factor_model(shards, items), train.sparkSession.createDataFrame(
        history, schema
    )


def retrain(
    model: FactorModel,
    ratings: DataFrame,
    iterations: int = 3,
    regularization: float = AlsParams.regularization,
    folder: Folder | None = None,
) -> FactorModel:
    """Warm-start from a model's item factors (zeros for new items). Each iteration solves all users, then all items.

    With a ``folder``, the new model is saved there and scratch data is deleted. It must not be the input model's folder.
    """
    with scratch_scope(ratings.sparkSession) if folder else nullcontext():
        shards = UserShards.prepare(
            ratings, [AlsParams(model.rank, iterations, regularization).regression()]
        )
        items = materialize(shards.adopt(model.items))
        for remaining in reversed(range(iterations - 1)):
            items = shards.next_items(items)
            items = items if remaining % CHECKPOINT_INTERVAL else materialize(items)
        return _persist_model(
            shards.users(items),
            materialize(shards.next_items(items)),
            model.rank,
            folder,
        )


def fold_in(
    model: FactorModel,
    ratings: DataFrame,
    regularization: float = AlsParams.regularization,
) -> DataFrame:
    """Compute factors for users missing from the model, using their ratings of known items."""
    new_user_ratings = lookup(
        ratings, model.users.selectExpr("id AS user_id"), "user_id", "left_anti"
    )
    eligible = materialize(
        lookup(
            new_user_ratings,
            model.items.selectExpr("id AS item_id"),
            "item_id",
            "left_semi",
        )
    )
    blocks = RatingBlocks.for_side(
        eligible,
        "user",
        AlsParams(model.rank, regularization=regularization).regression(),
    )
    return blocks.solve(blocks.parcels_of(model.items)).selectExpr(
        "id", "n_ratings[0] AS n_ratings", "factors"
    )

"""Alternating least squares (ALS) that avoids shuffling user factors or one factor vector per rating.

Users are partitioned into *shards* of small, compressed blocks. Each shard receives the factors of its items, solves
for its users and immediately aggregates their contributions to each item's regression. Shuffle size per iteration
therefore scales with the number of items in a shard, not the number of ratings. Factor tables have one row per
``model`` (an index into ``models``) and ``id``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.kernels import user_shard
from starcast.kernels.least_squares import Regression
from starcast.kernels.user_shard import Shard, item_terms, solve_items, solve_split_user
from starcast.operators import regression
from starcast.operators.regression import BlockPartitioning, Precision, RatingBlocks
from starcast.session import shuffle_partitions
from starcast.sources.storage import materialize

# Number of unpacked blocks that fit in a task's memory budget. A task unpacks only one block at a time.
BLOCKS_IN_MEMORY = 4

# Shard memory budget as a multiple of the block limit: factors and partial sums need none of a block's working copies.
# Fewer shards are cheaper, as each one shuffles its own partial sums for the same items in every iteration.
SHARD_MEMORY_BUDGET = 3

# Target tasks per core when fitting models concurrently. Higher concurrency would only increase disk usage.
TASKS_PER_CORE = 3


def _count_shards(
    item_counts: DataFrame, n_users: int, n_ratings: int, rank: int, n_models: int
) -> int:
    """Return the smallest shard count that uses all cores and keeps each task's factors and sums within budget."""
    n_cores = item_counts.sparkSession.sparkContext.defaultParallelism
    budget = SHARD_MEMORY_BUDGET * regression.MAX_BLOCK_NUMBERS
    min_shards = max(
        min(math.ceil(n_cores / n_models), n_ratings // regression.MIN_BLOCK_RATINGS), 1
    )
    min_shards *= max(
        math.ceil(
            max(n_users * rank / budget, n_ratings / regression.MAX_BLOCK_NUMBERS)
            / min_shards
        ),
        1,
    )
    choices = [
        min_shards << exponent for exponent in range((2 * rank).bit_length() + 1)
    ]
    if 2 * rank * n_ratings <= min_shards * budget:
        return min_shards
    n_moments = (rank + 1) * (rank + 2) // 2
    sizes = [
        f"sum(least(count / {n} * {rank}, {n_moments}) + least(count / {n}, 1) * {rank})"
        for n in choices
    ]
    return next(
        (
            n
            for n, size in zip(choices, item_counts.selectExpr(*sizes).first())
            if size <= budget
        ),
        choices[-1],
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        rows.write.format("noop").mode("overwrite").save()
        yield
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class UserShards:
    """Materialized ratings sharded by user, and the ``models`` fitted on them in shared passes."""

    ratings: RatingBlocks
    user_ids: DataFrame
    n_shards: int
    models: Sequence[Regression]
    id_type: str

    @classmethod
    def prepare(cls, ratings: DataFrame, models: Sequence[Regression]) -> UserShards:
        """Pack materialized, deduplicated ratings into blocks, including the ``fold`` column if present."""
        rank = max(model.rank for model in models)
        users = materialize(ratings.groupBy("user_id").count())
        n_users, n_ratings, max_count = users.selectExpr(
            "count(*)", "nvl(sum(count), 0)", "nvl(max(count), 0)"
        ).first()
        n_shards = _count_shards(
            ratings.groupBy("item_id").count(), n_users, n_ratings, rank, len(models)
        )
        ratings_per_shard = max(math.ceil(n_ratings / n_shards), 1)
        size = max(
            min(
                ratings_per_shard,
                regression.MAX_BLOCK_NUMBERS // rank // BLOCKS_IN_MEMORY,
            ),
            1,
        )
        n_parts_expr = f"ceil({regression.PARTS_PER_BLOCK} * count / {size}) AS n_parts"
        oversized = users.where(f"count > {size}").selectExpr("user_id", n_parts_expr)
        n_blocks = n_shards * math.ceil(ratings_per_shard / size)
        partitioning = BlockPartitioning(
            "user", n_blocks, size, materialize(oversized) if max_count > size else None
        )
        hash_shard_expr = f"array(int(pmod(hash(user_id), {n_shards})))"
        shards_expr = f"if(count > {size}, sequence(0, {n_shards - 1}), {hash_shard_expr}) AS shards"
        user_ids = users.selectExpr("bigint(user_id) AS id", shards_expr)
        id_type = dict(ratings.dtypes)["user_id"]
        return cls(
            RatingBlocks.pack(ratings, models, partitioning),
            user_ids,
            n_shards,
            models,
            id_type,
        )

    def only(self, model_index: int, items: DataFrame) -> tuple[UserShards, DataFrame]:
        """Return the shards and item factors for a single model, reindexed as model 0."""
        model_items = items.where(f"model = {model_index}").withColumn("model", lit(0))
        return replace(self, models=[self.models[model_index]]), model_items

    def in_turns(self) -> Iterator[tuple[int, UserShards]]:
        """Split the models into batches and yield each batch's first model index and shards."""
        n_cores = self.user_ids.sparkSession.sparkContext.defaultParallelism
        batch_size = max(TASKS_PER_CORE * n_cores // self.n_shards, 1)
        for start in range(0, len(self.models), batch_size):
            yield start, replace(self, models=self.models[start : start + batch_size])

    def holding_ratings(self) -> AbstractContextManager[None]:
        """Cache the partitioned ratings within the context to avoid reshuffling them for every action."""
        return _cached(self._dealt_blocks())

    def holding(self, items: DataFrame) -> AbstractContextManager[None]:
        """Cache materialized item factors within the context, partitioned by task and in double precision."""
        return _cached(self._dealt(self._addressed(items), "task"))

    def adopt(self, items: DataFrame) -> DataFrame:
        """Convert ``id`` and ``factors`` rows to item factors of the first model. Missing items count as zeros."""
        routes = (
            self.ratings.wanted()
            .groupBy("id")
            .agg(expr(f"collect_set(reader % {self.n_shards}) AS shards"))
        )
        return routes.hint("merge").join(
            items.selectExpr("0 AS model", "id", "factors"), "id"
        )

    def first_items(self, init: Callable[[int], Sequence[str]]) -> DataFrame:
        """Solve for item factors from initial user factors, which ``init(rank)`` gives as SQL expressions of ``id``."""
        cases = " ".join(
            f"WHEN {n} THEN array({', '.join(init(model.rank))})"
            for n, model in enumerate(self.models)
        )
        users = self.user_ids.selectExpr("*", self._every_model()).selectExpr(
            "*", "explode(shards) AS shard"
        )
        # Generate the vectors after the shuffle and sort, so those steps only process IDs.
        partitioned = self._dealt(
            users.selectExpr(f"model * {self.n_shards} + shard AS task", "id"), "task"
        )
        factors_expr = f"CASE task DIV {self.n_shards} {cases} END AS factors"
        task_vectors = partitioned.sortWithinPartitions("task").selectExpr(
            "task", "true AS is_user", "id", factors_expr
        )
        return self._solve_items(task_vectors, "float64")

    def next_items(
        self, items: DataFrame, precision: Precision = "float64"
    ) -> DataFrame:
        """Run one ALS iteration: solve for user factors from ``items``, then for updated item factors."""
        return self._solve_items(self._sent(items, precision), precision)

    def item_moments(self, users: DataFrame) -> DataFrame:
        """Compute each item's ``moments`` for the first model from the ``id`` and ``factors`` of all its raters."""
        hash_shard_expr = (
            f"int(pmod(hash(CAST(id AS {self.id_type})), {self.n_shards}))"
        )
        vectors = users.selectExpr(
            "0 AS model", "id", "factors", f"array({hash_shard_expr}) AS shards"
        )
        if (oversized := self.ratings.placement.oversized) is not None:
            split_user_ids = oversized.selectExpr("user_id AS id")
            replicated = self._in_every_shard(
                vectors.join(split_user_ids, "id", "left_semi").drop("shards")
            )
            vectors = vectors.join(split_user_ids, "id", "left_anti").unionByName(
                replicated
            )
        task_vectors = self._dealt(self._addressed(vectors, is_user=True), "task")
        return self._solve_items(task_vectors, "float64", only_moments=True)

    def users(self, items: DataFrame) -> DataFrame:
        """Solve for user factors from materialized item factors."""
        task_vectors = self._dealt(self._addressed(items), "task")
        unsplit = self._apply(
            task_vectors, user_shard.whole_users, user_shard.VECTOR_SCHEMA
        )
        return (
            unsplit
            if self.ratings.placement.oversized is None
            else unsplit.union(self._split_users(task_vectors))
        )

    def errors(self, items: DataFrame) -> list[Row]:
        """Return each model's ``loss``, ``train_rmse``, ``n_test`` and ``test_rmse``, with users solved from ``items``.

        Test metrics cover the ratings in the model's held-out fold whose user and item both appear in training.
        """
        return self._totals(
            self._apply(
                self._sent(items), user_shard.error_sums, user_shard.ERROR_SCHEMA
            )
        )

    def errors_and_next_items(self, items: DataFrame) -> tuple[list[Row], DataFrame]:
        """Compute ``errors`` and materialize ``next_items`` in one pass, shuffling ratings and items only once."""
        models, n_shards = self.models, self.n_shards
        schema = StructType.fromDDL(user_shard.ITEM_OR_ERROR_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def reduce_terms(terms: pa.Table) -> pa.Table:
            index = terms["model"][0].as_py()
            reducer_id = terms["reader"][0].as_py()
            rows = (
                solve_items(terms, index, models[index])
                if reducer_id < n_shards
                else user_shard.read_errors(terms)
            )
            return pa.concat_tables(
                [arrow_schema.empty_table(), rows], promote_options="permissive"
            ).cast(arrow_schema)

        kernel = partial(
            user_shard.terms_and_errors, n_readers=n_shards, precision="float64"
        )
        terms = self._apply(self._sent(items), kernel, user_shard.TERM_SCHEMA)
        terms = self._dealt(
            terms.selectExpr(f"model * {n_shards + 1} + reader AS task", "*"), "task"
        )
        items_and_errors = materialize(
            terms.groupBy("task").applyInArrow(reduce_terms, schema)
        )
        next_items = items_and_errors.where("id IS NOT NULL").drop(
            *user_shard.ERROR_COLUMNS[1:]
        )
        return self._totals(items_and_errors.where("id IS NULL")), next_items

    def _totals(self, error_sums: DataFrame) -> list[Row]:
        metrics = error_sums.groupBy("model").agg(
            expr("sum(train_error + penalty) AS loss"),
            expr("sqrt(try_divide(sum(train_error), sum(n_train))) AS train_rmse"),
            expr("sum(n_test) AS n_test"),
            expr("sqrt(try_divide(sum(test_error), sum(n_test))) AS test_rmse"),
        )
        metrics_by_model = {row.model: row for row in metrics.collect()}
        empty_metrics = Row(loss=0.0, train_rmse=None, n_test=0, test_rmse=None)
        return [
            metrics_by_model.get(model_index, empty_metrics)
            for model_index in range(len(self.models))
        ]

    def _every_model(self) -> str:
        return f"explode(sequence(0, {len(self.models) - 1})) AS model"

    def _addressed(
        self,
        vectors: DataFrame,
        precision: Precision = "float64",
        is_user: bool = False,
    ) -> DataFrame:
        factors_expr = f"CAST(factors AS array<{'float' if precision == 'float32' else 'double'}>) AS factors"
        replicas = vectors.selectExpr(
            "model", "id", factors_expr, "explode(shards) AS shard"
        )
        return replicas.selectExpr(
            f"model * {self.n_shards} + shard AS task",
            f"{is_user} AS is_user",
            "id",
            "factors",
        )

    def _sent(self, items: DataFrame, precision: Precision = "float64") -> DataFrame:
        """Partition item factors by task, along with the factors of users whose ratings span multiple blocks."""
        if self.ratings.placement.oversized is None:
            return self._dealt(self._addressed(items, precision), "task")
        item_vectors = self._addressed(materialize(items), precision)
        split_users = self._in_every_shard(
            self._split_users(self._dealt(item_vectors, "task"))
        )
        return self._dealt(
            item_vectors.union(self._addressed(split_users, precision, is_user=True)),
            "task",
        )

    def _in_every_shard(self, users: DataFrame) -> DataFrame:
        return users.selectExpr("*", f"sequence(0, {self.n_shards - 1}) AS shards")

    def _split_users(self, task_vectors: DataFrame) -> DataFrame:
        models = self.models

        def solve(partial_moments: pa.Table) -> pa.Table:
            model_index = partial_moments["model"][0].as_py()
            return solve_split_user(partial_moments, model_index, models[model_index])

        moments = self._apply(
            task_vectors, user_shard.split_user_parts, user_shard.PARTIAL_MOMENT_SCHEMA
        )
        return (
            moments.groupBy("model", "id")
            .applyInArrow(solve, user_shard.VECTOR_SCHEMA)
            .where("n_ratings > 0")
        )

    def _solve_items(
        self, task_vectors: DataFrame, precision: Precision, only_moments: bool = False
    ) -> DataFrame:
        models, n_shards = self.models, self.n_shards

        def solve(terms: pa.Table) -> pa.Table:
            model_index = terms["model"][0].as_py()
            return solve_items(terms, model_index, models[model_index], only_moments)

        kernel = partial(
            item_terms, n_readers=n_shards, precision=precision, full=only_moments
        )
        terms = self._apply(task_vectors, kernel, user_shard.TERM_SCHEMA)
        terms = terms.selectExpr(
            f"model * {n_shards} + reader AS task", "model", "shard", "payload"
        )
        schema = user_shard.MOMENT_SCHEMA if only_moments else user_shard.ITEM_SCHEMA
        return self._dealt(terms, "task").groupBy("task").applyInArrow(solve, schema)

    def _apply(
        self, vectors: DataFrame, kernel: Callable[[Shard], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to every shard for every model. ``vectors`` must already be partitioned by task."""
        models, n_shards = self.models, self.n_shards

        def run_task(blocks: pa.Table, shard_vectors: pa.Table) -> pa.Table:
            if not blocks.num_rows:
                return pa.table({})
            model_index, shard_id = divmod(blocks["own_task"][0].as_py(), n_shards)
            return kernel(
                Shard(shard_id, model_index, models[model_index], blocks, shard_vectors)
            )

        return (
            self._dealt_blocks()
            .groupBy("own_task")
            .cogroup(vectors.groupBy("task"))
            .applyInArrow(run_task, schema)
        )

    def _dealt_blocks(self) -> DataFrame:
        n_shards = self.n_shards
        # Alias the columns to avoid ambiguous references, as the vectors may derive from the same table.
        blocks = self.ratings.blocks.selectExpr(
            "block", "arrays", self._every_model()
        ).selectExpr(
            f"model * {n_shards} + block % {n_shards} AS own_task",
            "block AS block",
            "arrays AS arrays",
        )
        return self._dealt(blocks, "own_task")

    def _dealt(self, rows: DataFrame, number: str) -> DataFrame:
        """Repartition by the task ID column ``number``.

        Each model gets as many partitions as it would if fitted alone, so fitting several does not increase spill.
        """
        partitions_per_model = min(self.n_shards, shuffle_partitions(rows.sparkSession))
        return rows.repartitionById(len(self.models) * partitions_per_model, number)

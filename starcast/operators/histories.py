"""Item similarities aggregated and ranked in each item's own task, which avoids shuffling item pairs.

Packed user histories are shuffled instead, at a few bytes per rating. A hot item, with too many raters or
requests for one task, is split by neighbor, and only the top rows of each split are shuffled and merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from starcast.functions.numeric import SIMILARITY_DECIMALS
from starcast.kernels import histories
from starcast.kernels.neighbors import (
    SELECTED_NEIGHBORS_SCHEMA,
    NEAREST_NEIGHBORS_SCHEMA,
    choose_neighbors,
    nearest_neighbors,
)
from starcast.operators.heavy_raters import heavy_raters_dominate
from starcast.operators.joins import explode_salts, map_groups
from starcast.operators.ordering import top_k
from starcast.schema import USER_ITEM_KEY, RATING_COLUMNS
from starcast.sources.storage import Folder, materialize

RATINGS_PER_SHARD = 1_000_000

# A reader task's load is the number of terms it sums. A candidate is also stored and ranked, so it counts as several.
# A history is replicated to every reader of its items, so use few readers, each processing its load in passes.
LOAD_PER_READER = 256_000_000
CANDIDATE_LOAD = 4

# To use all cores, a task's load may be reduced to this fraction of its capacity.
MIN_TASK_FRACTION = 0.025
MIN_READER_TASK_FRACTION = 0.00625

# Every reader holds each item's id, mean and norm in memory. Larger catalogs fall back to joins.
MAX_CATALOG_SIZE = 4_000_000


def count_tasks(
    df: DataFrame,
    load: int,
    load_per_task: int,
    min_fraction: float = MIN_TASK_FRACTION,
) -> int:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(load / load_per_task),
        min(int(load / load_per_task / min_fraction), n_cores),
        1,
    )


def has_standard_dtypes(ratings: DataFrame) -> bool:
    return [dtype for _, dtype in ratings.select(RATING_COLUMNS).dtypes] == [
        "bigint",
        "bigint",
        "double",
    ]


def with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    return df.withColumn("shard", expr(f"int(pmod(xxhash64(user_id), {n_shards}))"))


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _replicate_item_pages(items: DataFrame, number: str, n_groups: int) -> DataFrame:
    return items.mapInArrow(histories.pack_pages, "page binary").withColumn(
        number, explode_salts(str(n_groups))
    )


class RankedAggregation(NamedTuple):
    """Equivalent aggregations of ranked rows to ``schema``: on batches in a reader, or a DataFrame for split items."""

    of_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    of_table: Callable[[DataFrame], DataFrame]
    schema: str


@dataclass(frozen=True)
class ShardedHistories:
    """Ratings packed into one row for each of ``n_shards`` user shards, plus ``item_statistics``, both materialized."""

    shards: DataFrame
    n_shards: int
    items: DataFrame

    @staticmethod
    def suit(ratings: DataFrame, users: DataFrame, items: DataFrame) -> bool:
        """Return whether the catalog fits in a reader and scanning every history is worth the cost."""
        return (
            has_standard_dtypes(ratings)
            and items.count() <= MAX_CATALOG_SIZE
            and not heavy_raters_dominate(users)
        )

    @classmethod
    def pack(cls, ratings: DataFrame, items: DataFrame) -> ShardedHistories:
        n_shards = count_tasks(
            ratings, items.agg(F.sum("n_ratings")).first()[0] or 0, RATINGS_PER_SHARD
        )
        sharded_ratings = with_shard(ratings.select(RATING_COLUMNS).dropna(), n_shards)
        shards = map_groups(
            sharded_ratings,
            "shard",
            n_shards,
            histories.pack_histories,
            "shard int, histories binary",
        )
        return cls(materialize(shards), n_shards, items)

    @classmethod
    def load(cls, folder: Folder, items: DataFrame) -> ShardedHistories:
        shards = folder.read("histories")
        return cls(
            shards.drop("n_shards"),
            shards.agg(F.max("n_shards")).first()[0] or 1,
            items,
        )

    def save(self, folder: Folder) -> None:
        folder.write(
            "histories", self.shards.withColumn("n_shards", lit(self.n_shards))
        )

    def heaviest(
        self,
        pairs: DataFrame,
        k: int,
        rhos: Sequence[float],
        flat_weight: float,
        agg: RankedAggregation | None = None,
    ) -> DataFrame:
        """Return the user's top ``k`` other items by weight per distinct warm pair and ``rho``, or their ``agg``."""
        requests = pairs.selectExpr(
            *[f"bigint({key}) AS {key}" for key in USER_ITEM_KEY]
        ).dropna()
        select_fn = partial(
            choose_neighbors,
            k=k,
            rhos=rhos,
            flat_weight=flat_weight,
            decimals=SIMILARITY_DECIMALS,
        )
        return self._ranked(
            requests,
            "n_candidates > 0",
            select_fn,
            SELECTED_NEIGHBORS_SCHEMA,
            [*USER_ITEM_KEY, "rho"],
            "weight",
            k,
            agg,
        )

    def nearest(self, k: int) -> DataFrame:
        """Return each item's ``k`` nearest neighbors with positive similarity."""
        empty_requests = self.items.sparkSession.range(0).selectExpr(
            "id AS user_id", "id AS item_id"
        )
        select_fn = partial(nearest_neighbors, k=k, decimals=SIMILARITY_DECIMALS)
        return self._ranked(
            empty_requests,
            "true",
            select_fn,
            NEAREST_NEIGHBORS_SCHEMA,
            ["item_id"],
            "similarity",
            k,
        )

    def _ranked(
        self,
        requests: DataFrame,
        target_filter: str,
        select_fn: Callable,
        schema: str,
        group_cols: list[str],
        score: str,
        k: int,
        agg: RankedAggregation | None = None,
    ) -> DataFrame:
        """Return the top ``k`` rows per group by ``score``, as selected by ``select_fn`` in the reader tasks."""
        agg = agg or RankedAggregation(iter, lambda ranked: ranked, schema)
        inputs = _union_all(self.shards, with_shard(requests, self.n_shards))
        shard_loads = map_groups(
            inputs, "shard", self.n_shards, histories.item_loads, histories.LOAD_SCHEMA
        )
        totals = shard_loads.groupBy("item_id").agg(
            *[F.sum(name).alias(name) for name in ("n_terms", "n_candidates")]
        )
        targets = totals.filter(f"n_terms > 0 AND {target_filter}")
        targets = materialize(
            targets.selectExpr(
                "item_id", f"n_terms + {CANDIDATE_LOAD} * n_candidates AS load"
            )
        )
        n_targets, total_load, max_load = targets.selectExpr(
            "count(*)", "nvl(sum(load), 0)", "nvl(max(load), 0)"
        ).first()
        n_readers = count_tasks(
            targets, total_load, LOAD_PER_READER, MIN_READER_TASK_FRACTION
        )
        # At most 2 * n_readers items can exceed this threshold.
        threshold = math.ceil(
            max(total_load / n_readers / 2, MIN_READER_TASK_FRACTION * LOAD_PER_READER)
        )
        hot_items = (
            sorted(targets.filter(f"load > {threshold}").collect())
            if max_load > threshold
            else []
        )
        catalog = self.items.select("item_id", "item_mean", "norm").dropna()

        def run_readers(
            df: DataFrame,
            map_fn: Callable,
            n_groups: int,
            reduce_fn: Callable,
            output_schema: str,
        ) -> DataFrame:
            payloads = map_groups(
                df, "shard", self.n_shards, map_fn, histories.READER_PAYLOAD_SCHEMA
            )
            reader_inputs = _union_all(
                payloads, _replicate_item_pages(catalog, "reader", n_groups)
            )
            return map_groups(
                reader_inputs, "reader", n_groups, reduce_fn, output_schema
            )

        result = targets.sparkSession.createDataFrame([], agg.schema).limit(0)
        if len(hot_items) < n_targets:
            target_pages = _replicate_item_pages(
                targets.filter(f"load <= {threshold}").select("item_id"),
                "shard",
                self.n_shards,
            )
            df = _union_all(inputs, target_pages)
            map_fn = partial(histories.send_whole, n_readers=n_readers)
            # Capturing all of agg in the closure would force the workers to import this module.
            aggregate_batches = agg.of_batches
            result = run_readers(
                df,
                map_fn,
                n_readers,
                lambda table: aggregate_batches(select_fn(table)),
                agg.schema,
            )
        if hot_items:
            n_parts = [math.ceil(row.load / threshold) for row in hot_items]
            splits = list(
                map(
                    histories.SplitTarget,
                    [row.item_id for row in hot_items],
                    accumulate([0, *n_parts]),
                    n_parts,
                )
            )
            partial_results = run_readers(
                inputs,
                partial(histories.send_split, split=splits),
                sum(n_parts),
                select_fn,
                schema,
            )
            ranked = top_k(
                partial_results,
                group_cols,
                [desc(score), "neighbor_id"],
                k,
                "neighbor_rank",
            )
            result = result.unionByName(agg.of_table(ranked))
        return result

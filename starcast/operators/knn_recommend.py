"""Top-N recommendations from the nearest neighbors of the items that a user has rated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, struct

from starcast.functions.numeric import RATING_DECIMALS, round_half_away
from starcast.kernels.votes import VOTE_SCHEMA, count_votes
from starcast.operators import histories
from starcast.operators.joins import fits_broadcast, lookup, map_groups, split_hot_keys
from starcast.operators.ordering import top_k
from starcast.operators.similarity import RHO, weight
from starcast.schema import USER_ITEM_KEY, RATING_COLUMNS
from starcast.session import shuffle_partitions
from starcast.sources.storage import materialize

# Each rating explodes into one vote per neighbor, so that stage uses this multiple of the usual partition count.
TASK_MULTIPLE = 8


def _partition_by_user(ratings: DataFrame) -> DataFrame:
    n_partitions = TASK_MULTIPLE * shuffle_partitions(ratings.sparkSession)
    return ratings.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")


def _score_candidates(ratings_with_neighbors: DataFrame, n: int) -> DataFrame:
    # Each rating also emits its own item with a null weight, which flags it as rated without a second join.
    rated_marker = "named_struct('item_id', item_id, 'weight', double(NULL))"
    votes = ratings_with_neighbors.selectExpr(
        "user_id",
        "rating",
        f"inline(array_append(coalesce(listed, array()), {rated_marker}))",
    )
    candidates = votes.groupBy(USER_ITEM_KEY).agg(
        round_half_away(expr("sum(rating * weight)"), RATING_DECIMALS).alias("score"),
        expr("count(*) AS n_sources"),
        expr("bool_or(weight IS NULL) AS rated"),
    )
    top_items = top_k(
        candidates.filter("NOT rated"),
        ["user_id"],
        [desc("score"), "item_id"],
        n,
        "item_rank",
    )
    return top_items.select("user_id", "item_rank", "item_id", "score", "n_sources")


def _score_in_shards(
    ratings: DataFrame, neighbor_lists: DataFrame, n: int
) -> DataFrame:
    """Score candidates by user shard, shuffling a neighbor list once per shard that needs it, not once per rating."""
    n_shards = histories.count_tasks(
        ratings, ratings.count(), histories.RATINGS_PER_SHARD
    )
    sharded_ratings = histories.with_shard(ratings.select(RATING_COLUMNS), n_shards)
    item_shards = sharded_ratings.select("item_id", "shard").distinct()
    inputs = sharded_ratings.unionByName(
        item_shards.hint("merge").join(neighbor_lists, "item_id"),
        allowMissingColumns=True,
    )
    return map_groups(
        inputs,
        "shard",
        n_shards,
        partial(count_votes, n=n, decimals=RATING_DECIMALS),
        VOTE_SCHEMA,
    )


def recommend(
    ratings: DataFrame, neighbors: DataFrame, n: int = 10, rho: float = RHO
) -> DataFrame:
    """Return each user's top ``n`` unrated items, drawn from the ``nearest_items`` of those they have rated.

    A candidate's ``score`` sums rating times weight over the ``n_sources`` rated items that have it as a neighbor.
    A regular user's votes are generated and aggregated in one task. Only the votes of hot users are shuffled.
    """
    neighbor_struct = struct(
        col("neighbor_id").alias("item_id"), weight(rho).alias("weight")
    )
    neighbor_lists = materialize(
        neighbors.groupBy("item_id").agg(collect_list(neighbor_struct).alias("listed"))
    )
    regular_ratings, hot_ratings = split_hot_keys(ratings, "user_id")
    # Neighbor lists are much wider than ratings, so join them after the shuffle if their size allows.
    if fits_broadcast(neighbor_lists):
        top_items = _score_candidates(
            lookup(_partition_by_user(regular_ratings), neighbor_lists, "item_id"), n
        )
    elif histories.has_standard_dtypes(ratings):
        top_items = _score_in_shards(regular_ratings, neighbor_lists, n)
    else:
        top_items = _score_candidates(
            _partition_by_user(lookup(regular_ratings, neighbor_lists, "item_id")), n
        )
    return (
        top_items
        if hot_ratings is None
        else top_items.union(
            _score_candidates(lookup(hot_ratings, neighbor_lists, "item_id"), n)
        )
    )

"""Sums for every co-rated item pair, computed without shuffling one row per pair.

Each pair is aggregated in its tile's task, from the histories routed there. A rating is sent to at most one tile per
item group, and stored pairs are shuffled to their tile packed, at a few bytes each. ``stored_sums`` tables have the
columns of ``SUM_SCHEMA`` plus a ``version``; only the latest version of each pair is used.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starcast.kernels import pair_tiles
from starcast.kernels.pair_tiles import (
    COSINE_SCHEMA,
    HISTORY_SCHEMA,
    ITEM_SCHEMA,
    STORED_SCHEMA,
    SUM_SCHEMA,
    TileGrid,
)
from starcast.operators import histories
from starcast.operators.histories import count_tasks, with_shard
from starcast.operators.joins import map_groups, pack_for_shuffle
from starcast.schema import USER_ITEM_KEY

# Load is the number of terms to sum plus stored pairs. A tile stays packed in memory and is unpacked a part at a time.
LOAD_PER_TILE = 64_000_000
LOAD_PER_PART = 1_000_000


def _next_power_of_two(minimum: float) -> int:
    return 1 << (max(math.ceil(minimum), 1) - 1).bit_length()


def _build_grid(df: DataFrame, load: int) -> TileGrid:
    """Size the tile grid for ``load``. A diagonal tile (pairs within one group) has half the load of the others."""
    n_groups = _next_power_of_two(
        math.sqrt(2 * count_tasks(df, load, LOAD_PER_TILE) - 1)
    )
    return TileGrid(
        n_groups, _next_power_of_two(load / max(n_groups**2 / 2, 1) / LOAD_PER_PART)
    )


def _union_stored_sums(
    df: DataFrame, stored_sums: DataFrame, grid: TileGrid
) -> DataFrame:
    packed = stored_sums.mapInArrow(
        partial(pair_tiles.send_stored, grid=grid), STORED_SCHEMA
    )
    return df.unionByName(packed, allowMissingColumns=True)


def compute_updated_sums(ratings: DataFrame, stored_sums: DataFrame) -> DataFrame:
    """Compute new sums for the pairs in which a ``rating`` differs from its ``old_rating`` (either may be null).

    ``ratings`` must be materialized and contain the full histories of the affected users. A pair that has lost its
    last co-rater is returned with ``n_coraters`` 0.
    """
    ratings = ratings.select(*USER_ITEM_KEY, "rating", "old_rating").dropna(
        subset=USER_ITEM_KEY
    )
    user_counts = ratings.groupBy("user_id").agg(
        expr("count(*) AS n"), expr("count_if(rating <=> old_rating) AS same")
    )
    n_ratings, n_terms = user_counts.selectExpr(
        "nvl(sum(n), 0)", "nvl(sum(n * n - same * same) DIV 2, 0)"
    ).first()
    n_shards = count_tasks(ratings, n_ratings, histories.RATINGS_PER_SHARD)
    grid = _build_grid(ratings, n_terms + stored_sums.count())
    shards, map_fn = pack_for_shuffle(
        with_shard(ratings, n_shards),
        "shard",
        partial(pair_tiles.send_histories, grid=grid),
    )
    tile_inputs = _union_stored_sums(
        map_groups(shards, "shard", n_shards, map_fn, HISTORY_SCHEMA), stored_sums, grid
    )
    return map_groups(
        tile_inputs,
        "tile",
        grid.n_tiles,
        partial(pair_tiles.updated_sums, grid=grid),
        SUM_SCHEMA,
    )


def compute_cosines(stored_sums: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``n_coraters`` and ``cosine`` for every co-rated pair, given each item's ``mean`` and ``norm``."""
    grid = _build_grid(stored_sums, stored_sums.count())
    catalog = items.select("item_id", "mean", "norm").mapInArrow(
        partial(pair_tiles.send_items, grid=grid), ITEM_SCHEMA
    )
    tile_inputs = _union_stored_sums(catalog, stored_sums, grid)
    return map_groups(
        tile_inputs,
        "tile",
        grid.n_tiles,
        partial(pair_tiles.cosines, grid=grid),
        COSINE_SCHEMA,
    )

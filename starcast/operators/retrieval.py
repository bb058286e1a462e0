"""Exact maximum inner product search and approximate nearest neighbor search, without a full cross join.

Both searches take DataFrames of ``id`` and ``factors``, and return ``id``, ``place`` (1-based rank), ``match_id``
and ``score``. They partition the candidates into *cells* and route each query only to the relevant cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, sqrt

from starcast.functions.numeric import dot
from starcast.kernels.top_scores import (
    BOUND_SLACK,
    Cones,
    best_in_tile,
    assign_nearest_centers,
    assign_to_cones,
    settle_in_tile,
    fit_cone_axes,
)
from starcast.operators.joins import explode_salts, group_round_robin, lookup
from starcast.operators.ordering import top_k
from starcast.operators.sketches import uniform_sample
from starcast.session import shuffle_partitions
from starcast.sources.storage import materialize

# Approximate limit on both the number of queries and the number of candidates scored per task.
TILE_SIDE = 65_536
MIN_TILE_QUERIES = 1_024

# Exact search: norms are bucketed into fine logarithmic levels, which are merged into tiers of increasing size.
LEVELS_PER_DOUBLING = 256
LOWEST_LEVEL = -32 * LEVELS_PER_DOUBLING
FIRST_TIER = 16_384
TIER_GROWTH = 4

# A tier is partitioned by direction only if it fills enough cones to justify the routing overhead.
CONE_SIZE = 2_048
MIN_CONES = 64
MAX_CONES = 8_192
SAMPLES_PER_CONE = 8

# Approximate search.
CELL_SIZE = 256
MAX_CELLS = 65_536
MIN_PROBES = 16

MATCH_SCHEMA = "id long, match_id long, score double"
SETTLED_SCHEMA = f"{MATCH_SCHEMA}, place int, factors array<double>"


def _match_in_tiles(
    requests: DataFrame, candidates: DataFrame, match: Callable, schema: str
) -> DataFrame:
    """Cogroup queries and candidates by tile and apply ``match`` to each tile.

    Rows of both inputs carry their cell's layout: a grid of ``n_rows`` by ``n_columns`` tiles, numbered from
    ``first_tile``. A query is replicated across one row of tiles and a candidate across one column. An excluded
    pair is routed to the tile where the two intersect.
    """
    column_expr = "int(pmod(xxhash64({}), n_columns))".format
    tile_expr = "int(first_tile + tile_row * n_columns + tile_column) AS tile"
    tiled_requests = requests.selectExpr(
        "*",
        "pmod(hash(id), n_rows) AS tile_row",
        f"explode(if(match_id IS NULL, sequence(0, n_columns - 1), array({column_expr('match_id')}))) AS tile_column",
    ).selectExpr(tile_expr, "id", "factors", "floor", "match_id")
    tiled_candidates = (
        candidates.withColumn("tile_column", expr(column_expr("id")))
        .withColumn("tile_row", explode_salts("n_rows"))
        .selectExpr(tile_expr, "id AS candidate_id", "factors AS candidate_factors")
    )
    return (
        group_round_robin(tiled_requests, "tile")
        .cogroup(group_round_robin(tiled_candidates, "tile"))
        .applyInArrow(lambda left, right: match(left, right), schema)
    )


def _match_in_cells(
    visitors: DataFrame,
    members: DataFrame,
    rank: int,
    n: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``n`` matches per tile of its ``cell``. Large cells are split into multiple tiles."""
    sides = members.selectExpr("cell", "true AS member").union(
        visitors.selectExpr("cell", "false")
    )
    grid_shapes = sides.groupBy("cell").agg(
        expr(f"int(count_if(NOT member) DIV {TILE_SIDE} + 1) AS n_rows"),
        expr(f"int(count_if(member) DIV {TILE_SIDE} + 1) AS n_columns"),
    )
    first_tile = "sum(n_rows * n_columns) OVER (ORDER BY cell) - n_rows * n_columns AS first_tile"
    grids = broadcast(materialize(grid_shapes.selectExpr("*", first_tile)))
    requests = visitors.selectExpr("*", "bigint(NULL) AS match_id")
    if excluded is not None:
        exclusions = lookup(
            excluded, members.selectExpr("id AS match_id", "cell"), "match_id", "inner"
        )
        requests = requests.unionByName(exclusions, allowMissingColumns=True)
    match = partial(best_in_tile, rank=rank, n=n)
    return _match_in_tiles(
        requests.join(grids, "cell"), members.join(grids, "cell"), match, MATCH_SCHEMA
    )


def _top_n_matches(matches: DataFrame, n: int) -> DataFrame:
    return top_k(matches, ["id"], [desc("score"), "match_id"], n, "place").select(
        "id", "place", "match_id", "score"
    )


def _with_norm(vectors: DataFrame, rank: int) -> DataFrame:
    return vectors.select(
        "id", "factors", sqrt(dot("factors", "factors", rank)).alias("length")
    )


class _Tier(NamedTuple):
    top_level: int
    bottom_level: int
    size: int

    @property
    def longest(self) -> float:
        return 2 ** ((self.top_level + 1) / LEVELS_PER_DOUBLING) * BOUND_SLACK


def _build_tiers(candidates: DataFrame) -> Iterator[_Tier]:
    """Yield candidate tiers in descending norm order, using a histogram with one row per ``level``."""
    histogram = sorted(candidates.groupBy("level").count().collect(), reverse=True) or [
        (0, 0)
    ]
    target_size, size, top_level = FIRST_TIER, 0, None
    for level, count in histogram:
        top_level = level if top_level is None else top_level
        size += count
        if size >= target_size or level == histogram[-1][0]:
            yield _Tier(top_level, level, size)
            target_size = target_size * TIER_GROWTH
            size = 0
            top_level = None


def top_dot_products(
    queries: DataFrame, candidates: DataFrame, rank: int, n: int, excluded: DataFrame
) -> DataFrame:
    """Return each query's exact top ``n`` dot products, omitting the ``excluded`` (``id``, ``match_id``) pairs.

    A dot product is bounded by the product of the two norms (as used by Teflioudi et al., 2015). Candidates are
    therefore searched in tiers of descending norm, and a query is pruned once its ``n``-th best score exceeds
    the next tier's upper bound. Within a large tier, cones whose upper bound is below that score are also
    skipped. Ties are broken by the lower ``match_id``.

    Most queries finish in the first tier. They are ranked within its tasks, so their matches are never shuffled.
    All three inputs are read several times and should be materialized.
    """
    level_expr = (
        f"int(greatest(floor(log2(length) * {LEVELS_PER_DOUBLING}), {LOWEST_LEVEL}))"
    )
    bucketed = _with_norm(candidates, rank).withColumn("level", expr(level_expr))
    active = _with_norm(queries, rank).withColumn("floor", lit(-math.inf))
    matches: list[DataFrame] = []
    finalized: list[DataFrame] = []
    tiers = list(_build_tiers(bucketed))
    for tier in tiers:
        if matches:
            can_improve = col("length") * tier.longest >= col("floor")
            active = materialize(
                _update_thresholds(active, matches, n).filter(can_improve)
            )
            if active.isEmpty():
                break
        exclusions = (
            lookup(excluded, active.select("id"), "id", "left_semi")
            if matches
            else excluded
        )
        members = bucketed.filter(
            col("level").between(tier.bottom_level, tier.top_level)
        )
        is_single_cell = tier.size < MIN_CONES * CONE_SIZE
        if is_single_cell and not matches and tier.size <= TILE_SIDE:
            match = partial(
                settle_in_tile,
                rank=rank,
                n=n,
                longest=tiers[1].longest if tiers[1:] else None,
            )
            first_pass = materialize(
                _search_tier(
                    active, members, tier.size, exclusions, match, SETTLED_SCHEMA
                )
            )
            finalized.append(
                first_pass.filter("place IS NOT NULL").select(
                    "id", "place", "match_id", "score"
                )
            )
            pending = (
                materialize(first_pass.filter("place IS NULL"))
                if tiers[1:]
                else first_pass.limit(0)
            )
            matches.append(
                pending.filter("factors IS NULL").select("id", "match_id", "score")
            )
            active = _with_norm(pending.filter("factors IS NOT NULL"), rank)
        elif is_single_cell:
            match = partial(best_in_tile, rank=rank, n=n)
            matches.append(
                materialize(
                    _search_tier(
                        active, members, tier.size, exclusions, match, MATCH_SCHEMA
                    )
                )
            )
        else:
            members, cones = _partition_into_cones(members, tier.size, rank)
            seed_cones = cones.well_filled()
            assigned = _assign_cells(active, seed_cones.axes).withColumn(
                "cell", lit(seed_cones.cells)[col("cell")]
            )
            matches.append(
                materialize(_match_in_cells(assigned, members, rank, n, exclusions))
            )
            rerouted = _route_to_other_cells(
                _update_thresholds(assigned, matches, n), cones
            )
            matches.append(
                materialize(_match_in_cells(rerouted, members, rank, n, exclusions))
            )
    return reduce(
        DataFrame.union,
        [*finalized, _top_n_matches(reduce(DataFrame.union, matches), n)],
    )


def _update_thresholds(
    queries: DataFrame, matches: list[DataFrame], n: int
) -> DataFrame:
    """Set each query's pruning threshold (``floor``) to its ``n``-th best score so far, or -inf if it has fewer."""
    query_matches = lookup(
        reduce(DataFrame.union, matches), queries.select("id"), "id", "left_semi"
    )
    thresholds = (
        _top_n_matches(query_matches, n)
        .filter(f"place = {n}")
        .selectExpr("id", "score AS floor")
    )
    return (
        queries.drop("floor").join(thresholds, "id", "left").fillna(-math.inf, "floor")
    )


def _search_tier(
    queries: DataFrame,
    members: DataFrame,
    n_members: int,
    excluded: DataFrame,
    match: Callable,
    schema: str,
) -> DataFrame:
    """Search a tier as a single cell, sizing the tile grid from the candidate and query counts."""
    members = materialize(members.select("id", "factors"))
    n_queries = queries.count()
    n_columns = max(math.ceil(n_members / TILE_SIDE), 1)
    rows_for_parallelism = min(
        shuffle_partitions(queries.sparkSession) // n_columns,
        n_queries // MIN_TILE_QUERIES,
    )
    n_rows = max(math.ceil(n_queries / TILE_SIDE), rows_for_parallelism, 1)
    grid = "0 AS first_tile", f"{n_rows} AS n_rows", f"{n_columns} AS n_columns"
    exclusions = lookup(
        excluded, members.selectExpr("id AS match_id"), "match_id", "left_semi"
    )
    requests = queries.unionByName(exclusions, allowMissingColumns=True).selectExpr(
        "*", *grid
    )
    return _match_in_tiles(requests, members.selectExpr("*", *grid), match, schema)


def _assign_cells(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    schema = f"{vectors.schema.toDDL()}, cell int, angle double"
    return materialize(
        vectors.mapInArrow(lambda batches: assign_to_cones(batches, axes), schema)
    )


def _partition_into_cones(
    members: DataFrame, n_members: int, rank: int
) -> tuple[DataFrame, Cones]:
    """Cluster a tier by direction. Return its members with their ``cell``, and at most ``MAX_CONES`` cones."""
    n_cones = min(n_members // CONE_SIZE, MAX_CONES)
    sample = uniform_sample(
        members.filter("length > 0"), n_members, ["id"], SAMPLES_PER_CONE * n_cones
    ).collect()
    axes = fit_cone_axes(
        np.array([row.factors for row in sample] or [[1.0] * rank]), n_cones
    )
    assigned = _assign_cells(members, axes)
    summary = (
        assigned.groupBy("cell")
        .agg(F.max("angle"), F.max("length"), F.count("*"))
        .toArrow()
    )
    cells, *cell_stats = (column.to_numpy() for column in summary.columns)
    return assigned.select("id", "factors", "cell"), Cones(
        cells, axes[cells], *cell_stats
    )


def _route_to_other_cells(queries: DataFrame, cones: Cones) -> DataFrame:
    """Replicate each query to every ``cell``, except its own, whose upper bound meets the query's threshold."""
    routed = queries.select("id", "factors", "floor", "cell").mapInArrow(
        cones.visits,
        "id long, factors array<double>, floor double, cell int, cells array<int>",
    )
    return materialize(routed).selectExpr(
        "id", "factors", "floor", "explode(array_remove(cells, cell)) AS cell"
    )


def _choose_centers(unit_vectors: DataFrame, rank: int, seed: int) -> np.ndarray:
    """Sample at most ``MAX_CELLS`` centers, balancing the cost of finding a query's cells against searching them."""
    n_vectors = unit_vectors.count()
    n_cells = max(
        min(n_vectors // CELL_SIZE, math.isqrt(MIN_PROBES * n_vectors), MAX_CELLS), 1
    )
    sample = uniform_sample(unit_vectors, n_vectors, ["id"], n_cells, seed).collect()
    return np.array([row.factors for row in sample] or [[0.0] * rank])


def nearest_by_cosine(
    vectors: DataFrame, rank: int, n: int, probes: int | None = None, seed: int = 42
) -> DataFrame:
    """Return each vector's approximate ``n`` nearest neighbors, with exact cosines. Zero vectors are excluded.

    Randomly sampled vectors serve as cell centers. Each vector is indexed in its nearest cell and searches
    its ``probes`` nearest cells; more probes improve recall. The number of adjacent cells grows with the
    cell count, so the default scales with the square root of that count.
    A vector's own cell is searched first, which sets a score threshold for pruning matches in the other cells.
    """
    unit_vectors = _with_norm(vectors, rank).filter("length > 0")
    unit_vectors = unit_vectors.selectExpr(
        "id", "transform(factors, x -> x / length) AS factors"
    )
    # Among vectors with the same direction, only the first n + 1 can be returned as neighbors. Leave the rest
    # out of the index to avoid all-pairs comparisons within large groups of duplicates.
    fingerprint = expr("xxhash64(transform(factors, x -> bigint(rint(x * 1e6))))")
    capped = top_k(
        unit_vectors.withColumn("direction", fingerprint),
        ["direction"],
        ["id"],
        n + 1,
        "copy",
    )
    eligible = materialize(capped.select("id", "factors", "copy"))

    centers = _choose_centers(eligible.filter("copy = 1"), rank, seed)
    # Every cell contains at least its own center, so n + 1 probes guarantee n other vectors.
    n_probes = min(
        max(probes or max(math.isqrt(len(centers)), MIN_PROBES), n + 1), len(centers)
    )

    def assign_nearest_cells(df: DataFrame, n_cells: int) -> DataFrame:
        assigned = df.select("id", "factors").mapInArrow(
            lambda batches: assign_nearest_centers(batches, centers, n_cells),
            "id long, factors array<double>, cells array<int>",
        )
        return materialize(assigned).selectExpr("*", "cells[0] AS cell")

    members = assign_nearest_cells(eligible, 1)
    queries = assign_nearest_cells(unit_vectors, n_probes).withColumn(
        "floor", lit(-math.inf)
    )
    matches = materialize(_match_in_cells(queries, members, rank, n + 1))
    if n_probes > 1:
        # Cap the threshold at 1: cosines above 1 due to rounding error must tie with those equal to 1.
        rerouted = materialize(
            _update_thresholds(queries, [matches], n + 1)
        ).selectExpr(
            "id",
            "factors",
            "least(floor, 1) AS floor",
            "explode(array_remove(cells, cell)) AS cell",
        )
        matches = matches.union(_match_in_cells(rerouted, members, rank, n + 1))
    return _top_n_matches(
        matches.filter("id != match_id").withColumn(
            "score", expr("greatest(least(score, 1), -1)")
        ),
        n,
    )

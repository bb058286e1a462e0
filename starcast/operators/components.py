"""Connected components of the bipartite user-item rating graph.

Collaborative filtering has no signal across components. They are found by randomized contraction
(Bögeholz, Brand and Todor, 2020): every node merges into the member of its neighborhood that has the
lowest random priority. Each iteration removes a constant fraction of the nodes, regardless of graph diameter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, min_by

from starcast.kernels.components import contract_local_edges
from starcast.operators.joins import lookup, join_lookups
from starcast.sources.storage import materialize

EDGES_PER_BATCH = 1_000_000


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Contract edges locally within each task, returning ``node`` to ``root`` edges that preserve connectivity."""
    max_edges = EDGES_PER_BATCH
    # Fuller batches let each task merge more nodes, which reduces the number of iterations.
    edges = materialize(edges)
    edges = edges.coalesce(max(math.ceil(edges.count() / max_edges), 1))
    # For a fixed seed this hash is a permutation of the 64-bit integers, so priorities never tie.
    prioritized = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({iteration}, a) AS a_priority",
        f"xxhash64({iteration}, b) AS b_priority",
    )
    return prioritized.mapInArrow(
        lambda batches: contract_local_edges(batches, max_edges),
        "node long, root long, priority long",
    )


def _distinct_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .selectExpr("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
        .distinct()
    )


def _propagate_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap each row's ``label`` through ``labels``, leaving unmatched labels unchanged."""
    label_mapping = labels.selectExpr("node AS label", "label AS next_label")
    return (
        lookup(df, label_mapping, "label")
        .withColumn("label", coalesce("next_label", "label"))
        .drop("next_label")
    )


def label_connected_components(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Assign each ``node`` of the edges (``a``, ``b``) a ``label`` unique to its connected component."""
    star_edges = materialize(_contract_edges(edges, iteration))
    labels = star_edges.groupBy("node").agg(
        min_by("root", "priority").alias("label"), count("*").alias("n_stars")
    )
    labels = materialize(labels)
    if labels.filter("n_stars > 1").isEmpty():
        return labels
    endpoint_labels = {
        "node": labels.selectExpr("node", "label AS a"),
        "root": labels.selectExpr("node AS root", "label AS b"),
    }
    contracted = _distinct_edges(join_lookups(star_edges, endpoint_labels))
    return materialize(
        _propagate_labels(labels, label_connected_components(contracted, iteration + 1))
    )


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each user and item (``side``, ``id``) with its component's id (the lowest user id) and size."""
    # Contract each user into their lowest item id first, which leaves a much smaller item-only graph.
    user_labels = materialize(
        ratings.groupBy("user_id").agg(F.min("item_id").alias("label"))
    )
    edges = _distinct_edges(
        lookup(ratings, user_labels, "user_id").selectExpr("label AS a", "item_id AS b")
    )
    users = user_labels.selectExpr("'user' AS side", "user_id AS id", "label")
    items = (
        ratings.select("item_id")
        .distinct()
        .selectExpr("'item' AS side", "item_id AS id", "item_id AS label")
    )
    members = materialize(
        _propagate_labels(users.union(items), label_connected_components(edges))
    )
    components = members.groupBy("label").agg(
        expr("min(id) FILTER (WHERE side = 'user') AS component_id"),
        expr("count_if(side = 'user') AS n_users"),
        expr("count_if(side = 'item') AS n_items"),
    )
    return lookup(members, materialize(components), "label").drop("label")

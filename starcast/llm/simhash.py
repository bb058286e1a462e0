"""Near-duplicate detection with SimHash (Charikar, 2002), using exact search over a Gray-order hierarchical index.

Distinct fingerprints are range-partitioned by Gray rank into evenly sized blocks, so large near-duplicate clusters
do not cause skew. Adjacent fingerprints in this order share most of their leading bits. The upper index levels,
with one leaf per block, route each fingerprint to its candidate blocks; the lower levels are built within tasks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    col,
    count,
    expr,
    spark_partition_id,
)

from starcast.llm.kernels.gray_index import (
    PatternTree,
    fingerprints,
    route,
    build_spanning_forest,
)
from starcast.llm.rows import (
    identity,
    keep_representatives,
    salted_lookup,
    text_or_empty,
)
from starcast.operators.components import label_connected_components
from starcast.session import shuffle_partitions
from starcast.sources.storage import materialize

# Smaller blocks increase parallelism but require more cross-block probes.
MIN_BLOCK_SIZE = 16_384
MAX_BLOCK_SIZE = 1 << 20

# Bounds the size of the upper index levels (under 50 bytes per block), which are collected and broadcast.
MAX_BLOCKS = 1 << 20

SIGN_BIT = -(1 << 63)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return arrow_udf(lambda texts: fingerprints(texts, shingle_words), "long")(
        text.cast("binary")
    )


def _partition_by_gray_rank(hashes: DataFrame, n_hashes: int) -> DataFrame:
    ranked = hashes.selectExpr("fingerprint", "fingerprint AS rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
    # Flip the sign bit so Spark's signed ordering matches the unsigned ordering of the ranks.
    ranked = ranked.withColumn("rank", col("rank").bitwiseXOR(SIGN_BIT))
    parallelism = min(
        math.ceil(n_hashes / MIN_BLOCK_SIZE), shuffle_partitions(hashes.sparkSession)
    )
    n_blocks = min(max(parallelism, math.ceil(n_hashes / MAX_BLOCK_SIZE)), MAX_BLOCKS)
    return materialize(
        ranked.repartitionByRange(n_blocks, "rank").withColumn(
            "block", spark_partition_id()
        )
    )


def link_fingerprints(hashes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect distinct ``fingerprint``s within ``max_distance`` bits."""
    spark = hashes.sparkSession
    if not (n_hashes := hashes.count()):
        return hashes.selectExpr("fingerprint AS a", "fingerprint AS b")
    blocks = _partition_by_gray_rank(hashes, n_hashes)
    block_aggs = (
        bit_and("fingerprint"),
        bit_or("fingerprint"),
        F.max("rank").bitwiseXOR(SIGN_BIT),
    )
    block_ids, *leaves = (
        c.to_numpy()
        for c in blocks.groupBy("block").agg(*block_aggs).toArrow().sort_by("block")
    )
    routing_index = PatternTree(*(column.view(np.uint64) for column in leaves))
    routed = blocks.select("block", "fingerprint").mapInArrow(
        lambda batches: route(batches, routing_index, block_ids, max_distance),
        "block int, visiting boolean, fingerprints array<long>",
    )
    by_block = routed.repartitionById(
        min(math.ceil(n_hashes / MIN_BLOCK_SIZE), len(block_ids)), "block"
    )
    return by_block.sortWithinPartitions("block", "visiting").mapInArrow(
        lambda batches: build_spanning_forest(batches, max_distance), "a long, b long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    df = materialize(docs.select(identity().alias("identity"), fingerprint_col))
    hashes = materialize(
        df.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("size")
        )
    )
    labels = label_connected_components(
        link_fingerprints(hashes, max_distance)
    ).selectExpr("node AS fingerprint", "label")
    labeled_hashes = hashes.join(labels, "fingerprint")
    components = labeled_hashes.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    linked_groups = salted_lookup(
        labels, components, ["label"], spread_by="fingerprint"
    ).select(hashes.columns)
    groups = linked_groups.union(
        hashes.filter("size > 1").join(labels, "fingerprint", "left_anti")
    )
    return salted_lookup(
        df, groups, ["fingerprint"], spread_by="identity", how="left"
    ).selectExpr(
        "identity",
        "fingerprint",
        "coalesce(first, identity).doc_id AS component_id",
        "coalesce(size, 1L) AS component_size",
        "coalesce(first, identity) = identity AS representative",
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``; no links are missed.
    ``component_id`` is the smallest ID in the connected component, and is null only if all its IDs are null.
    Null and empty texts have fingerprint 0 and are linked normally; long texts are not truncated. Duplicate rows
    share a component. Empty input returns no rows, and other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select(
        "identity.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping a row with the smallest ID and preserving all columns."""
    members = _assign_components(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    return keep_representatives(
        docs, materialize(members.select("identity", "representative"))
    )

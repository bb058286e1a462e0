"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. For each block, a shard's posting
segments are scanned in descending impact order. A query terminates early once score bounds leave only a few
top-k candidates, which are then scored exactly. Finally, the per-shard results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starcast.llm.kernels.impacts import index_shard, pack_queries, search_tiles
from starcast.operators.ordering import top_k
from starcast.session import shuffle_partitions
from starcast.sources.storage import LARGE_ROW_OPTIONS, Folder, materialize

# Shards are sized by both row count and component count. A query block is QUERY_BLOCK_SHARDS times as large.
SHARD_ROWS = 4_096
SHARD_COMPONENTS = 1 << 20
QUERY_BLOCK_SHARDS = 4


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return each ``vec_id`` with its ``impacts``: floor(scale * x) for every component x of ``embedding``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Other columns are ignored.
    """
    is_finite_sql = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    impacts_sql = (
        f"transform(embedding, x -> floor({float(scale)}D * double(x))) AS impacts"
    )
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite_sql}").selectExpr(
        "bigint(vec_id) AS vec_id", impacts_sql
    )


def _pack_blocks(
    vectors: DataFrame, shards_per_block: int, pack_fn: Callable
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one row of packed ``arrays`` per ``block``, and the number of blocks."""
    n_rows, n_dims = vectors.selectExpr(
        "count(*)", "coalesce(max(size(impacts)), 0)"
    ).first()
    n_blocks = max(
        math.ceil(
            n_rows * max(1 / SHARD_ROWS, n_dims / SHARD_COMPONENTS) / shards_per_block
        ),
        1,
    )
    # Deduplicate, then hash on both id and vector, to avoid skew from duplicate rows or ids with many vectors.
    distinct = vectors.select("vec_id", "impacts").distinct()
    bucketed = distinct.withColumn(
        "block", expr(f"int(pmod(xxhash64(vec_id, impacts), {n_blocks}))")
    )
    return (
        bucketed.groupBy("block").applyInArrow(
            lambda table: pack_fn(table), "block int, arrays binary"
        ),
        n_blocks,
    )


@dataclass(frozen=True)
class ImpactIndex:
    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, vectors: DataFrame) -> ImpactIndex:
        """Index the output of ``quantize``. Duplicate rows are dropped, and an id may have multiple vectors."""
        shards, n_shards = _pack_blocks(vectors, 1, index_shard)
        return cls(materialize(shards), n_shards)

    @classmethod
    def load(cls, folder: Folder) -> ImpactIndex:
        shards = folder.read("impact_shards")
        return cls(shards, shards.selectExpr("coalesce(max(block), 0) + 1").first()[0])

    def save(self, folder: Folder) -> None:
        """Write the ``impact_shards`` table for later searches. Fails if the table already exists in the folder."""
        self.shards.write.options(**LARGE_ROW_OPTIONS).parquet(
            folder.claim("impact_shards")
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches of each quantized query.

        Every distinct vector with a different id is a candidate, so an id with several can appear more than once.
        Duplicate queries are dropped, and a query id with multiple vectors gets the top ``k`` pairs across them all.
        Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns fewer rows.
        Shorter vectors are zero-padded. The result is empty if there are no queries or no candidates.
        Raises an error if the vectors are large enough for a score to overflow 62 bits.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_blocks, n_blocks = _pack_blocks(queries, QUERY_BLOCK_SHARDS, pack_queries)
        n_partitions = min(
            self.n_shards * n_blocks, shuffle_partitions(queries.sparkSession)
        )

        def replicate_blocks(
            blocks: DataFrame, key: str, other_key: str, n_replicas: int
        ) -> DataFrame:
            explode_sql = f"explode(sequence(0, {n_replicas - 1})) AS {other_key}"
            replicated = blocks.selectExpr(
                f"block AS {key}", explode_sql, f"arrays AS {key}_arrays"
            )
            return replicated.repartition(n_partitions, "shard", "query")

        tiles = replicate_blocks(self.shards, "shard", "query", n_blocks).join(
            replicate_blocks(query_blocks, "query", "shard", self.n_shards).hint(
                "merge"
            ),
            ["shard", "query"],
        )
        matches = tiles.mapInArrow(
            lambda batches: search_tiles(batches, k),
            "query_id long, vec_id long, score long",
        )
        top_matches = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        return top_matches.select("query_id", "rank", "vec_id", "score")

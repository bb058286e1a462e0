"""One half-step of alternating least squares (ALS): solve one side's factors with the other side fixed.

Ratings are hash-partitioned once into evenly sized blocks. A half-step sends each block the factor vectors of its
partners (ids on the other side), each at most once, and solves the block's ids together. Vectors are shuffled as
*vector batches*: rows with a destination block (``reader``), ``ids``, and vectors as ``factors`` or ``packed`` bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from starcast.kernels.least_squares import (
    SOLUTION_SCHEMA,
    Regression,
    merge_moments,
    solve_block,
)
from starcast.kernels.rating_block import BLOCK_SCHEMA, Block, pack_block, unpack_block
from starcast.operators.joins import (
    fits_broadcast,
    group_round_robin,
    lookup,
    pack_for_shuffle,
)
from starcast.sources.storage import materialize

# A task holds at most one partner vector per rating, so block size shrinks as vector dimension grows.
MAX_BLOCK_NUMBERS = 10_000_000
MIN_BLOCK_RATINGS = 25_000

# A skewed id with more ratings than the block size is split into parts of about 1 / PARTS_PER_BLOCK of a block.
PARTS_PER_BLOCK = 4

Side = Literal["user", "item"]
Precision = Literal["float32", "float64"]
OTHER_SIDE = {"user": "item", "item": "user"}


def to_single_vector_batches(vectors: DataFrame) -> DataFrame:
    """Convert rows of ``reader``, ``id`` and ``factors`` to batches of one vector each."""
    return vectors.selectExpr(
        "reader", "array(id) AS ids", "factors", "binary(NULL) AS packed"
    )


@dataclass(frozen=True)
class BlockPartitioning:
    """Partitioning of one side's ratings into blocks. Any ``oversized`` ids are salted into ``n_parts`` parts."""

    side: Side
    n_blocks: int
    block_size: int
    oversized: DataFrame | None

    @classmethod
    def plan(cls, ratings: DataFrame, side: Side, width: int) -> BlockPartitioning:
        """Choose the block size and count for vectors of dimension ``width``."""
        counts = ratings.groupBy(f"{side}_id").count()
        total, max_count = counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        ratings_per_core = math.ceil(
            total / ratings.sparkSession.sparkContext.defaultParallelism
        )
        size = min(max(ratings_per_core, MIN_BLOCK_RATINGS), MAX_BLOCK_NUMBERS // width)
        n_parts = f"ceil({PARTS_PER_BLOCK} * count / {size}) AS n_parts"
        oversized = counts.filter(f"count > {size}").selectExpr(f"{side}_id", n_parts)
        return cls(
            side,
            max(math.ceil(total / size), 1),
            size,
            materialize(oversized) if max_count > size else None,
        )

    def assign(self, ratings: DataFrame, block_col: str) -> DataFrame:
        """Add each rating's block id as ``block_col``, and a ``split`` flag for ids that are salted."""
        key = f"{self.side}_id"
        partner_key = f"{OTHER_SIDE[self.side]}_id"
        n_parts = "1" if self.oversized is None else "coalesce(n_parts, 1)"
        with_parts = (
            ratings if self.oversized is None else lookup(ratings, self.oversized, key)
        )
        block_expr = f"int(pmod(hash({key}) + pmod(xxhash64({partner_key}), {n_parts}), {self.n_blocks}))"
        return with_parts.withColumns(
            {block_col: expr(block_expr), "split": expr(f"{n_parts} > 1")}
        ).drop("n_parts")


@dataclass(frozen=True)
class RatingBlocks:
    """A block-partitioned rating matrix, used to solve one side's factors for each of ``models``."""

    blocks: DataFrame
    models: Sequence[Regression]
    placement: BlockPartitioning
    readers: BlockPartitioning | None

    @classmethod
    def pack(
        cls,
        ratings: DataFrame,
        models: Sequence[Regression],
        partitioning: BlockPartitioning,
        readers: BlockPartitioning | None = None,
    ) -> RatingBlocks:
        """Pack materialized ratings into blocks, keeping ``fold`` if present. ``pass_on`` requires ``readers``."""
        rows = (
            readers.assign(ratings, "reader")
            if readers
            else ratings.withColumn("reader", lit(0))
        )
        rows = partitioning.assign(rows, "block").selectExpr(
            "block",
            "reader",
            "split",
            f"bigint({partitioning.side}_id) AS id",
            f"bigint({OTHER_SIDE[partitioning.side]}_id) AS partner_id",
            "double(rating) AS rating",
            "fold" if "fold" in ratings.columns else "0 AS fold",
        )
        packed, build_block = pack_for_shuffle(rows, "block", pack_block)
        blocks = group_round_robin(packed, "block", partitioning.n_blocks).applyInArrow(
            build_block, BLOCK_SCHEMA
        )
        return cls(materialize(blocks), models, partitioning, readers)

    @classmethod
    def for_side(
        cls, ratings: DataFrame, side: Side, model: Regression
    ) -> RatingBlocks:
        """Build blocks for a single, non-iterative solve of one side of one model."""
        return cls.pack(
            ratings, [model], BlockPartitioning.plan(ratings, side, model.rank)
        )

    def wanted(self) -> DataFrame:
        """Return one row per partner ``id`` and block (``reader``) that needs its vector."""
        return self.blocks.selectExpr("block AS reader", "explode(partner_ids) AS id")

    def parcels_of(self, partners: DataFrame) -> DataFrame:
        """Build vector batches for these blocks from the other side's ``id`` and ``factors``."""
        vectors = partners.select("id", "factors")
        # The hint keeps Spark from broadcasting the exploded side, whose size it underestimates.
        routed = (
            self.wanted()
            .hint("merge")
            .join(broadcast(vectors) if fits_broadcast(vectors) else vectors, "id")
        )
        return to_single_vector_batches(routed)

    def solve(self, vector_batches: DataFrame) -> DataFrame:
        """Solve each id's factors, returning ``SOLUTION_SCHEMA`` rows. Missing partner vectors are treated as zero."""
        models = self.models
        return self._finish(
            self._apply(
                vector_batches,
                lambda block, vectors: solve_block(block, vectors, models),
            )
        )

    def moments(self, vector_batches: DataFrame) -> DataFrame:
        """Compute partial moments, at least one row per id. More rows can be appended before ``solve_moments``."""
        models = self.models
        return self._apply(
            vector_batches,
            lambda block, vectors: solve_block(
                block, vectors, models, keep_moments=True
            ),
        )

    def pass_on(
        self, vector_batches: DataFrame, precision: Precision = "float64"
    ) -> DataFrame:
        """Like ``solve``, but return vector batches routed to the other side, saving a join per half-step."""
        models = self.models

        def solve_and_pack(block: Block, vectors: pa.Table) -> pa.Table:
            return block.parcels(solve_block(block, vectors, models), precision)

        schema = f"{SOLUTION_SCHEMA}, reader int, ids array<long>, packed binary"
        outgoing = self._apply(vector_batches, solve_and_pack, schema)
        # Split ids are not batched. They exceed the block size and have partners in nearly every block, so send to all.
        reader = f"explode(if(reader IS NULL, sequence(0, {self.readers.n_blocks - 1}), array(reader))) AS reader"
        columns = reader, "coalesce(ids, array(id)) AS ids", "factors", "packed"
        if self._readers_can_merge():
            return outgoing.selectExpr(*columns, "moments")
        return self._finish(outgoing).selectExpr(*columns)

    def _readers_can_merge(self) -> bool:
        """Return whether destination blocks can merge split ids' moments locally, avoiding a second full shuffle.

        This holds while the moments are no larger than the vectors that a block already receives.
        """
        if self.placement.oversized is None:
            return False
        moments_size = (
            (PARTS_PER_BLOCK + 1)
            * self.placement.n_blocks
            * sum((m.rank + 2) ** 2 for m in self.models)
        )
        return moments_size <= self.readers.block_size * sum(
            model.rank for model in self.models
        )

    def _apply(
        self,
        vector_batches: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str = SOLUTION_SCHEMA,
    ) -> DataFrame:
        n_blocks = self.placement.n_blocks
        # Re-alias the columns to avoid ambiguous references, as the vector batches may share this table's lineage.
        blocks = self.blocks.selectExpr("block AS own_block", "arrays AS arrays")
        cogrouped = group_round_robin(blocks, "own_block", n_blocks).cogroup(
            group_round_robin(vector_batches, "reader", n_blocks)
        )
        return cogrouped.applyInArrow(
            lambda packed, vectors: func(unpack_block(packed), vectors), schema
        )

    def _finish(self, solutions: DataFrame) -> DataFrame:
        return (
            solutions
            if self.placement.oversized is None
            else solve_moments(solutions, self.models)
        )


def solve_moments(partials: DataFrame, models: Sequence[Regression]) -> DataFrame:
    """Sum each id's partial ``moments`` and solve its factors. Other rows, including vector batches, pass through."""
    keys = [name for name in ("id", "reader") if name in partials.columns]
    by_id = partials.repartition(*keys).sortWithinPartitions("id")
    return by_id.mapInArrow(
        lambda batches: merge_moments(batches, models), partials.schema
    )

"""Pack sequences into batches with a fixed token budget, using length buckets chosen to minimize padding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from starcast.llm.rows import doc_id, uniform
from starcast.session import shuffle_partitions
from starcast.sources.storage import materialize


@dataclass(frozen=True)
class PackingParams:
    """Packing parameters: at most ``max_length`` tokens per sequence and ``token_budget`` per padded batch."""

    max_length: int = 2_048
    n_buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.max_length <= self.token_budget and self.n_buckets >= 1):
            raise ValueError(
                "Packing needs 1 <= max_length <= token_budget and at least one bucket"
            )


def optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], n_buckets: int
) -> list[int]:
    """Return up to ``n_buckets`` padded lengths that minimize padding for a histogram of ascending lengths.

    ``cost[j]`` is the minimum padded size of the first j lengths using the buckets so far. The optimal start of the
    last bucket is non-decreasing in j, so divide-and-conquer dynamic programming takes O(n log n) per bucket.
    """
    n = len(lengths)
    if n <= n_buckets:
        return list(lengths)
    prefix_counts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    cost = prefix_counts * np.array([0, *lengths])
    splits = []
    for buckets_used in range(1, n_buckets):
        next_cost = cost.copy()
        best_split = np.zeros(n + 1, np.int64)
        stack = [(buckets_used + 1, n, buckets_used, n - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = cost[starts] + lengths[end - 1] * (
                    prefix_counts[end] - prefix_counts[starts]
                )
                next_cost[end], best_split[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_split[end]),
                    (end + 1, high, best_split[end], max_start),
                ]
        cost = next_cost
        splits.append(best_split)
    ends = [n]
    for best_split in reversed(splits):
        ends.append(best_split[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends)]


def _split_into_sequences(docs: DataFrame, id_bytes: int, max_length: int) -> DataFrame:
    # Let explode drop empty documents; a filter would make Spark compute the token IDs twice.
    last_index_sql = f"length(token_ids) DIV {id_bytes} - 1"
    offsets = expr(
        f"explode(if({last_index_sql} >= 0, sequence(0L, {last_index_sql}, {max_length}L), NULL))"
    )
    slice_sql = f"substring(token_ids, int(token_offset * {id_bytes} + 1), {max_length * id_bytes}) AS token_ids"
    return (
        docs.select(doc_id(), "token_ids", offsets.alias("token_offset"))
        .selectExpr("doc_id", "token_offset", slice_sql)
        .withColumn("n_tokens", expr(f"int(length(token_ids) DIV {id_bytes})"))
    )


def _with_bucket_position(sequences: DataFrame) -> DataFrame:
    """Add ``position``, each sequence's zero-based index within its bucket, ordered by ``draw``.

    Each bucket is split into equal-width ``draw`` ranges (``strip``), which are numbered in parallel. The broadcast
    offset table has one row per bucket and range, so its size is bounded by configuration rather than data volume.
    """
    n_ranges = shuffle_partitions(sequences.sparkSession)
    df = sequences.withColumn("strip", expr(f"int(draw * {n_ranges})"))
    running_count = F.sum("count").over(Window.partitionBy("bucket").orderBy("strip"))
    offsets = (
        df.groupBy("bucket", "strip")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "strip").orderBy("draw", "doc_id", "token_offset")
    )
    ranked = df.withColumn("place", row_number).join(
        broadcast(offsets), ["bucket", "strip"]
    )
    return ranked.withColumn("position", expr("before + place - 1"))


def pack(
    docs: DataFrame, id_bytes: int, params: PackingParams = PackingParams()
) -> DataFrame:
    """Assign the documents' serialized ``token_ids`` to batches, returning one row per sequence:

    ``doc_id``, ``token_offset`` in the document, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id``
    (contiguous from 0), ``slot`` in the batch, and ``token_ids``.

    Long documents are split into multiple sequences rather than truncated. Each bucket is shuffled by a seeded hash,
    and only its last batch may be partial. Null or empty ``token_ids`` produce no sequences; null IDs and duplicate
    rows are packed normally. Empty input returns no rows, and other columns are ignored.
    """
    sequences = _split_into_sequences(docs, id_bytes, params.max_length)
    sort_key = uniform(lit(params.seed), "doc_id", "token_offset", "token_ids")
    sequences = materialize(sequences.withColumn("draw", sort_key))
    # Safe to collect: the histogram has at most max_length rows.
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, counts = (column.to_pylist() for column in histogram.columns)
    boundaries = np.array(
        optimal_boundaries(lengths, counts, params.n_buckets) or [params.max_length]
    )
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes, np.searchsorted(boundaries, lengths), np.array(counts, np.int64)
    )
    batch_sizes = params.token_budget // boundaries
    n_batches = -(-bucket_sizes // batch_sizes)

    def lookup_by_bucket(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[bucket]"

    cases = " ".join(
        f"WHEN n_tokens <= {boundary} THEN {bucket}"
        for bucket, boundary in enumerate(boundaries)
    )
    return _with_bucket_position(
        sequences.withColumn("bucket", expr(f"CASE {cases} END"))
    ).selectExpr(
        "doc_id",
        "token_offset",
        "n_tokens",
        "bucket",
        f"int({lookup_by_bucket(boundaries)}) AS padded_length",
        f"{lookup_by_bucket(np.cumsum(n_batches) - n_batches)} + position DIV {lookup_by_bucket(batch_sizes)} AS batch_id",
        f"int(position % {lookup_by_bucket(batch_sizes)}) AS slot",
        "token_ids",
    )


def collate(sequences: DataFrame, id_bytes: int, pad_id: int = 0) -> DataFrame:
    """Group ``pack`` output into one row per batch: ``doc_ids``, ``lengths`` and padded, row-major ``token_ids``."""
    pad_sql = f"unhex(repeat('{pad_id.to_bytes(id_bytes, 'little').hex()}', padded_length - n_tokens))"
    rows_sql = f"sort_array(collect_list(struct(slot, doc_id, n_tokens, concat(token_ids, {pad_sql}) AS ids))) AS rows"
    return (
        sequences.groupBy("batch_id", "padded_length")
        .agg(expr(rows_sql))
        .selectExpr(
            "batch_id",
            "padded_length",
            "rows.doc_id AS doc_ids",
            "rows.n_tokens AS lengths",
            "binary(array_join(cast(rows.ids AS array<string>), '')) AS token_ids",
        )
    )

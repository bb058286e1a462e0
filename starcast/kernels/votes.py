"""Score item-based recommendations for a shard of users by aggregating weighted votes for neighboring items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starcast.kernels.arrays import sizes_to_offsets
from starcast.kernels.runs import (
    top_k_per_group,
    search_sorted,
    round_half_away,
    find_run_starts,
    stable_argsort,
    spans,
    steps,
)

VOTES_PER_CHUNK = 250_000

VOTE_SCHEMA = "user_id long, item_rank int, item_id long, score double, n_sources long"


def count_votes(rows: pa.Table, n: int, decimals: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``n`` unrated items per user. Each input row holds a rating or an item's ``listed`` neighbors."""
    neighbor_rows = rows.select(["item_id", "listed"]).drop_null().sort_by("item_id")
    rating_rows = (
        rows.select(["user_id", "item_id", "rating"]).drop_null().sort_by("user_id")
    )
    if not neighbor_rows.num_rows or not rating_rows.num_rows:
        return
    user_ids, item_ids, ratings = (column.to_numpy() for column in rating_rows.columns)
    neighbor_lists = neighbor_rows["listed"].combine_chunks()
    lengths, (neighbor_ids, weights) = (
        neighbor_lists.value_lengths().to_numpy(),
        neighbor_lists.flatten().flatten(),
    )
    candidate_ids = np.sort(neighbor_ids.unique().to_numpy())
    candidate_codes = np.searchsorted(candidate_ids, neighbor_ids.to_numpy())
    weights = weights.to_numpy()
    list_indices, has_neighbors = search_sorted(
        neighbor_rows["item_id"].to_numpy(), item_ids
    )
    starts = sizes_to_offsets(lengths)[list_indices]
    sizes = lengths[list_indices] * has_neighbors
    user_starts = find_run_starts(user_ids)
    user_offsets = np.append(user_starts, len(user_ids))
    for chunk in steps(np.add.reduceat(sizes, user_starts), VOTES_PER_CHUNK):
        row_slice = slice(user_offsets[chunk.start], user_offsets[chunk.stop])
        user_codes = np.repeat(
            np.arange(chunk.start, chunk.stop),
            np.diff(user_offsets[chunk.start : chunk.stop + 1]),
        )
        vote_indices = spans(starts[row_slice], sizes[row_slice])
        key_offsets = user_codes * len(candidate_ids)
        keys = np.repeat(key_offsets, sizes[row_slice]) + candidate_codes[vote_indices]
        order = stable_argsort(keys)
        key_starts = find_run_starts(keys[order])
        sums = np.add.reduceat(
            (np.repeat(ratings[row_slice], sizes[row_slice]) * weights[vote_indices])[
                order
            ],
            key_starts,
        )
        keys = keys[order[key_starts]]
        scores = round_half_away(sums, decimals)
        counts = np.diff(key_starts, append=len(order))

        rated_codes, is_candidate = search_sorted(candidate_ids, item_ids[row_slice])
        rated_indices, found = search_sorted(
            keys, (key_offsets + rated_codes)[is_candidate]
        )
        unrated = np.delete(np.arange(len(keys)), rated_indices[found])
        users, items = np.divmod(keys[unrated], len(candidate_ids))
        top_indices, ranks = top_k_per_group(users, scores[unrated], n)
        yield pa.record_batch(
            {
                "user_id": user_ids[user_starts[users[top_indices]]],
                "item_rank": ranks,
                "item_id": candidate_ids[items[top_indices]],
                "score": scores[unrated[top_indices]],
                "n_sources": counts[unrated[top_indices]],
            }
        )

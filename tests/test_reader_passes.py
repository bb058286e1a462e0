"""A history reader processes large inputs in multiple passes, with identical results and lower peak memory."""

from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from starcast.kernels import histories, neighbors
from tests.traffic import measure_peak_memory_bytes

N_USERS, N_ITEMS, PER_USER = 400, 2_000, 30


def make_reader_deliveries(n_shards: int, n_targets: int) -> pa.Table:
    """Build reader input payloads from synthetic ratings and requests. Item IDs span the full 64-bit range."""
    rng = np.random.default_rng(0)
    item_ids = rng.integers(-(2**63), 2**63 - 1, N_ITEMS)
    catalog = pa.record_batch(
        {
            "item_id": item_ids,
            "item_mean": np.full(N_ITEMS, 2.5),
            "norm": np.full(N_ITEMS, 20.0),
        }
    )
    target_pages = list(histories.pack_pages([catalog.select(["item_id"])[:n_targets]]))

    def concat_batches(batches):
        return pa.concat_tables(map(pa.table, batches), promote_options="default")

    payloads = list(histories.pack_pages([catalog]))
    for shard in range(n_shards):
        users = np.repeat(np.arange(N_USERS) + shard * N_USERS, PER_USER)
        items = np.concatenate(
            [rng.choice(item_ids, PER_USER, replace=False) for _ in range(N_USERS)]
        )
        pairs = pa.table({"user_id": users, "item_id": items})
        ratings = pairs.append_column("rating", [rng.integers(0, 11, len(users)) / 2])
        packed_histories = histories.pack_histories(
            ratings.append_column("shard", [np.full(len(users), shard)])
        )
        payloads += histories.send_whole(
            concat_batches([*packed_histories, pairs, *target_pages]), 1
        )
    return concat_batches(payloads)


@pytest.mark.parametrize(
    "choose",
    [
        partial(
            neighbors.choose_neighbors, k=3, rhos=[2.5], flat_weight=1e-6, decimals=12
        ),
        partial(neighbors.nearest_neighbors, k=3, decimals=12),
    ],
)
def test_multiple_passes_reduce_memory_without_changing_neighbors(choose, monkeypatch):
    monkeypatch.setattr(neighbors, "TERMS_PER_STEP", 5_000)
    payloads = make_reader_deliveries(n_shards=40, n_targets=100)

    def get_rows_and_peak_memory():
        rows = pa.Table.from_batches(choose(payloads))
        sort_keys = [(name, "ascending") for name in rows.column_names]
        return rows.sort_by(sort_keys), measure_peak_memory_bytes(
            lambda: deque(choose(payloads), 0)
        )

    expected, single_pass_peak = get_rows_and_peak_memory()
    monkeypatch.setattr(neighbors, "CANDIDATES_PER_PASS", 40_000, raising=False)
    monkeypatch.setattr(neighbors, "TERMS_PER_PASS", 40_000, raising=False)
    actual, multi_pass_peak = get_rows_and_peak_memory()
    assert actual.num_rows and actual.equals(expected)
    assert multi_pass_peak < 0.6 * single_pass_peak

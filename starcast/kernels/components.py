"""Connected components of one bounded batch of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to its ``root``, the lowest-priority node in its component. Priorities must be distinct."""
    nodes = np.concatenate([edges["a"], edges["b"]])
    priorities = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priorities, first_idx, endpoints = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(priorities))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch(
        {
            "node": nodes[first_idx],
            "root": nodes[first_idx][root],
            "priority": priorities[root],
        }
    )


def contract_local_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges, about ``max_edges`` at a time, into star graphs with the same connected components."""
    pending, n_edges = [], 0
    for batch in batches:
        pending.append(batch)
        n_edges += batch.num_rows
        if n_edges >= max_edges:
            yield _find_component_roots(pa.Table.from_batches(pending))
            pending, n_edges = [], 0
    if n_edges:
        yield _find_component_roots(pa.Table.from_batches(pending))

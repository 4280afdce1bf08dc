"""Partition-local graph contraction for connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def collapse(
    batches: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[pa.RecordBatch]:
    """Contract `(node, root)` edges into equivalent star graphs, about `most_links` at a time."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= most_links:
            yield _link_to_component_roots(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _link_to_component_roots(pa.Table.from_batches(buffer))


def _link_to_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Link each non-root node directly to the smallest node in its connected component."""
    endpoint_ids = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoint_ids, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[parent[leaves]]})

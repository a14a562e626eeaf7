"""Task-local union-find for the connected components of a graph that fits in one task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with its component's smallest node id, using union-find with path compression."""
    edges = [np.array([batch["left"], batch["right"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})


def make_chunked_labeler(
    edges_per_chunk: int,
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap ``label_nodes`` to label a partition in independent chunks of about ``edges_per_chunk`` edges."""

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += len(batch)
            if edge_count >= edges_per_chunk:
                yield from label_nodes(chunk)
                chunk, edge_count = [], 0
        yield from label_nodes(chunk)

    return label_partition

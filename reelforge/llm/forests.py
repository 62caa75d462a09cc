"""Reduce dense edge sets to spanning forests with the same connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelforge.llm import tasks
from reelforge.operators.components import connected_components

# Maximum number of edges a task holds in memory. May be exceeded by up to one batch.
EDGES_PER_TASK = 500_000


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` (node, other) with a `component` ID, one of its member nodes.

    Graphs that fit in a single task skip the iterative distributed contraction.
    """
    edges = tasks.store(edges, "links")
    if edges.count() > edges_per_task:
        return connected_components(edges)
    return tasks.map_partitions(
        edges.repartition(1), _find_partition_roots, "node long, component long"
    )


def build_spanning_forests(edge_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce edge batches of shape (2, n) to forests with the same connected components."""
    forest = np.empty((2, 0), np.int64)
    for edges in edge_batches:
        forest = _find_roots(np.hstack([forest, edges]))
        forest = forest[:, forest[0] != forest[1]]
        if forest.shape[1] > EDGES_PER_TASK:
            yield forest
            forest = forest[:, :0]
    yield forest


def _find_partition_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    if edges := [np.stack(batch.columns) for batch in batches]:
        yield _find_roots(np.hstack(edges))


def _find_roots(edges: np.ndarray) -> np.ndarray:
    """Map each node to the smallest node in its component, using hooking and pointer jumping.

    Returns an array with two rows: nodes and their roots.
    """
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([nodes, nodes[parents]])

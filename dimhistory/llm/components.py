"""Connected components of a graph of 64-bit codes, avoiding a long tail of small iterations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimhistory.llm.workers import distribute_library
from dimhistory.operators.identity import FinalLabeler, connected_components


def label_code_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Return a ``component`` label for each ``node`` linked to another in the two-column ``edges``.

    Distributed contraction runs until at most ``edges_per_task`` edges remain. Union-find then
    resolves those in a single task, where contraction would need several more iterations.
    """
    distribute_library(edges.sparkSession)
    return connected_components(
        edges, FinalLabeler(edges_per_task, _label_in_single_partition)
    )


def find_min_reachable_nodes(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2 x N edge array and the smallest node reachable from each."""
    nodes, edge_indices = np.unique(endpoints, return_inverse=True)
    edge_indices = edge_indices.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while edge_indices.size:
        np.minimum.at(parent, edge_indices.max(axis=0), edge_indices.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edge_indices = parent[edge_indices]
        edge_indices = edge_indices[:, edge_indices[0] != edge_indices[1]]
    return nodes, nodes[parent]


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
        ]
        yield pa.record_batch(
            list(find_min_reachable_nodes(np.hstack(endpoints))), ["node", "component"]
        )

    return edges.coalesce(1).mapInArrow(label_partition, "node long, component long")

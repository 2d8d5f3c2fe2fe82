"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.operators.components import component_roots

# Nodes are structs that sort by id, nulls last, so a component's root holds its minimum id.
NODE_TYPE = "struct<unnamed: boolean, id: long, content: long>"


def node_id(node: Column) -> Column:
    """Extract the nullable id from a node struct."""
    return F.when(~node["unnamed"], node["id"])


def find_component_roots(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` in the materialized ``links`` to its component's minimum node.

    Each task first reduces its partition of the links to star graphs. Duplicate clusters are dense
    and shallow, so this leaves little or no work for the distributed iterations.
    """

    def to_star_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in partition]
        )
        fields = [field.to_numpy(zero_copy_only=False) for field in endpoints.flatten()]
        _, first_indices, inverse_indices = np.unique(
            np.column_stack(fields), axis=0, return_index=True, return_inverse=True
        )
        roots = local_component_roots(
            len(first_indices), *inverse_indices.reshape(2, -1)
        )
        yield pa.record_batch(
            {
                "a": endpoints.take(first_indices),
                "b": endpoints.take(first_indices[roots]),
            }
        )

    partitioned = links.toDF("a", "b").repartition(
        max(1, -(-links.count() // links_per_task))
    )
    return component_roots(
        partitioned.mapInArrow(to_star_graphs, f"a {NODE_TYPE}, b {NODE_TYPE}")
    )


def local_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component in a task-local, zero-indexed graph."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots

"""Connected components of a graph represented as an edge list.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), alternate until every component is a star rooted at its smallest node. The number of
iterations is polylogarithmic in the component size. The small-star step also merges components
locally within each task. Edges always point from a node to a smaller ``parent``, and no step
increases the edge count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize

# Number of edges a task buffers before reducing them in memory.
_EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest reachable node.

    Args:
        edges: Two columns of 64-bit node ids, in any order. Self-loops and edges with a null
            endpoint are ignored.
    """
    directed = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    stars = _small_star(directed.where("node != parent"))
    while not _is_star_forest(stars):
        stars = _small_star(_large_star(stars))
    return stars.distinct().withColumnRenamed("parent", "root")


def reduce_to_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges in memory to one per non-root node, pointing to its smallest reachable node."""
    nodes, positions = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = positions[: len(left)], positions[len(left) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        lower = np.minimum(root[left], root[right])
        upper = np.maximum(root[left], root[right])
        np.minimum.at(root, upper, lower)
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_join(edges, min_parents, ["parent"], ["node"], "left")
    return joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest node reachable within their task."""
    by_node = edges.repartition("node").sortWithinPartitions("node", "parent")
    return materialize(
        by_node.mapInArrow(_reduce_edge_batches, "node long, parent long"), "links"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    # Add a self-loop to each parent, so one that also has a real parent shows up as a conflict.
    with_self_loops = edges.selectExpr(
        "stack(2, node, parent, parent, parent) AS (node, parent)"
    )
    per_node = with_self_loops.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("is_torn")
    )
    return per_node.where("is_torn").count() == 0


def _reduce_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reduce_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        return pa.record_batch(
            list(reduce_to_star_forest(*endpoints)), names=["node", "parent"]
        )

    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
            yield reduce_chunk(chunk)
            chunk = []
    if chunk:
        yield reduce_chunk(chunk)

"""Connected components for graphs too large for a single task or the driver's memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.tables.lookup import salted_join
from tabfit.tables.workspace import ScratchDirectory, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, scratch: ScratchDirectory, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum.

    ``links`` is an edge list with two columns of the same sortable type. Self-loops and edges with
    a null endpoint are ignored. Each task first contracts its edges into star graphs. Each
    iteration then points nodes at their grandparents and connects the parents of any node that has
    several, until only stars remain. The iteration count is logarithmic in the longest path.

    To handle skew, no step collects a node's neighbours: minima use partial aggregation, and the
    join is salted for high-degree parents.
    """
    src, dst = (F.col(name) for name in links.columns)
    edges = links.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = scratch.store(edges, "links")
    n_tasks = -(-edges.count() // links_per_task)
    if not n_tasks:
        return edges.toDF("node", "root")
    edges = scratch.store(
        edges.coalesce(n_tasks).mapInArrow(_contract_to_stars, edges.schema), "edges"
    )
    while True:
        edges = _compress_paths(
            edges.select("node", "parent"), n_tasks, links_per_task, scratch
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))


def with_root(df: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself.

    The join is salted by ``id_column`` to spread skewed nodes across tasks.
    """
    joined = salted_join(df, roots, ["node"], id_column, "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def with_component_id(df: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Add the ``root`` of each row's ``node`` and ``component_id``, the component's minimum id."""
    members = materialize(with_root(df, roots, id_column), "members")
    component_ids = members.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return salted_join(
        members, materialize(component_ids, "component-ids"), ["root"], id_column
    )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory, zero-indexed graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge edge batches into star graphs, flushing when the buffer far exceeds the batch size."""
    stars = []
    for batch in batches:
        endpoints = pa.concat_batches([*stars, batch]).columns
        nodes = pc.unique(pa.concat_arrays(endpoints)).sort()
        roots = find_local_roots(
            len(nodes), *(pc.index_in(col, nodes).to_numpy() for col in endpoints)
        )
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        stars = [
            pa.record_batch(
                [nodes.take(leaves), nodes.take(roots[leaves])], batch.schema
            )
        ]
        if len(leaves) > 8 * len(batch):
            yield stars.pop()
    yield from stars


def _compress_paths(
    edges: DataFrame, n_tasks: int, links_per_task: int, scratch: ScratchDirectory
) -> DataFrame:
    """Run one path compression pass, preserving components; ``moved`` flags changed edges."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    min_parents = scratch.store(min_parents.coalesce(n_tasks), "parents")
    grandparents = min_parents.toDF("parent", "grandparent")
    joined = salted_join(
        edges, grandparents, ["parent"], "node", "left", links_per_task
    )
    src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("least")
    )
    dst = F.coalesce("grandparent", "parent")
    moved = (F.col("parent") != F.col("least")) | F.col("grandparent").isNotNull()
    compressed = (
        joined.join(min_parents, "node")
        .filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst), moved)
        .toDF("node", "parent", "moved")
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )
    return scratch.store(compressed.coalesce(n_tasks), "edges")

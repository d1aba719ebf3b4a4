"""Connected components over an edge table, used to cluster near-duplicates.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a star rooted at its
smallest node. Each task also contracts the edges in its own partition, which eliminates most iterations. Every step
is materialized. Each node's minimum parent is pre-aggregated, and joins run between materialized tables so that Spark
can split the skewed partition of a high-degree node.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from loanlens.sources.workspace import materialize

EDGE_SCHEMA = "node long, parent long"

# Approximate maximum number of edges that a task contracts at a time.
_LINKS_IN_MEMORY = 1 << 20


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity that point each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def contract_edge_batches(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract streamed edge arrays into :data:`EDGE_SCHEMA` batches in bounded memory, preserving connectivity."""
    buffer, n_buffered = [], 0

    def contract() -> tuple[np.ndarray, np.ndarray]:
        return to_star_edges(*map(np.concatenate, zip(*buffer)))

    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered > _LINKS_IN_MEMORY:
            buffer = [contract()]
            n_buffered = len(buffer[0][0])
            if n_buffered > _LINKS_IN_MEMORY // 2:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                n_buffered = 0
    if buffer:
        yield pa.record_batch(list(contract()), ["node", "parent"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``parent``, the smallest node (root) of its component.

    ``edges`` has two non-null long columns, ``node`` and ``parent``. Edges are undirected and may be duplicated.
    """
    oriented = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = _contract_edges(oriented.filter(col("node") != col("parent")))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize(_large_star(edges), "links")))
    return edges


def assign_component_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest ``id`` in its component.

    ``ids`` must be materialized and contain every node.
    """
    members = ids.join(connected_components(edges), "node", "left")
    members = materialize(
        members.select("node", "id", coalesce("parent", "node").alias("root")),
        "members",
    )
    min_ids = materialize(
        members.groupBy("root").agg(F.min("id").alias("component_id")), "smallest"
    )
    return members.join(min_ids, "root").select("node", "component_id")


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edge_batches(
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    return materialize(
        edges.hint("rebalance", "node").mapInArrow(contract_partition, EDGE_SCHEMA),
        "links",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a leaf with exactly one parent or a root."""
    endpoints = edges.select("node", lit(1).alias("is_child")).union(
        edges.select("parent", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy(col("node").alias("child")).agg(F.min("parent").alias("lowest")),
        "lowest",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = edges.join(_min_parents(edges), col("parent") == col("child"), "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = edges.join(_min_parents(edges), col("node") == col("child"))
    new_child = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return joined.select(new_child.alias("node"), col("lowest").alias("parent"))

"""Connected components of graphs that are too large for one machine.

Every edge points from a ``node`` to a ``lower`` one, and edges are rewired until each component is
a star around its lowest node. This uses the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), which roughly halve long chains in each
iteration. Between iterations, edges are also contracted within each partition. Most components are
local to a partition, so this usually leaves little or no work.

Duplicate clusters are not local: their members span partitions and point to a few representatives.
``components_by_leaf_pruning`` prunes these members first, so later iterations do not shuffle them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import HOT_GROUP_ROWS, with_group_totals
from rollbook.operators.joins import lookup_join
from rollbook.sources.workspace import stage

EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame,
    edges_in_memory: int = EDGES_IN_MEMORY,
    hub_edges: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Label nodes with the lowest node id in their component.

    ``edges`` has non-null integer columns ``graph``, ``a`` and ``b``; different graphs never
    connect. The result has ``graph``, ``node`` and ``component`` for every node except the lowest
    in each component. A task processes about ``edges_in_memory`` edges at a time, and nodes with a
    degree above ``hub_edges`` are salted to spread their edges across all tasks.
    """
    stars = _contract_to_stars(_orient_edges(edges), edges_in_memory, hub_edges)
    return stars.withColumnRenamed("lower", "component")


def components_by_leaf_pruning(
    edges: DataFrame,
    edges_in_memory: int = EDGES_IN_MEMORY,
    hub_edges: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Compute ``connected_components``, optimised for graphs in which most nodes are leaves.

    A leaf here is a node with a higher id than all its neighbours. It is pruned after linking its
    neighbours to the lowest of them, and inherits that neighbour's label at the end. The remaining
    core is counted, then solved in one step if it has at most ``edges_in_memory`` edges, and
    contracted iteratively otherwise.
    """
    flagged = stage(
        _small_star_marking_leaves(_orient_edges(edges), hub_edges), "hooks"
    )
    leaves, core = (
        flagged.where(cond).drop("is_leaf") for cond in ("is_leaf", "NOT is_leaf")
    )
    if core.count() <= edges_in_memory:
        stars = stage(
            _contract_within_partitions(core.repartition(1), edges_in_memory), "core"
        )
    else:
        stars = _contract_to_stars(core, edges_in_memory, hub_edges)
    labels = stars.selectExpr("graph", "node AS lower", "lower AS component")
    leaves = lookup_join(leaves, labels, ["graph", "lower"], "left", hub_edges)
    labelled = leaves.selectExpr("graph", "node", "nvl(component, lower) AS component")
    return stage(labelled.union(stars), "components")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").selectExpr(
        "CAST(graph AS BIGINT) AS graph",
        "CAST(greatest(a, b) AS BIGINT) AS node",
        "CAST(least(a, b) AS BIGINT) AS lower",
    )


def _contract_to_stars(
    edges: DataFrame, edges_in_memory: int, hub_edges: int
) -> DataFrame:
    while True:
        partitioned = edges.repartitionByRange("graph", "lower", "node")
        edges = stage(
            _contract_within_partitions(partitioned, edges_in_memory), "components"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges, hub_edges), hub_edges)


def _small_star_marking_leaves(edges: DataFrame, hub_edges: int) -> DataFrame:
    """Run a small-star step and flag the remaining edge of each node with no higher neighbour."""
    aggregates = {"lowest": "min(neighbour)", "highest": "max(neighbour)"}
    return (
        with_group_totals(
            _symmetrize_edges(edges), ["graph", "node"], aggregates, hub_edges
        )
        .where("neighbour < node")
        .selectExpr(
            "graph",
            "IF(neighbour = lowest, node, neighbour) AS node",
            "lowest AS lower",
            "neighbour = lowest AND highest < node AS is_leaf",
        )
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "graph", "stack(2, node, lower, lower, node) AS (node, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower one has no other edge."""
    endpoints = edges.selectExpr(
        "graph", "stack(2, node, true, lower, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("graph", "node")
        .agg(F.expr("bool_or(points_down) AND count(*) > 1 AS is_unsettled"))
        .where("is_unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame, hub_edges: int) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours."""
    aggregates = {"lowest": "min(neighbour)"}
    return (
        with_group_totals(
            _symmetrize_edges(edges), ["graph", "node"], aggregates, hub_edges
        )
        .where("neighbour > node")
        .selectExpr("graph", "neighbour AS node", "least(lowest, node) AS lower")
        .distinct()
    )


def _small_star(edges: DataFrame, hub_edges: int) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    return (
        with_group_totals(edges, ["graph", "node"], {"lowest": "min(lower)"}, hub_edges)
        .selectExpr(
            "graph", "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
        )
        .distinct()
    )


def _contract_within_partitions(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each partition's edges with stars that preserve connectivity."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        graph, node, lower = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        graphs, graph_index = np.unique(graph, return_inverse=True)
        ids, id_index = np.unique(np.concatenate([node, lower]), return_inverse=True)
        vertex_keys = np.tile(graph_index, 2) * len(ids) + id_index
        vertices, endpoints = np.unique(vertex_keys, return_inverse=True)
        src, dst = np.split(endpoints, 2)

        root = np.arange(len(vertices))
        while not np.array_equal(left := root[src], right := root[dst]):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent

        leaves = np.flatnonzero(root != np.arange(len(vertices)))
        graph_ids = graphs[vertices // len(ids)]
        node_ids = ids[vertices % len(ids)]
        return pa.record_batch(
            {
                "graph": graph_ids[leaves],
                "node": node_ids[leaves],
                "lower": node_ids[root[leaves]],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_in_memory:
                yield build_stars(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield build_stars(buffer)

    return edges.mapInArrow(
        contract_partition, "graph BIGINT, node BIGINT, lower BIGINT"
    )

"""Connected components for graphs of any size, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.functions.expressions import named_columns
from meterhouse.operators.skew import look_up
from meterhouse.scratch import Stager


def connected_components(pairs: DataFrame, stager: Stager) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with its component's minimum node as ``component_id``.

    ``pairs`` has the columns ``one`` and ``other``. Edges are directed from a node to a smaller parent.
    Each iteration redirects a node's edge to its minimum parent to that parent's minimum parent, and
    moves its other edges to the minimum parents of both endpoints (Liu and Tarjan, 2019). Path lengths
    halve, the edge count never grows, and the algorithm converges when every component is a star.
    Each iteration is materialised with ``stager``.
    """
    edges = stager(_to_directed_edges(pairs))
    while True:
        degrees = stager(_compute_degrees(edges))
        if degrees.filter("parents > 1 OR parents > 0 AND children > 0").isEmpty():
            return edges.toDF("node", "component_id")
        non_roots = degrees.filter("parents > 0")
        node_lookup = non_roots.selectExpr("node", "least AS near", "parents")
        parent_lookup = non_roots.filter("children > 0").selectExpr(
            "node AS parent", "least AS far", "children"
        )
        joined = look_up(
            edges, node_lookup, "node", "inner", uses="parents", spread_by="parent"
        )
        joined = look_up(
            joined, parent_lookup, "parent", "left", uses="children", spread_by="node"
        )
        edges = stager(
            _to_directed_edges(
                joined.select(
                    *named_columns(
                        one="if(parent = near, node, near)", other="nvl(far, parent)"
                    )
                )
            )
        )


def _to_directed_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(
        *named_columns(node="greatest(one, other)", parent="least(one, other)")
    )
    return edges.filter("node <> parent").distinct()


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.union(edges.selectExpr("parent", "NULL"))
    return endpoints.groupBy("node").agg(
        *named_columns(
            least="min(parent)",
            parents="count(parent)",
            children="count_if(parent IS NULL)",
        )
    )

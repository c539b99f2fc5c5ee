"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import with_group_aggregates
from claimloom.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable node.

    Each iteration is materialized, so losing an executor costs at most one. The number of iterations is
    logarithmic in the component size, and no task needs all neighbours of a node.
    """
    oriented = edge_list.selectExpr("greatest(*) AS high", "least(*) AS low")
    edges = materialize(oriented.where("high > low").distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    members = edges.selectExpr("high AS node", "low AS component")
    return members.union(edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    with_min = with_group_aggregates(
        neighbours, "node", "other", smallest=F.min("other")
    )
    return with_min.where("other > node").selectExpr(
        "other AS high", "least(node, smallest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, "high", "low", smallest=F.min("low"))
    return with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: a node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )

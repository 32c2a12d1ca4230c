"""Distributed connected components for graphs whose edges need not fit on one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.operators.skew import join_group_aggregates
from eventpanel.runtime import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root, the smallest node, as ``parent``.

    Input edges must point from ``node`` to a smaller ``parent``. Large-star and small-star steps alternate
    (Kiveris et al., 2014) until every component is a star, which takes few iterations even for long chains. Each step
    needs only a node's minimum neighbour, so adjacency lists are never collected.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """In-memory :func:`find_connected_components` for one task's edges, so it emits at most one edge per node."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    joined = join_group_aggregates(
        edges,
        _find_min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = join_group_aggregates(edges, _find_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node has two parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(parent AS node, 0 AS up)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("parents"), F.count("*").alias("neighbours")
    )
    return degrees.filter("parents > 0 AND neighbours > 1").count() == 0

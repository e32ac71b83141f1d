"""Connected components of a graph with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.sources.scratch import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its component's smallest node, the ``root``.

    Roots themselves and edges with a null endpoint are excluded. In each iteration, a node takes
    its smallest neighbour as its parent. Its parent edge is redirected to the grandparent, and
    every other edge to the parents of both endpoints (based on Liu and Tarjan, 2019). The edge
    count never grows, long paths are halved, and skew from high-degree roots is handled by partial
    aggregation or adaptive skew joins.
    """
    edges = stored(
        _canonicalise_edges(input_edges.select("a", "b", F.lit(True).alias("moved"))),
        "links",
    )
    while not edges.filter("moved").isEmpty():
        parents = stored(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        updated_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "next"), "low", "left")
            .select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.col("parent"))
                .alias("a"),
                F.coalesce("next", "low").alias("b"),
                (~is_parent_edge | F.col("next").isNotNull()).alias("moved"),
            )
        )
        edges = stored(_canonicalise_edges(updated_edges), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to a spanning forest: fewer edges than nodes, same connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .groupBy(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .agg(F.max("moved").alias("moved"))
    )

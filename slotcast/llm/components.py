"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.joins import lookup_join
from slotcast.sources.folders import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (node, root) to the smallest node in its connected component.

    The smallest node itself gets no row. Each edge must point from a larger ``node`` to a smaller
    ``root``. Every step is materialized, and high-degree nodes are spread across tasks to limit
    skew.
    """
    while not _is_star_forest(edges):
        reversed_edges = edges.select(
            F.col("root").alias("node"), F.col("node").alias("root")
        )
        min_neighbours = _find_min_neighbours(edges)
        # Large star: link each node's larger neighbours to the minimum of it and its neighbours.
        relinked = lookup_join(
            reversed_edges, min_neighbours, ["node"], spread_by="root"
        ).select(
            F.col("root").alias("node"), F.coalesce("lowest", "node").alias("root")
        )
        edges = materialize(relinked.distinct())
        # Small star: link each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = _find_min_neighbours(edges)
        relinked = lookup_join(
            edges, min_neighbours, ["node"], "inner", spread_by="root"
        ).select("root", "lowest")
        edges = materialize(
            relinked.union(min_neighbours).toDF("node", "root").filter("node > root")
        )
    return edges.distinct()


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component for an in-memory graph."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    pointers = edges.select("node", "root").union(edges.select("root", "root"))
    conflict_flags = pointers.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("undecided")
    )
    return conflict_flags.filter("undecided").count() == 0

"""Cluster near duplicates by finding connected components over groups of exact duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from nodelens.operators.graphs import connected_components
from nodelens.operators.keyed import skew_join


class UnionFind:
    """Union-find over the rows of a batch. Reduces the edges to one per row while preserving connected components."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label vertices (``vertex, least_id``) with their connected component, given edges (``source, target``).

    Adds the minimum vertex as ``component`` and the minimum id as ``component_id``. Isolated vertices are singletons.
    """
    labelled = vertices.join(connected_components(edges), "vertex", "left")
    labelled = labelled.withColumn("component", coalesce("component", "vertex"))
    return skew_join(
        labelled,
        labelled.groupBy("component").agg(F.min("least_id").alias("component_id")),
        "component",
    )

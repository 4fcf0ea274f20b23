"""Distributed connected components, computed by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count,
a node's neighbours are never collected in a single task, and each iteration is materialized to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from ratelock.llm.groups import Groups
from ratelock.sources.files import materialize

_BY_NODE = Groups(["node"], within=["other"])


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    directions = [
        struct(col(a).alias("node"), col(b).alias("other"))
        for a, b in (("node", "other"), ("other", "node"))
    ]
    return edges.select(inline(array(*directions)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _BY_NODE.with_summary(
        _symmetrise_edges(edges), F.min("other").alias("smallest")
    )
    larger_neighbours_df = neighbours_df.where(col("other") > col("node"))
    return larger_neighbours_df.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = _BY_NODE.with_summary(edges, F.min("other").alias("smallest"))
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return neighbours_df.select(
        source_node.alias("node"), col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return (
        nodes.where((col("smallest") < col("node")) & (col("degree") > 1)).count() == 0
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each `node` to the `root` (smallest node) of its component. Roots have no row."""
    oriented_edges = edges.where(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("other", "root")

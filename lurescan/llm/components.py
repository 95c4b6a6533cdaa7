"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lurescan.llm.storing import materialize
from lurescan.operators.partitioning import lookup_join


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for each connected non-root node, where the root is the smallest node in its component.

    ``node_pairs`` is a two-column edge list. The iteration count is logarithmic in component size. Adjacency lists are
    never collected: the minimum neighbour is an aggregate, and the join back to the edges splits skewed keys.
    """
    node_pairs = node_pairs.toDF("one", "other").filter("one != other")
    directed_edges = node_pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    edges = materialize(directed_edges.distinct(), "links")
    while not _is_star_forest(edges.rows):
        for step in (_large_star, _small_star):
            previous_edges = edges
            edges = materialize(step(edges.rows).distinct(), "links")
            previous_edges.discard()
    return edges.rows


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("root", "least"), ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("links")
    )
    return degrees.filter("is_upper = 1 AND links > 1").count() == 0

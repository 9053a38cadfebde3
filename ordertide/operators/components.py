"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes takes about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup
from ordertide.sources.scratch import IterationCheckpointer


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its component, as ``parent``.

    Each row of ``edges`` has a ``node`` and a smaller ``parent``. Root nodes have no output row.
    """
    checkpointer = IterationCheckpointer("components")
    edges = checkpointer.advance(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents = edges.groupBy("node").agg(F.min("parent").alias("grandparent"))
    joined = lookup(
        edges, grandparents.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup(edges, min_parents, "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.unpivot([], ["node", "parent"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == "node").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter("parents > 0 and edges > 1").isEmpty()

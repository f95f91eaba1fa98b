"""Connected components in Spark, using large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from lakeward.llm.runtime import materialise
from lakeward.operators.joins import Lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``parent``.

    The minimum node itself has no output row. The number of iterations is logarithmic in component
    size. Each iteration is materialised, and none collects a node's full adjacency list.
    """
    edges = materialise(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS up), (parent AS id, 0 AS up)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").count() == 0


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its minimum parent. A parent may be a hot key in the join."""
    lookup = Lookup(
        _get_min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return lookup.join(edges, "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    endpoint = explode(array("node", "parent")).alias("node")
    new_edges = edges.join(_get_min_parents(edges), "node").select(
        endpoint, col("least").alias("parent")
    )
    return new_edges.filter("node != parent").distinct()

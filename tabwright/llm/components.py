"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tabwright.operators.joins import LookupTable
from tabwright.runtime import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``parent``. The smallest node itself has no row.

    Input edges must point from a ``node`` to a smaller ``parent``. The number of iterations is logarithmic in component
    size. Neighbours are only aggregated to their minimum, never collected, so high-degree nodes are not a problem.
    """
    edges = checkpoint(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        # Large star: connect a node's larger neighbours to its smallest neighbour.
        edges = _with_min_parent(edges, "parent").select(
            "node", coalesce("least", "parent").alias("parent")
        )
        # Small star: connect a node and its other parents to its smallest parent.
        new_node = when(col("parent") == col("least"), col("node")).otherwise(
            col("parent")
        )
        edges = _with_min_parent(edges, "node").select(
            new_node.alias("node"), col("least").alias("parent")
        )
        edges = checkpoint(edges.distinct())
    return edges


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return LookupTable.of(min_parents).attach(edges, [join_key])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()

"""Subtree sums for a tree of any depth, computed in few rounds without exploding each node to all its ancestors.

Levels are partitioned into bands of fixed height, each under a band root. A node contributes its values only to its
ancestors within the band. The band roots form a contracted tree, shallower by a factor of the band height, whose totals
are computed recursively and then propagated to the band above each root. A tree of depth d therefore takes
log(d) / log(height) rounds, and the fan-out per row in each round is at most the band height.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, concat, explode, expr, when

from tabwright.runtime import checkpoint


def compute_subtree_sums(steps: DataFrame, values: DataFrame, height: int) -> DataFrame:
    """For each ``node`` in ``values``, sum the value columns over the node and all its descendants.

    ``steps`` describes the tree as paths from the root that cover it, with the ``node`` and its ``parent`` for each
    ``path`` and 1-based ``depth``. ``values`` has one row per node, with its ``depth`` and any one ``path`` through it.
    """
    if height < 2:
        raise ValueError("a band needs two levels at least")
    return _rolled_up(steps, values, height, steps.agg(F.max("depth")).first()[0] or 0)


def _rolled_up(
    steps: DataFrame, values: DataFrame, height: int, max_depth: int
) -> DataFrame:
    value_cols = values.drop("path", "depth", "node").columns

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(*[F.sum(name).alias(name) for name in value_cols])

    # After the union with its path's steps, a node's window frame holds its ancestors from the band root down.
    band_window = Window.partitionBy("path", expr(f"(depth - 1) DIV {height}")).orderBy(
        "depth"
    )
    has_bands = max_depth >= height
    is_band_root = expr(f"depth > 0 AND depth % {height} = 0")
    steps = steps.select(
        "path", "depth", "parent", when(is_band_root, col("node")).alias("node")
    )
    is_step = col("parent").isNotNull()
    combined = steps.unionByName(values, allowMissingColumns=True)
    with_ancestors = combined.withColumn(
        "above", collect_list("parent").over(band_window)
    ).filter("node IS NOT NULL")
    with_ancestors = checkpoint(with_ancestors) if has_bands else with_ancestors
    target_nodes = when(is_band_root, array("node")).otherwise(
        concat("above", array("node"))
    )
    band_sums = sum_by_node(
        with_ancestors.filter(~is_step).select(
            explode(target_nodes).alias("node"), *value_cols
        )
    )
    if not has_bands:
        return band_sums

    band_sums = checkpoint(band_sums)
    root_depth = f"depth DIV {height} AS depth"
    roots = checkpoint(
        with_ancestors.filter(is_band_root & ~is_step).selectExpr(
            "path", root_depth, "node", "above"
        )
    )
    root_steps = with_ancestors.filter(is_band_root & is_step).selectExpr(
        "path", root_depth, "node", "above[0] AS parent"
    )
    root_values = roots.drop("above").join(band_sums, "node")
    root_totals = checkpoint(
        _rolled_up(root_steps, root_values, height, max_depth // height)
    )
    propagated = roots.join(root_totals, "node").select(
        explode(F.slice("above", 2, height)).alias("node"), *value_cols
    )
    return sum_by_node(
        band_sums.join(roots, "node", "anti")
        .unionByName(root_totals)
        .unionByName(propagated)
    )

"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is an aggregation and a join, so a high-degree node is pre-aggregated or split like
any other hot key. Each iteration is materialized to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.runtime.scratch import materialize, materialize_all


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``.

    A component is identified by its minimum node, which is itself omitted from the result. This
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), neither of which adds edges, until every component is a star
    centred on its minimum node.
    """
    src_col, dst_col = edges_df.columns
    edges_df = materialize(
        edges_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _with_lowest_neighbour(edges_df: DataFrame, join_key: str) -> DataFrame:
    min_neighbours_df = edges_df.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return edges_df.join(
        min_neighbours_df.withColumnRenamed("node", join_key), join_key, "left"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = _with_lowest_neighbour(edges_df, "low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _with_lowest_neighbour(edges_df, "high")
    return joined_df.select(
        src_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("down"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("down") == 1) & (F.col("edges") > 1)).isEmpty()


def aggregate_descendants(sources_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Sum the values of each node's descendants in ``sources_df``, excluding the node itself.

    Returns the sums and ``max_hops`` for each ``node`` reachable from another source node.
    ``sources_df`` has one row per node: the node column followed by its value columns.
    ``parents_df`` maps each node to its single parent. Traversal stops at a node with no parent or
    before revisiting a node. Totals propagate by pointer jumping, so no intermediate table has more
    than one row per node.
    """
    value_cols = sources_df.columns[1:]
    sources_df, parents_df = materialize_all(
        sources_df.toDF("node", *value_cols), parents_df.toDF("node", "target").dropna()
    )
    cycles_df = find_cycles(parents_df)
    propagated_df = _propagate_to_ancestors(
        sources_df, parents_df.join(cycles_df, "node", "left_anti"), value_cols
    )
    totals_df = propagated_df.join(cycles_df, "node", "left_anti")
    totals_df = totals_df.unionByName(
        _propagate_through_cycles(propagated_df, cycles_df, value_cols)
    )
    negated_sources_df = sources_df.select(
        "node", *[(-F.col(name)).alias(name) for name in value_cols]
    )
    descendant_totals_df = _merge_totals(
        totals_df.unionByName(negated_sources_df, allowMissingColumns=True), value_cols
    )
    return descendant_totals_df.filter(F.col("max_hops") > 0)


def _merge_totals(totals_df: DataFrame, value_cols: list[str]) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    return totals_df.groupBy("node").agg(
        *sum_exprs, F.max("max_hops").alias("max_hops")
    )


def find_cycles(parents_df: DataFrame) -> DataFrame:
    """Return each ``node`` that is part of a cycle.

    ``loop`` is the cycle's minimum node and ``place`` is the number of hops to reach it.
    """
    # Each row holds the node ``stride`` hops ahead, plus the path's minimum node and its distance.
    initial_min = F.struct(F.col("node").alias("loop"), F.lit(0).alias("place"))
    paths_df = parents_df.toDF("node", "target").withColumn("lowest", initial_min)
    stride, target_count = 1, None
    while True:
        target_count, previous_count = (
            paths_df.select("target").distinct().count(),
            target_count,
        )
        # Once the target count stops shrinking, all targets are on cycles of at most that length.
        if not target_count or target_count == previous_count <= stride:
            cycle_nodes_df = paths_df.select(F.col("target").alias("node")).distinct()
            return materialize(
                paths_df.join(cycle_nodes_df, "node", "left_semi").select(
                    "node", "lowest.*"
                )
            )
        second_half_min = F.col("beyond").withField(
            "place", F.col("beyond.place") + stride
        )
        paths_df = materialize(
            paths_df.toDF("node", "via", "lowest")
            .join(paths_df.toDF("via", "target", "beyond"), "via")
            .select(
                "node", "target", F.least("lowest", second_half_min).alias("lowest")
            )
        )
        stride *= 2


def _propagate_to_ancestors(
    sources_df: DataFrame, ancestors_df: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Sum the source values in each node's subtree, including the node. Requires a forest."""
    # Invariant: ``totals_df`` covers the sources fewer than ``stride`` hops below each node, and
    # ``ancestors_df`` maps each node to its ancestor ``stride`` hops above.
    totals_df = sources_df.withColumn("max_hops", F.lit(0))
    stride = 1
    while not ancestors_df.isEmpty():
        propagated_df = totals_df.join(ancestors_df, "node").select(
            F.col("target").alias("node"),
            *value_cols,
            (F.col("max_hops") + stride).alias("max_hops")
        )
        next_ancestors_df = (
            ancestors_df.toDF("node", "via")
            .join(ancestors_df.toDF("via", "target"), "via")
            .drop("via")
        )
        totals_df, ancestors_df = materialize_all(
            _merge_totals(totals_df.unionByName(propagated_df), value_cols),
            next_ancestors_df,
        )
        stride *= 2
    return totals_df


def _propagate_through_cycles(
    totals_df: DataFrame, cycles_df: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Assign each cycle's totals to all of its nodes, since they are mutually reachable."""
    node_totals_df = cycles_df.join(totals_df, "node", "left")
    cycle_totals_df = materialize(
        node_totals_df.groupBy("loop").agg(
            F.count("*").cast("int").alias("size"),
            *[F.sum(name).alias(name) for name in value_cols]
        )
    )
    max_hops_df = (
        node_totals_df.join(cycle_totals_df, "loop")
        .select("loop", "size", "place", "max_hops")
        .dropna()
    )
    max_cycle_size = cycle_totals_df.agg(F.max("size")).first()[0] or 1
    for power in range((max_cycle_size - 1).bit_length()):
        # The stride doubles each iteration; the last is capped so no path returns to its start.
        stride = F.greatest(
            F.least(F.lit(2**power), F.col("size") - 2**power), F.lit(0)
        )
        shifted_df = max_hops_df.withColumns(
            {
                "place": F.pmod(F.col("place") - stride, "size"),
                "max_hops": F.col("max_hops") + stride,
            }
        )
        grouped = max_hops_df.unionByName(shifted_df).groupBy("loop", "size", "place")
        max_hops_df = materialize(grouped.agg(F.max("max_hops").alias("max_hops")))
    result_df = cycles_df.join(max_hops_df, ["loop", "place"]).join(
        cycle_totals_df, "loop"
    )
    return result_df.select("node", *value_cols, "max_hops")

"""Graph algorithms implemented with joins and aggregations.

All of them reuse paths found in earlier iterations, so the number of iterations is logarithmic rather than
linear in the length of the longest path. Each iteration is materialized to the shared directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize


def find_roots(
    edges_df: DataFrame, concat_paths: Callable[[Column, Column], Column]
) -> DataFrame:
    """Find the root of each ``node`` by following its single ``parent`` link, using pointer doubling.

    ``edges_df`` has a ``trail`` for each edge, and ``concat_paths(upper, lower)`` combines those of two path segments.
    Returns each node's root (``top``) and full path (``trail``); both are null if the path leads into a cycle.
    """
    state_df = materialize(
        edges_df.select(
            "node", F.col("parent").alias("top"), "trail", F.lit(False).alias("arrived")
        )
    )
    unresolved_count = state_df.count()
    previous_count = None
    # While any node can still be resolved, the one nearest to its root is resolved in the next iteration.
    while unresolved_count not in (0, previous_count):
        ancestors_df = state_df.select(
            F.col("node").alias("top"),
            F.struct("top", "trail", "arrived").alias("above"),
        )
        has_ancestor = F.col("above").isNotNull()
        advanced_df = (
            state_df.filter("not arrived")
            .join(ancestors_df, "top", "left")
            .select(
                "node",
                F.coalesce("above.top", "top").alias("top"),
                F.when(has_ancestor, concat_paths(F.col("above.trail"), F.col("trail")))
                .otherwise(F.col("trail"))
                .alias("trail"),
                (~has_ancestor | F.col("above.arrived")).alias("arrived"),
            )
        )
        state_df = materialize(advanced_df.union(state_df.filter("arrived")))
        unresolved_count, previous_count = (
            state_df.filter("not arrived").count(),
            unresolved_count,
        )
    return state_df.select(
        "node",
        *(
            F.when(F.col("arrived"), F.col(name)).alias(name)
            for name in ("top", "trail")
        ),
    )


def aggregate_subtrees(nodes_df: DataFrame) -> DataFrame:
    """Compute the ``size`` and ``height`` of the subtree rooted at each ``node``, which has at most one ``parent``.

    A node is ``marked`` if it or any descendant is marked in the input, or if it is on a cycle, where size and height
    are undefined. Each iteration propagates the aggregates twice as far up as the last, and stores one row per node.
    """
    size = F.lit(1).cast("bigint").alias("size")
    height = F.lit(0).cast("bigint").alias("height")
    state_df = materialize(nodes_df.select("node", "parent", "marked", size, height))
    stride = 1
    previous_count = None
    # The number of ancestors at distance ``stride`` shrinks each iteration until only nodes on cycles remain.
    while (
        ancestor_count := state_df.select("parent").dropna().distinct().count()
    ) not in (0, previous_count):
        propagated_df = state_df.dropna(subset="parent").select(
            F.col("parent").alias("node"),
            "marked",
            "size",
            (F.col("height") + stride).alias("height"),
        )
        next_hop_df = state_df.select(
            F.col("node").alias("parent"), F.col("parent").alias("next")
        )
        advanced_df = join_null_safe(state_df, next_hop_df, ["parent"]).drop("parent")
        aggs = {
            "parent": F.max("next"),
            "marked": F.max("marked"),
            "size": F.sum("size"),
            "height": F.max("height"),
        }
        grouped = advanced_df.unionByName(
            propagated_df, allowMissingColumns=True
        ).groupBy("node")
        state_df = materialize(
            grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))
        )
        stride = 2 * stride
        previous_count = ancestor_count
    cycle_nodes_df = state_df.select(
        F.col("parent").alias("node"), F.lit(True).alias("on_loop")
    ).distinct()
    is_marked = F.col("marked") | F.isnotnull("on_loop")
    return state_df.join(cycle_nodes_df, "node", "left").select(
        "node", "size", "height", is_marked.alias("marked")
    )


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the fewest ``steps`` from each ``source`` to every other reachable ``target``, given distinct directed edges."""
    paths_df = materialize(
        edges_df.select("source", "target", F.lit(1).cast("bigint").alias("steps"))
    )
    depth = 1
    # Each new shortest path of up to 2 * depth steps is a path of exactly depth steps followed by a known path.
    while not (frontier_df := paths_df.filter(F.col("steps") == depth)).isEmpty():
        joined_df = frontier_df.selectExpr("source", "target as via").join(
            paths_df.toDF("via", "target", "steps"), "via"
        )
        extended_df = joined_df.filter("source != target").select(
            "source", "target", F.col("steps") + depth
        )
        paths_df = materialize(
            paths_df.union(extended_df)
            .groupBy("source", "target")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
    return paths_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the minimum node of its ``component``, omitting that node itself.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which never increase the number of edges.
    """
    endpoints = F.greatest(*edges_df.columns).alias("node"), F.least(
        *edges_df.columns
    ).alias("other")
    oriented_df = materialize(
        edges_df.select(*endpoints).filter("node != other").distinct()
    )
    while not _is_star_forest(oriented_df):
        neighbours_df = _with_min_neighbour(
            oriented_df.union(oriented_df.select("other", "node"))
        )
        large_star_df = (
            neighbours_df.filter("other > node")
            .select("other", "lowest")
            .toDF("node", "other")
            .distinct()
        )
        small_star_df = (
            _with_min_neighbour(large_star_df)
            .select(F.explode(F.array("node", "other")), "lowest")
            .toDF("node", "other")
        )
        oriented_df = materialize(small_star_df.filter("node != other").distinct())
    return oriented_df.toDF("node", "component")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("lowest")
    )
    return join_null_safe(edges_df, min_neighbour_df, ["node"], "inner")


def _is_star_forest(oriented_df: DataFrame) -> bool:
    """Check whether every node that has a lower neighbour has no other neighbour."""
    neighbours = oriented_df.union(oriented_df.select("other", "node")).groupBy("node")
    return (
        neighbours.agg(F.expr("count(*) > 1 and min(other) < node").alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def strongly_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the edges on directed cycles, each with a ``component`` id that is one of that component's nodes.

    Each node is labelled with the lowest-ranked node that reaches it and the lowest-ranked node that it reaches. If
    the two labels match, they identify its component. Other nodes can only share a component with nodes that have
    the same label pair, which splits the graph into subgraphs. The search then repeats on all subgraphs at once.
    ``edges_df`` must contain no duplicate edges or self-loops.
    """
    endpoints = ["source", "target"]
    component_dfs = [
        edges_df.select(*endpoints, F.col("source").alias("component")).limit(0)
    ]
    while not edges_df.isEmpty():
        edges_df = materialize(_prune_dangling_edges(edges_df))
        labels_df = materialize(_propagate_min_ranks(edges_df).toDF("node", "piece"))
        labelled_df = edges_df.join(
            _hint_shuffle_join(labels_df.toDF("source", "piece")), "source"
        )
        subgraph_edges_df = materialize(
            labelled_df.join(
                _hint_shuffle_join(labels_df.toDF("target", "piece")),
                ["target", "piece"],
            )
        )

        is_resolved = F.col("piece.upstream") == F.col("piece.downstream")
        component_dfs.append(
            subgraph_edges_df.filter(is_resolved).select(*endpoints, "piece.upstream")
        )
        edges_df = subgraph_edges_df.filter(~is_resolved).select(*endpoints)
    return materialize(reduce(DataFrame.union, component_dfs))


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because a broadcast join would send the graph through the driver in every iteration."""
    return df.hint("merge")


def _prune_dangling_edges(edges_df: DataFrame) -> DataFrame:
    has_incoming_df = edges_df.select(F.col("target").alias("source"))
    has_outgoing_df = edges_df.select(F.col("source").alias("target"))
    pruned_df = join_null_safe(
        edges_df,
        _hint_shuffle_join(has_outgoing_df.distinct()),
        ["target"],
        "left_semi",
    )
    return join_null_safe(
        pruned_df,
        _hint_shuffle_join(has_incoming_df.distinct()),
        ["source"],
        "left_semi",
    )


def _propagate_min_ranks(edges_df: DataFrame) -> DataFrame:
    """Label each node with its lowest-ranked upstream and downstream nodes.

    Ranks are hashes, because a worst-case ordering of the raw ids would propagate only one hop per iteration.
    """
    bidirectional_df = edges_df.selectExpr(
        "stack(2, true, source, target, false, target, source) as (forward, giver, node)"
    )
    rank = F.struct(F.xxhash64("node").alias("hash"), "node")
    nodes_df = bidirectional_df.select("node").distinct()
    labels_df = materialize(
        nodes_df.select(
            F.explode(F.lit([True, False])).alias("forward"),
            "node",
            rank.alias("lowest"),
        )
    )
    min_rank = F.min("lowest").alias("lowest")
    has_decreased = (F.min("lowest") < F.min("before")).alias("fell")
    while True:
        shortcuts_df = labels_df.select("forward", "lowest.node", "node")
        senders_df = labels_df.selectExpr("forward", "node as giver", "lowest")
        messages_df = (
            bidirectional_df.union(shortcuts_df)
            .join(_hint_shuffle_join(senders_df), ["forward", "giver"])
            .drop("giver")
        )
        candidates_df = labels_df.withColumn("before", F.col("lowest")).unionByName(
            messages_df, allowMissingColumns=True
        )
        labels_df = materialize(
            candidates_df.groupBy("forward", "node").agg(min_rank, has_decreased)
        )
        if labels_df.filter("fell").isEmpty():
            break
    upstream, downstream = (
        F.min(F.when(F.col("forward") == is_forward, F.col("lowest.node")))
        for is_forward in (True, False)
    )
    return labels_df.groupBy("node").agg(
        F.struct(upstream.alias("upstream"), downstream.alias("downstream"))
    )

"""Build connected components from candidate buckets, avoiding a row per pair and task skew from hot buckets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.graphs import connected_components
from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize


def assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], part_rows: int
) -> DataFrame:
    """Assign nodes to tiles so that every pair in a bucket shares a ``tile`` of at most about ``2 * part_rows`` rows.

    Each bucket is hash-partitioned on ``node`` into as many parts as needed, and each pair of parts (``low``,
    ``high``) forms a tile. Each row also gets its own ``part``. Single-node buckets have no pairs and are dropped.
    """
    multi_node_buckets = _find_oversized_buckets(1, members, bucket_cols, part_rows)
    return _pair_all_parts(
        join_null_safe(members, multi_node_buckets, bucket_cols, "inner"),
        bucket_cols,
        members.columns,
    )


def assign_cross_clique_tiles(
    members: DataFrame, bucket_cols: Sequence[str], part_rows: int, num_cliques: int
) -> DataFrame:
    """Like ``assign_tiles``, but never pair two nodes in the same ``clique`` (1 to ``num_cliques``).

    Clique 0 means no clique. Skipping these pairs makes the work per clique linear in its size instead of quadratic.

    This assumes that nearly all buckets are well populated, so single-node buckets also get a tile. Only oversized
    buckets and those containing a clique are looked up. They are materialised first so that Spark knows their size
    and, if there are few, can broadcast them instead of shuffling the members.
    """
    non_clique = members.filter("clique = 0")
    oversized = materialize(
        _find_oversized_buckets(part_rows, non_clique, bucket_cols, part_rows)
    )
    non_clique_tiles = _pair_all_parts(
        join_null_safe(non_clique, oversized, bucket_cols).fillna({"parts": 1}),
        bucket_cols,
        members.columns,
    )
    if not num_cliques:
        return non_clique_tiles

    def encode_part_id(clique_col: str, part_index: Column) -> Column:
        return -1 - F.col(clique_col) - part_index * (num_cliques + 1)

    parts_by_clique = F.map_from_entries(
        F.collect_list(F.struct("clique", F.ceil(F.col("count") / part_rows)))
    )
    part_counts = (
        members.groupBy(*bucket_cols, "clique")
        .count()
        .groupBy(*bucket_cols)
        .agg(parts_by_clique.alias("parts"))
    )
    paired = (
        join_null_safe(
            members,
            materialize(part_counts.filter(F.size("parts") > 1)),
            bucket_cols,
            "inner",
        )
        .withColumn(
            "part",
            encode_part_id(
                "clique", F.pmod(F.xxhash64("node"), F.col("parts")[F.col("clique")])
            ),
        )
        .select("*", F.explode("parts").alias("other_clique", "other_parts"))
        .filter("other_clique != clique")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
        .withColumn("other", encode_part_id("other_clique", F.col("other")))
    )
    return non_clique_tiles.union(_pairs_to_tiles(paired, bucket_cols, members.columns))


def _find_oversized_buckets(
    row_threshold: int, members: DataFrame, bucket_cols: Sequence[str], part_rows: int
) -> DataFrame:
    """Return the buckets with more than ``row_threshold`` rows and the number of ``parts`` each needs."""
    bucket_sizes = (
        members.groupBy(*bucket_cols).count().filter(F.col("count") > row_threshold)
    )
    return bucket_sizes.select(
        *bucket_cols, F.ceil(F.col("count") / part_rows).alias("parts")
    )


def _pair_all_parts(
    members: DataFrame, bucket_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    partitioned = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    return _pairs_to_tiles(
        partitioned.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        ),
        bucket_cols,
        columns,
    )


def _pairs_to_tiles(
    paired: DataFrame, bucket_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    tile = F.struct(
        *bucket_cols,
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
    )
    return paired.select(
        tile.alias("tile"),
        "part",
        *(name for name in columns if name not in bucket_cols),
    )


class SpanningForest:
    """Union-find structure that reduces one task's links among ``size`` nodes to at most ``size - 1`` edges."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the trees of each pair. Afterwards ``roots`` maps every node to the smallest node in its tree."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``first`` with the minimum over its connected component in ``edges``."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    component_mins = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return join_null_safe(
        labelled.drop("first"), component_mins, ["component"], "inner"
    ).drop("component")

"""Find near-duplicate embeddings by cosine similarity, using binary codes for search and exact verification.

1. Identical vectors are deduplicated into one node, which is encoded once.
2. LSH bands over the code bits assign nodes to buckets. Only the codes are shuffled at this stage.
3. In each tile of a bucket, a pair is a candidate if the upper confidence bound of its estimated similarity reaches
   the threshold.
4. Only nodes in a candidate pair are joined to their vectors for exact comparison. Each task emits a link count per
   node and a spanning forest, never a row per pair.

Vectors within half the threshold angle of a common point are all linked to each other. Those around the centroids of
the largest hot buckets are therefore counted as a clique and compared only with vectors outside that clique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import collect_sorted
from shiftledger.llm.arrays import to_list_array, list_lengths
from shiftledger.llm.binary_codes import (
    Quantizer,
    bucket_keys,
    choose_bands,
    standard_error,
)
from shiftledger.llm.linking import (
    SpanningForest,
    assign_cross_clique_tiles,
    propagate_component_min,
)
from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize, get_parallelism

_CODES_SCHEMA = "node long, dimension long, clique long, codes array<tinyint>, factors array<float>, buckets array<long>"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings. Vectors are linked when their cosine similarity is at least ``threshold``.

    Buckets usually hold up to ``bucket_rows`` vectors, and miss a pair at exactly the threshold with probability
    ``miss_chance``. Confidence bounds are ``deviations`` standard errors above the estimates. Buckets with more than
    ``part_rows`` vectors are split across tasks, and up to ``crowds`` of these hot buckets are searched for a clique.
    Neither optimisation affects recall.
    """

    threshold: float = 0.9
    miss_chance: float = 0.001
    deviations: float = 4.5
    bucket_rows: int = 512
    part_rows: int = 1024
    crowds: int = 64
    seed: int = 0


def group_embeddings(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts the other rows
    whose double-precision cosine similarity is at or above the threshold. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Duplicate rows count as separate vectors linked to each other. Rows with a null id
    are linked as usual but never kept. Other columns are ignored, and empty input gives empty output.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    hashed = vectors.select(
        "vec_id", "embedding", F.when(is_valid, digest).alias("digest")
    )
    nodes = materialize(
        hashed.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.first("embedding").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = materialize(_find_edges(nodes, config))

    groups = propagate_component_min(nodes.drop("vector"), edges.select("node", "root"))
    groups = groups.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = F.coalesce("first", "vec_id")
    return join_null_safe(hashed.drop("embedding"), groups, ["digest"]).select(
        "vec_id",
        F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _find_edges(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the linked row count (``links``) and spanning forest ``root`` for each ``node`` and tile."""
    bands = choose_bands(
        nodes.count(),
        config.bucket_rows,
        config.threshold,
        config.miss_chance,
        config.seed,
    )
    matcher = _Matcher(config, Quantizer(config.seed), bands)
    num_partitions = get_parallelism(nodes.sparkSession)
    vectors = nodes.select("node", "copies", F.col("vector").cast("array<double>"))
    codes = materialize(vectors.mapInArrow(matcher.encode, _CODES_SCHEMA))
    if centroids := _hot_bucket_centroids(codes, vectors, config):
        codes = materialize(
            vectors.mapInArrow(
                replace(matcher, centres=centroids).encode, _CODES_SCHEMA
            )
        )

    members = codes.select("*", F.posexplode("buckets").alias("band", "bucket")).drop(
        "buckets"
    )
    tiles = assign_cross_clique_tiles(
        members, ["dimension", "band", "bucket"], config.part_rows, len(centroids)
    )
    codes_by_tile = tiles.repartition(num_partitions, "tile").groupBy("tile")
    candidates = codes_by_tile.applyInArrow(
        lambda tile: matcher.screen(tile), tiles.schema
    )
    # Shuffle vectors at their stored precision, which is often half the size of doubles.
    candidate_vectors = candidates.join(
        nodes.select(*vectors.columns), "node"
    ).repartition(num_partitions, "tile")
    vectors_by_tile = candidate_vectors.withColumn(
        "vector", F.col("vector").cast("array<double>")
    ).groupBy("tile")
    edges = vectors_by_tile.applyInArrow(
        lambda tile: matcher.confirm(tile), "node long, links long, root long"
    )
    return edges.union(_find_clique_edges(codes, vectors)) if centroids else edges


def _hot_bucket_centroids(
    codes: DataFrame, vectors: DataFrame, config: SearchConfig
) -> list[np.ndarray]:
    """Return the mean direction of each of the largest oversized buckets in the first band, largest first."""
    bucketed = codes.select(
        "node", F.struct("dimension", F.col("buckets")[0].alias("bits")).alias("bucket")
    )
    oversized = (
        bucketed.groupBy("bucket").count().filter(F.col("count") > config.part_rows)
    )
    hot_buckets = materialize(
        oversized.orderBy(F.desc("count"), "bucket").limit(config.crowds)
    )
    if hot_buckets.isEmpty():
        return []
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("scale")
    centroids = (
        bucketed.join(F.broadcast(hot_buckets), "bucket")
        .join(vectors, "node")
        .select("bucket", "count", "vector", scale)
        .select("bucket", "count", "scale", F.posexplode("vector"))
        .groupBy("bucket", "count", "pos")
        .agg(F.sum(F.col("col") / F.col("scale")).alias("total"))
        .groupBy("bucket", "count")
        .agg(collect_sorted("pos", "total")["total"].alias("centre"))
    )
    return [
        np.array(row.centre)
        for row in sorted(
            centroids.collect(), key=lambda row: (-row["count"], row.bucket)
        )
    ]


def _find_clique_edges(codes: DataFrame, vectors: DataFrame) -> DataFrame:
    members = codes.filter("clique > 0").select("node", "clique").join(vectors, "node")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return join_null_safe(members, cliques, ["clique"]).select(
        "node", F.col("rows") - F.col("copies"), "root"
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side encoding, candidate filtering and verification."""

    search: SearchConfig
    quantizer: Quantizer
    bands: np.ndarray
    centres: Sequence[np.ndarray] = ()

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = list_lengths(batch["vector"])
            for dimension in np.unique(dimensions):
                rows = batch.filter(dimensions == dimension)
                scaled, norms = _scale_vectors(rows["vector"])
                unit_vectors = scaled / norms[:, None]
                bits, factors = self.quantizer.encode(unit_vectors)
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "dimension": np.full(len(rows), dimension),
                        "clique": self._cliques(unit_vectors),
                        "codes": _matrix_to_lists(
                            np.packbits(bits, axis=2).view(np.int8)
                        ),
                        "factors": _matrix_to_lists(factors),
                        "buckets": _matrix_to_lists(bucket_keys(bits, self.bands)),
                    }
                )

    def screen(self, members: pa.Table) -> pa.Table:
        """Filter a tile to the members that appear in a candidate pair."""
        left, right, _ = self._open_pairs(members)
        return members.take(np.union1d(left, right))

    def confirm(self, members: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs using exact cosine similarity."""
        left, right, is_candidate = self._open_pairs(members)
        scaled, norms = _scale_vectors(members["vector"].combine_chunks())
        is_similar = (
            scaled[left] @ scaled[right].T / np.outer(norms[left], norms[right])
            >= self.search.threshold
        )
        is_linked = is_candidate & is_similar
        copies = members["copies"].to_numpy()
        nodes = members["node"].to_numpy()

        link_counts = np.zeros(len(nodes), np.int64)
        forest = SpanningForest(len(nodes))
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        row, column = np.nonzero(is_linked)
        forest.link(left[row], right[column])
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[forest.roots]}
        ).filter(link_counts > 0)

    def _cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each vector the first centroid (1-based) safely within half the threshold angle, or 0 if none."""
        cliques = np.zeros(len(unit_vectors), np.int64)
        min_cosine = math.sqrt((1 + self.search.threshold) / 2) + 1e-9
        for clique_id, centroid in enumerate(self.centres, 1):
            if len(centroid) == unit_vectors.shape[1]:
                cliques[
                    (cliques == 0)
                    & (unit_vectors @ centroid > min_cosine * np.linalg.norm(centroid))
                ] = clique_id
        return cliques

    def _open_pairs(
        self, members: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return left and right member indices, and a mask of the candidate pairs that the codes cannot rule out.

        Each pair belongs to only one tile: the tile for its two parts in the first band where it shares a bucket.
        """
        tile = members["tile"][0].as_py()
        part = members["part"].to_numpy()
        nodes = members["node"].to_numpy()
        codes, factors = (
            _lists_to_matrix(members[name].combine_chunks())
            for name in ("codes", "factors")
        )
        bits = np.unpackbits(codes.view(np.uint8), axis=1).reshape(len(nodes), 2, -1)
        left = np.flatnonzero(part == tile["low"])
        right = np.flatnonzero(part == tile["high"])

        def compute_cutoff(
            left_factors: np.ndarray, right_factors: np.ndarray
        ) -> np.ndarray:
            error = standard_error(
                left_factors,
                right_factors,
                tile["dimension"],
                bits.shape[2],
                self.search.threshold,
            )
            return self.search.threshold - self.search.deviations * error

        left_decoded = self.quantizer.decode(
            bits[left], factors[left], tile["dimension"], 0
        )
        estimates = (
            left_decoded
            @ self.quantizer.decode(bits[right], factors[right], tile["dimension"], 1).T
        )
        # Prune nearly all pairs with the tile's loosest bound, then compute per-pair bounds only for the rest.
        is_candidate = estimates >= compute_cutoff(factors.min(), factors.min())
        if tile["low"] == tile["high"]:
            is_candidate &= nodes[left, None] < nodes[right]
        remaining = np.ix_(is_candidate.any(axis=1), is_candidate.any(axis=0))
        left = left[remaining[0].ravel()]
        right = right[remaining[1].ravel()]
        is_candidate = is_candidate[remaining] & (
            estimates[remaining] >= compute_cutoff(factors[left, :1], factors[right, 1])
        )

        prev_bands = self.bands[: tile["band"]]
        for left_keys, right_keys in zip(
            bucket_keys(bits[left], prev_bands).T,
            bucket_keys(bits[right], prev_bands).T,
        ):
            is_candidate &= left_keys[:, None] != right_keys
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        return (
            left[row_mask],
            right[column_mask],
            is_candidate[np.ix_(row_mask, column_mask)],
        )


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Scaling by powers of two is exact and keeps the squares in range."""
    values = _lists_to_matrix(vectors)
    scaled = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix[0].size))

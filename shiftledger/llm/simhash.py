"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing (no false negatives).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import prevent_inlining
from shiftledger.llm.arrays import list_lengths, lengths_to_offsets
from shiftledger.llm.corpus import join_documents, row_key
from shiftledger.llm.linking import (
    SpanningForest,
    assign_tiles,
    propagate_component_min,
)
from shiftledger.llm.text import lower_ascii, shingle_hashes, text_or_empty
from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize

FINGERPRINT_BITS = 64


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    part_rows: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and its group's ``keeper`` key.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search. Buckets with more than
    ``part_rows`` fingerprints are split across tasks, which does not affect the result.

    Null texts and texts without words have fingerprint 0 and are matched normally. Texts are never truncated.
    Duplicate rows and rows sharing an id each produce an output row. Null ids sort last, so ``component_id`` is
    null only if every id in the group is null. Other columns, whatever their names, only distinguish rows, and a
    row hash breaks ties for ``keeper``. Empty input returns an empty result.
    """
    fingerprints = materialize(
        compute_simhashes(docs, shingle_words).toDF("key", "node")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(F.struct(F.isnull("key.doc_id"), "key")).alias("first")
        )
    )
    components = propagate_component_min(
        nodes, _find_edges(nodes, max_distance, part_rows)
    )
    return join_null_safe(fingerprints, components, ["node"], "inner").select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.key.doc_id").alias("component_id"),
        "key",
        F.col("first.key").alias("keeper"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one unmodified row per ``group_near_duplicates`` group, choosing one with the smallest id."""
    retained_keys = (
        group_near_duplicates(docs, **options)
        .select(F.col("keeper").alias("key"))
        .distinct()
    )
    return join_documents(retained_keys, docs).select("document.*")


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``, computed after lowercasing A-Z.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes.
    """
    hashes = prevent_inlining(shingle_hashes(lower_ascii(F.col("text")), shingle_words))
    hashed = docs.select(row_key(docs), text_or_empty().alias("text")).withColumn(
        "hashes", hashes
    )
    return hashed.select(
        "key", F.arrow_udf(_majority_bits, "long")("hashes").alias("fingerprint")
    )


def build_covering_masks(radius: int) -> list[int]:
    """Build signed 64-bit masks such that, for any ``radius`` bit positions, at least one mask excludes them all.

    Each bit position is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` selects the positions whose
    vector is not orthogonal to ``v``. For any ``radius`` vectors, some non-zero ``v`` is orthogonal to all of them.
    """
    num_vectors = 2 ** (radius + 1) - 1
    masks = (
        sum(
            ((position % num_vectors + 1) & vector).bit_count() % 2 << position
            for position in range(FINGERPRINT_BITS)
        )
        for vector in range(1, num_vectors + 1)
    )
    return [
        mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _find_edges(nodes: DataFrame, radius: int, part_rows: int) -> DataFrame:
    """Return edges that form the same connected components as all fingerprint pairs within ``radius``."""
    masked = F.array(
        *(F.col("node").bitwiseAND(mask) for mask in build_covering_masks(radius))
    )
    bucketed = nodes.select("node", F.posexplode(masked).alias("table", "bits"))
    tiles = (
        assign_tiles(bucketed, ["table", "bits"], part_rows)
        .groupBy("tile")
        .agg(F.collect_list("node").alias("nodes"))
    )
    return tiles.select("nodes").mapInArrow(
        partial(_iter_spanning_edges, radius=radius), "node long, other long"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = list_lengths(hashes)
    non_empty = counts > 0
    starts = lengths_to_offsets(counts)[:-1][non_empty]
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    majority = np.zeros((len(hashes), 8), np.uint8)
    for byte_idx in range(8):
        byte_values = np.ascontiguousarray(hash_bytes[:, byte_idx])
        for bit in range(8):
            votes = np.add.reduceat(byte_values >> bit & 1, starts, dtype=np.uint32)
            majority[non_empty, byte_idx] |= (votes > counts[non_empty] // 2).astype(
                np.uint8
            ) << bit
    return pa.array(majority.view(np.int64).ravel())


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing all pairs in each tile, vectorised across tiles one offset at a time."""
    for batch in batches:
        fingerprints = batch["nodes"].flatten().to_numpy()
        tile_sizes = list_lengths(batch["nodes"])
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        forest = SpanningForest(len(nodes))
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        left = np.arange(len(fingerprints))
        for offset in range(1, tile_sizes.max(initial=0)):
            left = left[left + offset < tile_ends[left]]
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            forest.link(node_idx[matches], node_idx[matches + offset])
        roots = nodes[forest.roots]
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)

"""Bin-pack document pieces into as few training sequences as possible, without splitting any piece.

Pieces of equal length are interchangeable, so the packing is planned for the whole corpus from a histogram of piece
lengths. The size of the plan depends only on the capacity. Spark then ranks the pieces within each length and joins
them to the plan to find their positions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted, row_fingerprint
from shiftledger.operators.ordering import number_rows
from shiftledger.session import materialize

_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first_rank", "end_rank", "first_sequence", "times", "offset"),
        pa.int64(),
    )
)


class PackingPattern(NamedTuple):
    """A layout repeated ``sequences`` times, where ``contents`` maps piece length to pieces per sequence."""

    sequences: int
    contents: Mapping[int, int]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``length`` must be between 1 and ``capacity``; any other value, including null, raises ``ValueError``. Other
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Ties between
    pieces of equal length are broken by a row hash, so reruns are deterministic. Duplicate rows each get their own
    position, and empty input produces empty output.
    """
    row_hash = F.xxhash64(row_fingerprint(pieces.columns)).alias("lot")
    row_id = F.monotonically_increasing_id().alias("row")
    keyed_pieces = materialize(
        pieces.select(
            "length",
            row_hash,
            row_id,
            F.struct(*map(quoted, pieces.columns)).alias("piece"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")

    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    plan = pa.Table.from_pylist(
        list(
            _iter_slots(
                fixed_patterns + best_fit_decreasing(remaining_counts, capacity)
            )
        ),
        _SLOTS_SCHEMA,
    )
    slots = pieces.sparkSession.createDataFrame(plan).withColumnRenamed(
        "length", "slot_length"
    )
    join_condition = F.expr(
        "length = slot_length and rank >= first_rank and rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div times")
    offset = F.expr("offset + (rank - first_rank) % times * length")
    return (
        number_rows(keyed_pieces, ["lot", "row"], "rank", within=["length"], start=0)
        # Safe to broadcast: each length adds at most three patterns, each with under sqrt(2 * capacity) distinct lengths.
        .join(F.broadcast(slots), join_condition)
        .select(
            F.col("piece")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("placed")
        )
        .select("placed.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for masking."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns of up to three pieces that belong to some optimal packing, and the remaining piece counts.

    Implements the reduction from Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing
    Problem" (1990). A dominant set stays dominant as pieces are removed, so it is reused until its pieces run out.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_patterns, prev_num_fixed = [], -1
    while len(fixed_patterns) > prev_num_fixed:
        prev_num_fixed = len(fixed_patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                contents := _find_dominant_set(remaining, length, capacity)
            ):
                num_sequences = min(
                    int(remaining[piece_length]) // count
                    for piece_length, count in contents.items()
                )
                remaining[list(contents)] -= num_sequences * np.array(
                    list(contents.values())
                )
                fixed_patterns.append(PackingPattern(num_sequences, contents))
    return fixed_patterns, {
        length: int(remaining[length]) for length in np.flatnonzero(remaining).tolist()
    }


def _find_dominant_set(
    remaining: np.ndarray, length: int, capacity: int
) -> Counter | None:
    """Return a dominant feasible set containing a piece of ``length``, or ``None`` if none is found.

    A set is dominant if the pieces of any alternative set can be split into groups that each fit in the space of
    one of its members.
    """
    other_counts = np.minimum(remaining, 4)
    free_space = capacity - length
    other_counts[length] -= 1
    candidates = np.repeat(np.arange(free_space + 1), other_counts[: free_space + 1])
    if len(candidates) < 2 or candidates[-1] == free_space:
        return Counter([length, *candidates[-1:].tolist()])
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the largest preceding candidate that still fits.
    partner_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    partner_lengths = np.where(partner_idx >= 0, candidates[partner_idx], 0)
    if (
        (candidates + partner_lengths <= candidates[-1])
        | (partner_lengths <= partner_lengths[-1])
    ).all():
        return Counter(
            int(member)
            for member in (length, candidates[-1], partner_lengths[-1])
            if member
        )
    return None


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each piece, longest first, in the fullest sequence it fits. Identical sequences are filled as a batch."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.contents.items()
        )

    patterns: list[PackingPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=free_space)
            is_new = index == len(patterns)
            best_fit = PackingPattern(remaining, {}) if is_new else patterns.pop(index)
            pieces_per_sequence = min(free_space(best_fit) // length, remaining)
            num_filled = min(best_fit.sequences, remaining // pieces_per_sequence)
            insort(
                patterns,
                PackingPattern(
                    num_filled, {**best_fit.contents, length: pieces_per_sequence}
                ),
                key=free_space,
            )
            if num_filled < best_fit.sequences and not is_new:
                insort(
                    patterns,
                    PackingPattern(best_fit.sequences - num_filled, best_fit.contents),
                    key=free_space,
                )
            remaining -= num_filled * pieces_per_sequence
    return patterns


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield rows mapping each length's rank ranges to sequences, ``times`` pieces each, starting at ``offset``."""
    next_rank, first_sequence = Counter(), 0
    for num_sequences, contents in patterns:
        offset = 0
        for length, count in contents.items():
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * count
            yield dict(
                zip(
                    _SLOTS_SCHEMA.names,
                    (
                        length,
                        first_rank,
                        next_rank[length],
                        first_sequence,
                        count,
                        offset,
                    ),
                )
            )
            offset += length * count
        first_sequence += num_sequences

"""Fingerprint texts and their substrings using polynomial prefix hashes.

A single pass over a text stores the hash of every prefix modulo three primes. Any span's hash can be derived from two
prefix hashes, so spans compare in constant time and a binary search finds the longest common extension of two
positions. The 93-bit hashes protect against accidental collisions, but not adversarial ones.

Positions are zero-based, and positions and lengths are measured in code points. Null is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted
from shiftledger.llm.arrays import (
    to_list_array,
    code_points,
    map_texts,
    lengths_to_offsets,
)
from shiftledger.llm.corpus import row_struct

# The three largest primes below 2^31, and a primitive root of each.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (911_382_331, 1_327_217_888, 1_618_033_989)

# Chunk size: this many products of a code point and a power can be summed without overflowing 64 bits.
_RUN = 4096
_BLOCK_BYTES = 2**20
_MODULI = np.array(MODULI)[:, None]
_COMPARISON_SCHEMA = "struct<fingerprint: string, common_prefix: long, common_suffix: long, likeness: double>"


def _powers(exponent: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base ** exponent`` for each modulus."""
    powers = np.ones((len(MODULI), 1), np.int64)
    while powers.shape[1] < count:
        multiplier = [
            [pow(base, exponent * powers.shape[1], modulus)]
            for base, modulus in zip(BASES, MODULI)
        ]
        powers = np.hstack([powers, powers * multiplier % _MODULI])
    return powers[:, :count]


_RAISED = _powers(1, _RUN).astype(np.uint64)
_LOWERED = _powers(-1, _RUN)


class PrefixHashes:
    """Prefix hashes for a block of texts. Methods are vectorised, taking and returning one value per text."""

    def __init__(self, texts: pa.Array) -> None:
        points, self.lengths = code_points(texts)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        num_chunks = len(points) // _RUN + 1
        coefficients = np.zeros((num_chunks, _RUN), np.uint32)
        coefficients.ravel()[: len(points)] = points + 1

        # Each prefix hash is stored in two parts: the sum over preceding chunks and the partial sum in its own chunk.
        self._within = np.zeros((len(MODULI), num_chunks, _RUN + 1), np.uint32)
        for index, modulus in enumerate(MODULI):
            for first_chunk in range(0, num_chunks, 8):
                sums = np.cumsum(
                    coefficients[first_chunk : first_chunk + 8] * _RAISED[index], axis=1
                )
                self._within[index, first_chunk : first_chunk + 8, 1:] = (
                    sums - sums // modulus * modulus
                )
        self._run_raised = _powers(_RUN, num_chunks)
        self._run_lowered = _powers(-_RUN, num_chunks)
        chunk_totals = self._within[:, :, -1] * self._run_raised % _MODULI
        self._before = (np.cumsum(chunk_totals, axis=1) - chunk_totals) % _MODULI

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Hash an in-bounds span as the sum of ``(code point + 1) * base ** position`` for each modulus."""
        offset = self._starts + start
        inverse_power = (
            self._run_lowered[:, offset // _RUN] * _LOWERED[:, offset % _RUN] % _MODULI
        )
        return (
            (self._prefix(offset + length) - self._prefix(offset))
            * inverse_power
            % _MODULI
        )

    def fingerprints(self) -> pa.Array:
        """Encode the length and hashes of each full text as 32 hexadecimal digits."""
        fields = np.vstack([self.lengths, self.span(0, self.lengths)]).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in fields], pa.string())

    def agreement(
        self,
        start: np.ndarray,
        other: PrefixHashes,
        other_start: np.ndarray,
        max_length: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the match length, up to ``max_length``, from the start positions (before them if ``backward``)."""
        low, high = np.zeros_like(max_length), max_length
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid * backward
            is_match = (
                self.span(start - shift, mid) == other.span(other_start - shift, mid)
            ).all(axis=0)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        chunk, offset = np.divmod(end, _RUN)
        return (
            self._before[:, chunk]
            + self._within[:, chunk, offset] * self._run_raised[:, chunk]
        ) % _MODULI


def fingerprint_documents(docs: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``fingerprint``, ``versions`` and the input row as ``document`` for each row.

    ``versions`` names additional text columns to compare with ``text``. For each one, in order, the result lists its
    ``fingerprint``, the lengths of the ``common_prefix`` and non-overlapping ``common_suffix``, and ``likeness``,
    their sum divided by the longer text's length. ``likeness`` is 1 if and only if the texts are equal, including
    when both are empty.

    Texts are never truncated, and no shuffle is needed. Duplicate rows and rows with null ids each get a result.
    Other columns are ignored regardless of their names, and empty input gives empty output.
    """
    result_schema = (
        f"n_chars long, fingerprint string, versions array<{_COMPARISON_SCHEMA}>"
    )
    texts = (F.col(quoted(name)) for name in ("text", *versions))
    hashed = map_texts(
        _compare_versions, result_schema, _BLOCK_BYTES * (1 + len(versions)), *texts
    )
    return docs.select("doc_id", hashed.alias("hashed"), row_struct(docs)).select(
        "doc_id", "hashed.*", "document"
    )


def common_extension(
    left: Column, left_start: Column, right: Column, right_start: Column
) -> Column:
    """Return the longest common extension of two positions in code points, or null if either is out of bounds."""
    starts = left_start.cast("long"), right_start.cast("long")
    return map_texts(
        _compute_common_extension, "long", _BLOCK_BYTES, left, right, beside=starts
    )


def spans_equal(
    left: Column, left_start: Column, right: Column, right_start: Column, length: Column
) -> Column:
    """Return whether two spans of ``length`` code points are equal, or null if either is out of bounds."""
    span_args = left_start.cast("long"), right_start.cast("long"), length.cast("long")
    return map_texts(
        _compare_spans, "boolean", _BLOCK_BYTES, left, right, beside=span_args
    )


def _compare_versions(texts: pa.Array, *versions: pa.Array) -> pa.Array:
    hashes = PrefixHashes(texts)
    comparisons = [
        _compare_version(hashes, PrefixHashes(version)) for version in versions
    ] or [_compare_version(hashes, hashes)]
    row_major_order = (
        np.arange(len(versions) * len(texts)).reshape(-1, len(texts)).T.ravel()
    )
    comparison_lists = to_list_array(
        pa.concat_arrays(comparisons).take(row_major_order),
        np.full(len(texts), len(versions)),
    )
    return pa.StructArray.from_arrays(
        [hashes.lengths, hashes.fingerprints(), comparison_lists],
        ["n_chars", "fingerprint", "versions"],
    )


def _compare_version(reference: PrefixHashes, version: PrefixHashes) -> pa.Array:
    min_length = np.minimum(reference.lengths, version.lengths)
    max_length = np.maximum(reference.lengths, version.lengths)
    prefix = reference.agreement(0, version, 0, min_length)
    suffix = reference.agreement(
        reference.lengths, version, version.lengths, min_length - prefix, backward=True
    )
    similarity = np.where(
        max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
    )
    field_names = ["fingerprint", "common_prefix", "common_suffix", "likeness"]
    return pa.StructArray.from_arrays(
        [version.fingerprints(), prefix, suffix, similarity], field_names
    )


def _prepare_span_lookup(
    texts: pa.Array, starts: pa.Array
) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return the prefix hashes, clamped start positions and remaining lengths (-1 for an out-of-bounds start)."""
    hashes = PrefixHashes(texts)
    requested_start = starts.fill_null(-1).to_numpy()
    start = np.clip(requested_start, 0, hashes.lengths)
    return hashes, start, np.where(start == requested_start, hashes.lengths - start, -1)


def _compute_common_extension(
    left: pa.Array, right: pa.Array, left_start: pa.Array, right_start: pa.Array
) -> pa.Array:
    (hashes, start, remaining), (other_hashes, other_start, other_remaining) = (
        _prepare_span_lookup(left, left_start),
        _prepare_span_lookup(right, right_start),
    )
    max_length = np.minimum(remaining, other_remaining)
    return pa.array(
        hashes.agreement(start, other_hashes, other_start, np.maximum(max_length, 0)),
        mask=max_length < 0,
    )


def _compare_spans(
    left: pa.Array,
    right: pa.Array,
    left_start: pa.Array,
    right_start: pa.Array,
    length: pa.Array,
) -> pa.Array:
    (hashes, start, remaining), (other_hashes, other_start, other_remaining) = (
        _prepare_span_lookup(left, left_start),
        _prepare_span_lookup(right, right_start),
    )
    span_length = length.fill_null(-1).to_numpy()
    in_bounds = (span_length >= 0) & (
        span_length <= np.minimum(remaining, other_remaining)
    )
    return pa.array(
        (
            hashes.span(start, span_length * in_bounds)
            == other_hashes.span(other_start, span_length * in_bounds)
        ).all(axis=0),
        mask=~in_bounds,
    )

"""Binary quantization of unit vectors, giving unbiased inner product estimates and their standard errors.

Based on Gao and Long, "RaBitQ" (2024): a vector is padded, randomly rotated and quantized to its signs. The stored
correction factor is the cosine similarity between the vector and that sign vector. Dividing the signs by it
reconstructs the vector plus an orthogonal, isotropic error. Each vector gets two codes under independent
rotations. The first code of one vector and the second code of another then have independent errors, so their
inner product is also unbiased, and a comparison needs neither original vector.
"""

from __future__ import annotations

import math

import numpy as np

# Minimum code length. Above it, a code has one bit per dimension, rounded up to whole bytes.
MIN_BITS = 256


class Quantizer:
    """Encodes and decodes vectors of any dimension, using random rotations determined by the seed."""

    def __init__(self, seed: int) -> None:
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each unit vector as two binary codes (rows of bits) and their two correction factors."""
        rotated = np.stack(
            [
                unit_vectors @ rotation.T
                for rotation in self._rotation(unit_vectors.shape[1])
            ],
            axis=1,
        )
        return rotated > 0, (
            np.abs(rotated).sum(axis=2) / np.sqrt(rotated.shape[2])
        ).astype(np.float32)

    def decode(
        self, bits: np.ndarray, factors: np.ndarray, dimension: int, code_index: int
    ) -> np.ndarray:
        """Return an unbiased estimate of each vector from its code at ``code_index`` (0 or 1)."""
        signs = bits[:, code_index].astype(np.float32) * 2 - 1
        return (
            signs
            @ self._rotation(dimension)[code_index]
            / (factors[:, code_index, None] * math.sqrt(signs.shape[1]))
        )

    def _rotation(self, dimension: int) -> np.ndarray:
        if dimension not in self._rotations:
            num_bits = max(MIN_BITS, -(-dimension // 8) * 8)
            q, r = np.linalg.qr(
                np.random.default_rng(self._seed).normal(size=(2, num_bits, dimension))
            )
            signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
            self._rotations[dimension] = (q * signs[:, None]).astype(np.float32)
        return self._rotations[dimension]


def standard_error(
    left_factors: np.ndarray,
    right_factors: np.ndarray,
    dimension: int,
    num_bits: int,
    cosine: float,
) -> np.ndarray:
    """Return the standard error of the inner product estimate at similarity ``cosine``, given the correction factors."""
    left_variance = (1 / left_factors**2 - 1) / (num_bits - 1)
    right_variance = (1 / right_factors**2 - 1) / (num_bits - 1)
    return np.sqrt(
        (1 - cosine**2) * (left_variance + right_variance)
        + dimension * left_variance * right_variance
    )


def choose_bands(
    num_vectors: int, bucket_size: int, cosine: float, max_miss_prob: float, seed: int
) -> np.ndarray:
    """Sample LSH bands, each a row of bit positions from the first ``MIN_BITS`` of both codes.

    Vectors that match on a band share a bucket. The band width reduces the typical bucket to ``bucket_size`` rows,
    and the band count limits the false negative probability to ``max_miss_prob`` for a pair with similarity exactly
    ``cosine``. More similar pairs are missed far less often.
    """
    band_width = max(math.ceil(math.log2(max(num_vectors, 1) / bucket_size)), 1)
    total_bits = 2 * MIN_BITS
    flip_prob = math.acos(cosine) / math.pi
    flip_counts = np.arange(total_bits + 1)
    flip_pmf = (
        np.array([float(math.comb(total_bits, count)) for count in flip_counts])
        * flip_prob**flip_counts
        * (1 - flip_prob) ** (total_bits - flip_counts)
    )
    num_bands = 1
    while (
        flip_pmf @ (1 - (1 - flip_counts / total_bits) ** band_width) ** num_bands
        > max_miss_prob
    ):
        num_bands += 1
    rng = np.random.default_rng(seed)
    return np.array(
        [rng.choice(total_bits, band_width, replace=False) for _ in range(num_bands)]
    )


def bucket_keys(bits: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Return each vector's LSH bucket key for every band."""
    return bits[:, bands // MIN_BITS, bands % MIN_BITS] @ (
        1 << np.arange(bands.shape[1])
    )

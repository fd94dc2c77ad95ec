"""Split texts into passages and extract language-agnostic features from each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftledger.llm import arrays

# Each character set and each punctuation mark is its own byte class. Class 0 covers all other bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_BYTE_KINDS = 1 + len(_BYTE_CLASSES)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
NUM_FEATURES = _BYTE_KINDS + _WORD_LENGTHS + _WORD_BUCKETS + 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``NUM_FEATURES`` values per passage, and the passage count of each text.

    Each text is split into the fewest roughly equal passages of at most ``passage_words`` words, and always has at
    least one. The features are the relative frequencies of byte classes, word lengths and word hash buckets, three
    repetition rates, and the passage length relative to ``passage_words``.
    """
    data, lengths = arrays.utf8_bytes(pc.binary_join_element_wise(texts, " ", ""))
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T
    )
    text_starts = arrays.lengths_to_offsets(lengths)
    word_counts = np.diff(np.searchsorted(word_starts, text_starts))

    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    text_ids = arrays.lengths_to_segment_ids(passage_counts)
    passage_pos = arrays.concat_ranges(np.zeros_like(passage_counts), passage_counts)
    sizes = (passage_pos + 1) * word_counts[text_ids] // passage_counts[
        text_ids
    ] - passage_pos * word_counts[text_ids] // passage_counts[text_ids]
    passage_starts = np.where(
        passage_pos > 0,
        np.append(word_starts, 0)[arrays.lengths_to_offsets(sizes)[:-1]],
        text_starts[text_ids],
    )
    passage_ids = arrays.lengths_to_segment_ids(sizes)

    word_hashes = _hash_words(data, is_whitespace, word_starts)
    passage_word_keys = word_hashes ^ passage_ids.astype(np.uint64)
    text_word_keys = word_hashes ^ text_ids[passage_ids].astype(np.uint64)
    word_pos = arrays.concat_ranges(np.zeros_like(word_counts), word_counts)
    trigram_hashes = _mix_bits(
        _mix_bits(_mix_bits(text_word_keys) + np.roll(text_word_keys, 1))
        + np.roll(text_word_keys, 2)
    ) * (word_pos > 1)
    repeat_masks = (
        (word_hashes == np.roll(word_hashes, 1)) & (word_pos > 0),
        _is_repeat(passage_word_keys),
        _is_repeat(trigram_hashes) & (word_pos > 1),
    )

    features = [
        _category_fractions(
            np.diff(passage_starts, append=len(data)), _BYTE_TO_CLASS[data], _BYTE_KINDS
        ),
        _category_fractions(
            sizes, np.minimum(word_ends - word_starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        _category_fractions(
            sizes, (word_hashes % _WORD_BUCKETS).astype(np.uint8), _WORD_BUCKETS
        ),
        *(_category_fractions(sizes, mask, 2)[:, 1:] for mask in repeat_masks),
        sizes[:, None] / passage_words,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), passage_counts


def _hash_words(
    data: np.ndarray, is_whitespace: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Hash each word by summing its byte bigram hashes, so the result is independent of the word's position."""
    masked_bytes = data * ~is_whitespace
    bigrams = np.roll(masked_bytes, 1).astype(np.uint64) << 8 | masked_bytes
    return _mix_bits(np.add.reduceat(_mix_bits(bigrams), word_starts))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> 29


def _is_repeat(values: np.ndarray) -> np.ndarray:
    is_repeat = np.ones(len(values), bool)
    is_repeat[np.unique(values, return_index=True)[1]] = False
    return is_repeat


def _category_fractions(
    sizes: np.ndarray, categories: np.ndarray, num_categories: int
) -> np.ndarray:
    """Return the fraction of elements in each category, for consecutive segments of the given ``sizes``."""
    bin_ids = np.repeat(np.arange(len(sizes)) * num_categories, sizes) + categories
    return (
        np.bincount(bin_ids, minlength=len(sizes) * num_categories).reshape(
            -1, num_categories
        )
        / np.maximum(sizes, 1)[:, None]
    )

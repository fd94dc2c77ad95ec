"""Conversions between Arrow batches and flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_block_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the byte count of each string."""
    return np.frombuffer(_concat_texts(texts).as_buffer(), np.uint8), byte_lengths(
        texts
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the code point count of each string."""
    points = np.frombuffer(_concat_texts(texts).as_py().encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split strings on ASCII whitespace. Return the flattened words and the word count of each string."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_lengths(word_lists)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``. Return the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    block_bytes: int,
    *texts: Column,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` as an Arrow UDF to the ``texts`` columns followed by the ``beside`` columns.

    Rows are processed in blocks of about ``block_bytes`` to bound memory use. An oversized row gets its own block
    and is never split. Null text becomes the empty string, and invalid UTF-8 becomes the replacement character.
    """
    num_text_cols = len(texts)

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        args = [
            *(column.cast(pa.string()) for column in columns[:num_text_cols]),
            *columns[num_text_cols:],
        ]
        blocks = iter_block_slices(
            sum(map(byte_lengths, columns[:num_text_cols])), block_bytes
        )
        results = pa.concat_arrays(
            [func(*(arg[block] for arg in args)) for block in blocks]
        )
        release_memory()
        return results

    return F.arrow_udf(apply_in_blocks, result_type)(*map(valid_text, texts), *beside)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # This also trims the heap shared by NumPy and the tokenizers.
    pa.system_memory_pool().release_unused()


def with_memory_release(step: BatchStep) -> BatchStep:
    """Wrap a ``mapInArrow`` function to call ``release_memory`` after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return wrapper


def valid_text(text: Column) -> Column:
    """Sanitize ``text`` for Arrow by replacing invalid UTF-8 and converting null to the empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def _concat_texts(texts: pa.Array) -> pa.Scalar:
    return pc.binary_join(to_list_array(texts, np.array([len(texts)])), "")[0]

"""Tokenization of documents into pieces of token ids, using a public pretrained tokenizer."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftledger.llm import arrays
from shiftledger.llm.corpus import tokenizer_file

Encoded = tuple[np.ndarray, np.ndarray]

_BLOCK_BYTES = 32 * 2**20
_WORD_BATCH_SIZE = 2**17
# Latin-1 letters, which are safe to lowercase before normalisation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = f" Élan,  THE\tcat's\n\nreal.. Tokenisation?! 42 {_LETTERS}"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Each piece has a ``doc_id``, a ``piece`` index, a ``start`` offset within the document, a ``length``, and
    ``ids`` packed as little-endian uint32. The tokenizer is loaded from a ``tokenizers`` library file and shipped
    with the tasks; it defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    A null or empty text encodes to just ``end_id``, and texts are never truncated. Duplicate rows and rows with null
    ids each produce their own pieces. Other columns are ignored. Empty input returns an empty result.
    """
    definition = Path(tokenizer_path or tokenizer_file("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), arrays.valid_text(F.col("text")).alias("text")
    )
    encode = partial(
        _tokenize_batches, definition=definition, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(
        arrays.with_memory_release(encode),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    probe = pa.array([_PROBE_TEXT])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_encode_by_word = np.array_equal(
        next(_encode_by_word(tokenizer, probe))[0],
        next(_encode_by_text(tokenizer, probe))[0],
    )
    encode = _encode_by_word if can_encode_by_word else _encode_by_text
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        row_offset = 0
        for block in arrays.iter_block_slices(arrays.byte_lengths(texts), _BLOCK_BYTES):
            for ids, counts in encode(tokenizer, texts[block]):
                terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(counts)),
                    terminated_ids,
                    counts + 1,
                    capacity,
                )
                row_offset += len(counts)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_idx = arrays.lengths_to_segment_ids(piece_counts)
    piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(arrays.lengths_to_offsets(4 * lengths).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoded]:
    """Yield the concatenated token ids and per-text token counts for each block of texts."""
    for block in arrays.iter_block_slices(arrays.byte_lengths(texts), _WORD_BATCH_SIZE):
        ids = [
            np.array(tokenizer.encode(text, add_special_tokens=False).ids, "u4")
            for text in texts[block].to_pylist()
        ]
        yield np.concatenate(ids), np.array(list(map(len, ids)))


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoded]:
    """Encode like ``_encode_by_text``, for tokenizers that lowercase, drop whitespace and split off punctuation.

    These encode a word independently of its context, so each distinct word is encoded once, at a tenth of the cost.
    """
    words, word_counts = arrays.split_words(texts)
    words, word_idx = arrays.distinct(words)
    ids, tokens_per_word = _encode_words(tokenizer, words)
    token_offsets = arrays.lengths_to_offsets(tokens_per_word)
    word_offsets = arrays.lengths_to_offsets(word_counts)
    for block in arrays.iter_block_slices(word_counts, _WORD_BATCH_SIZE):
        block_word_idx = word_idx[word_offsets[block.start] : word_offsets[block.stop]]
        lengths = tokens_per_word[block_word_idx]
        tokens_per_text = np.diff(
            arrays.lengths_to_offsets(lengths)[
                arrays.lengths_to_offsets(word_counts[block])
            ]
        )
        yield ids[
            arrays.concat_ranges(token_offsets[block_word_idx], lengths)
        ], tokens_per_text


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Encoded:
    """Return the concatenated token ids and per-word token counts.

    Letters followed only by punctuation are lowercased and encoded separately from it, so far more parts deduplicate.
    """
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
    prefixes = pc.if_else(
        is_splittable, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), words
    )
    parts, part_idx = arrays.distinct(
        pa.concat_arrays([prefixes, pc.if_else(is_splittable, suffixes, "")])
    )

    ids, ends = array("I"), array("q", [0])
    for encoded in _encode_word_parts(tokenizer, parts):
        ids.fromlist(encoded)
        ends.append(len(ids))
    offsets = np.asarray(ends)
    part_pairs = part_idx.reshape(2, -1).T
    lengths = np.diff(offsets)[part_pairs]
    return np.asarray(ids)[
        arrays.concat_ranges(offsets[part_pairs.ravel()], lengths.ravel())
    ], lengths.sum(axis=1)


def _encode_word_parts(tokenizer: Tokenizer, parts: pa.Array) -> Iterator[list[int]]:
    """Yield the token ids of each word part.

    Parts with only lowercase letters need no normalisation or splitting, so they are mapped to the model's alphabet
    and passed to it directly.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    char_map = (
        {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
        }
        if pre_tokenizer
        else {}
    )
    for start in range(0, len(parts), _WORD_BATCH_SIZE):
        batch = parts[start : start + _WORD_BATCH_SIZE]
        suffix_lengths = arrays.byte_lengths(pc.utf8_ltrim(batch, _LETTERS)).tolist()
        for part, suffix_length in zip(
            batch.to_numpy(zero_copy_only=False), suffix_lengths
        ):
            if suffix_length:
                yield tokenizer.encode(part, add_special_tokens=False).ids
            else:
                yield [token.id for token in tokenize(part.translate(char_map))]

"""Deobfuscate leetspeak, inserted separators and repeated characters using noisy-channel decoding.

The channel model builds a lattice of weighted arcs that keep each observed character, replace it with a lookalike
letter, or delete it. A character n-gram language model trained on the whole corpus scores each candidate, and the
Viterbi algorithm finds the path with the lowest combined cost. Costs are in nats.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm import arrays

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "*": "aeiou",
}
# Characters commonly inserted between the letters of a word.
SEPARATORS = " *,-./_~"

_LOOKALIKE_COST, _SPACER_COST = 2.0, 1.5
# Between single characters a separator is rarely a word boundary, so deleting it is cheaper than keeping it.
_SPELT_OUT_COST, _SPELT_BORDER_COST = 0.1, 4.0
# Double letters are common, but very few words have the same letter three times in a row.
_DOUBLED_COST, _STRETCHED_COST = 8.0, 0.3

# The model predicts each symbol from the previous three in the word. The 32 symbols are a word boundary, a to z,
# one digit class, and four classes for all other letters.
_ORDER, _SYMBOLS, _BORDER, _DIGIT = 4, 32, 0, 27
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)

_SPAN_CHARS = 200
_LATTICE_CHARS = 100_000
BLOCK_BYTES = 4 * 2**20


def _char_to_symbol(char: str) -> int:
    if char in string.ascii_letters:
        return string.ascii_lowercase.index(char.lower()) + 1
    if char.isalpha():
        return _DIGIT + 1 + ord(char.lower()[0]) % 4
    return _DIGIT if char.isdigit() else _BORDER


_CODE_POINT_TO_SYMBOL = np.array(
    [_char_to_symbol(chr(point)) for point in range(2**16)], np.uint8
)
_IS_SEPARATOR = np.array([chr(point) in SEPARATORS for point in range(128)])
_LOOKALIKE_TABLE = np.array(
    [
        list(LOOKALIKES.get(chr(point), "").encode().ljust(5, b"\0"))
        for point in range(128)
    ]
)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model. ``costs`` holds the negative log probability of each symbol given each context."""

    costs: np.ndarray

    def restore(self, text: Column) -> Column:
        """Return the most likely decoding of ``text``, lowercased and single-spaced. Null becomes an empty string."""

        def restore_block(texts: pa.Array) -> pa.Array:
            decoded_spans, span_indices, span_counts = self.read(texts)
            return pc.binary_join(
                arrays.to_list_array(decoded_spans.take(span_indices), span_counts), " "
            )

        return arrays.map_texts(restore_block, "string", BLOCK_BYTES, text)

    def read(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the decoded distinct spans, each span's index into them, and the span count per text."""
        spans, span_counts = _spans(pc.utf8_lower(texts))
        unique_spans, span_indices = arrays.distinct(spans)
        blocks = arrays.iter_block_slices(
            arrays.byte_lengths(unique_spans), _LATTICE_CHARS
        )
        return (
            pa.concat_arrays(
                [
                    unique_spans[:0],
                    *(self._decode(unique_spans[block]) for block in blocks),
                ]
            ),
            span_indices,
            span_counts,
        )

    def _decode(self, spans: pa.Array) -> pa.Array:
        points, lengths = arrays.code_points(
            pc.binary_join_element_wise(spans, "\n", "")
        )
        arc_labels, costs = build_channel_arcs(points, lengths)
        # Split spans far longer than any word into chunks to bound the number of decoding steps.
        span_position = np.arange(len(points)) - np.repeat(
            arrays.lengths_to_offsets(lengths)[:-1], lengths
        )
        starts = np.flatnonzero(span_position % _SPAN_CHARS == 0)
        sizes = np.diff(starts, append=len(points))
        is_ambiguous = np.logical_or.reduceat(
            np.isfinite(costs[1:]).any(axis=0), starts
        )
        decoded = arc_labels[
            self.viterbi(arc_labels, costs, starts[is_ambiguous], sizes[is_ambiguous]),
            np.arange(len(points)),
        ]
        return pc.split_pattern(
            decoded[decoded >= 0].astype("<u4").tobytes().decode("utf-32-le"), "\n"
        ).values[:-1]

    def viterbi(
        self,
        arc_labels: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the arc at each position of each chunk's lowest-cost path, and arc 0 outside the chunks.

        All chunks are decoded in lockstep. Only the best path for each position and context is extended.
        """
        chunk = np.arange(len(starts))
        context = np.zeros_like(starts)
        path_cost = np.zeros(len(starts))
        backpointers = []
        for step in range(sizes.max(initial=0)):
            active = np.flatnonzero(sizes[chunk] > step)
            path, arc = np.nonzero(
                np.isfinite(costs[:, starts[chunk[active]] + step]).T
            )
            parent = active[path]
            chunk = chunk[parent]
            prev_context = context[parent]
            position = starts[chunk] + step
            point = arc_labels[arc, position]
            symbol = _CODE_POINT_TO_SYMBOL.take(point, mode="clip")
            ngram = prev_context * _SYMBOLS + symbol
            path_cost = (
                path_cost[parent]
                + costs[arc, position]
                + np.where(point < 0, 0, self.costs[ngram])
            )
            context = np.where(
                point < 0,
                prev_context,
                np.where(symbol == _BORDER, 0, ngram % _NUM_CONTEXTS),
            )

            state = chunk * _NUM_CONTEXTS + context
            ranked = np.lexsort((path_cost, state))
            best = ranked[np.diff(state[ranked], prepend=-1) != 0]
            chunk = chunk[best]
            context = context[best]
            path_cost = path_cost[best]
            finished = np.flatnonzero(sizes[chunk] == step + 1)
            finished = finished[np.lexsort((path_cost[finished], chunk[finished]))]
            backpointers.append(
                (
                    parent[best],
                    position[best],
                    arc[best],
                    finished[np.diff(chunk[finished], prepend=-1) != 0],
                )
            )

        best_arcs = np.zeros(arc_labels.shape[1], np.int64)
        paths = np.zeros(0, np.int64)
        for parent, position, arc, best_finished in reversed(backpointers):
            paths = np.concatenate([paths, best_finished])
            best_arcs[position[paths]] = arc[paths]
            paths = parent[paths]
        return best_arcs


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character n-gram model on the full texts, smoothed with Witten-Bell interpolation.

    Counts are pre-aggregated per task, and at most 32^4 totals are collected. An empty corpus gives a uniform model.
    """
    texts = docs.select(arrays.valid_text(F.col("text")).alias("text"))
    totals = (
        texts.mapInArrow(_count_ngrams, "gram long, count long")
        .groupBy("gram")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()

    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for context_length in range(_ORDER):
        ngram_counts = counts.reshape(-1, _SYMBOLS**context_length, _SYMBOLS).sum(
            axis=0
        )
        num_types = np.maximum(np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1)
        probs = (ngram_counts + num_types * np.resize(probs, ngram_counts.shape)) / (
            ngram_counts.sum(axis=1, keepdims=True) + num_types
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    # Consecutive boundary characters count as a single boundary.
    costs[_BORDER] = 0
    return CharacterModel(costs)


def build_channel_arcs(
    points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output code point (-1 for deletion) and cost per arc and position of newline-terminated spans.

    Arc 0 keeps the character, arc 1 deletes it and the rest are substitutions. Inapplicable arcs have infinite cost.
    """
    symbols = _CODE_POINT_TO_SYMBOL.take(points, mode="clip")
    substitutions = _LOOKALIKE_TABLE.T.astype(np.int32).take(
        points, axis=1, mode="clip"
    )
    is_letter = (symbols != _BORDER) & (symbols != _DIGIT)
    is_lookalike = substitutions[0] > 0
    is_separator = _IS_SEPARATOR.take(points, mode="clip")
    # Spans without letters, such as numbers and divider lines, are not obfuscated words.
    span_has_letter = np.repeat(
        np.logical_or.reduceat(is_letter, arrays.lengths_to_offsets(lengths)[:-1]),
        lengths,
    )
    is_word_char = (is_letter | is_lookalike) & ~is_separator & span_has_letter
    is_infix = is_separator & np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
    is_repeat = is_word_char & (points == np.roll(points, 1))

    costs = np.full((2 + len(substitutions), len(points)), np.inf, np.float32)
    costs[0] = 0
    costs[
        1,
        is_separator & (np.roll(is_word_char, -1) | (np.roll(points, -1) == ord(" "))),
    ] = _SPACER_COST
    costs[:2, is_infix & ~np.roll(is_word_char, 2) & ~np.roll(is_word_char, -2)] = [
        [_SPELT_BORDER_COST],
        [_SPELT_OUT_COST],
    ]
    costs[1, is_repeat] = _DOUBLED_COST
    costs[1, is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        _STRETCHED_COST
    )
    costs[2:][(substitutions > 0) & (is_word_char | is_infix)] = _LOOKALIKE_COST
    return (
        np.vstack(
            [points.astype(np.int32), np.full(len(points), -1, np.int32), substitutions]
        ),
        costs,
    )


def _spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping each run of three or more single characters as one space-separated span."""
    words, word_counts = arrays.split_words(texts)
    is_single_char = pc.utf8_length(pc.ascii_trim(words, "\"'),.:;?!")).to_numpy() <= 1
    offsets = arrays.lengths_to_offsets(word_counts)
    continues_run = np.zeros(len(words) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    )
    spans = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), " "
    )
    return spans, np.diff(np.searchsorted(starts, offsets))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for texts in (batch["text"].cast(pa.string()) for batch in batches):
        for block in arrays.iter_block_slices(
            arrays.byte_lengths(texts), _LATTICE_CHARS
        ):
            points, _ = arrays.code_points(
                pc.binary_join_element_wise(texts[block], "\n", "")
            )
            symbols = _CODE_POINT_TO_SYMBOL.take(points, mode="clip")
            ngrams, in_word = symbols.astype(np.int32), True
            for lag in range(1, _ORDER):
                prev_symbols = np.roll(symbols, lag) * in_word
                ngrams += prev_symbols * np.int32(_SYMBOLS**lag)
                in_word = prev_symbols != _BORDER
            np.add.at(counts, ngrams, 1)
    counts[_BORDER] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})

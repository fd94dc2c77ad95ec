"""Lattices of all segmentations of words into vocabulary pieces, with a batched forward-backward algorithm."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from shiftledger.llm import arrays

# Long words are segmented in chunks of this many bytes. Combined with a per-byte scaling factor that is removed at
# the end, this keeps probability sums within floating-point range without working in log space.
_STRETCH_BYTES, _GAIN = 64, 1000.0


class Vocabulary:
    """A trie of byte pieces, where node ``n + 1`` is reached by the edge ``edges[n] = 256 * parent + byte``.

    Any missing single-byte pieces are added, so every text has a segmentation.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(256 * node + byte, len(children) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(list(children))
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a tiktoken rank file, where each line starts with a base64-encoded piece."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )


class Lattice:
    """A segmentation lattice for non-empty words, with a node per byte boundary and an arc per matching piece."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, lengths = arrays.utf8_bytes(words)
        self._stretches = -(-lengths // _STRETCH_BYTES)
        word_ids = arrays.lengths_to_segment_ids(self._stretches)
        chunk_pos = arrays.concat_ranges(np.zeros_like(lengths), self._stretches)
        self._sizes = np.minimum(
            lengths[word_ids] - chunk_pos * _STRETCH_BYTES, _STRETCH_BYTES
        )
        self._origins = arrays.lengths_to_offsets(self._sizes + 1)[:-1]
        self._ends = self._origins + self._sizes
        # The byte following each node. A chunk's final node gets a sentinel that matches no trie edge.
        next_bytes = np.insert(data.astype(np.int64), np.cumsum(self._sizes), -(2**62))

        # Group arcs by start offset and then by length, so node indices within a group are unique.
        self._arcs = []
        for offset in range(self._sizes.max()):
            start_nodes = self._origins[self._sizes > offset] + offset
            trie_nodes = 0
            length = 0
            while len(start_nodes):
                trie_nodes = (
                    vocabulary.edges.get_indexer(
                        256 * trie_nodes + next_bytes[start_nodes + length]
                    )
                    + 1
                )
                matched_idx = np.flatnonzero(trie_nodes)
                start_nodes = start_nodes[matched_idx]
                trie_nodes = trie_nodes[matched_idx]
                length = length + 1
                piece_ids = vocabulary.piece_at[trie_nodes]
                terminal_idx = np.flatnonzero(piece_ids >= 0)
                self._arcs.append(
                    (start_nodes[terminal_idx], length, piece_ids[terminal_idx])
                )

    def log_likelihoods(self, piece_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each column of ``piece_probs``."""
        chunk_log_probs = (
            np.log(self._forward(piece_probs)[self._ends])
            - np.log(_GAIN) * self._sizes[:, None]
        )
        return np.add.reduceat(
            chunk_log_probs, arrays.lengths_to_offsets(self._stretches)[:-1]
        )

    def expected_uses(
        self, piece_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under ``piece_probs``, weighting words by ``word_counts``."""
        forward = self._forward(piece_probs)
        backward = np.zeros_like(forward)
        expected_counts = np.zeros(len(piece_probs))
        backward[self._ends] = 1
        weights = np.repeat(
            np.repeat(word_counts, self._stretches) / forward[self._ends],
            self._sizes + 1,
        )
        for start_nodes, length, piece_ids in reversed(self._arcs):
            suffix_probs = (
                backward[start_nodes + length] * piece_probs[piece_ids] * _GAIN**length
            )
            backward[start_nodes] += suffix_probs
            np.add.at(
                expected_counts,
                piece_ids,
                forward[start_nodes] * suffix_probs * weights[start_nodes],
            )
        return expected_counts

    def _forward(self, piece_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._ends[-1] + 1, *piece_probs.shape[1:]))
        forward[self._origins] = 1
        for start_nodes, length, piece_ids in self._arcs:
            prefix_probs = (
                forward.take(start_nodes, axis=0)
                * piece_probs.take(piece_ids, axis=0)
                * _GAIN**length
            )
            forward[start_nodes + length] = (
                forward.take(start_nodes + length, axis=0) + prefix_probs
            )
        return forward

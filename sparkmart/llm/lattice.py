"""Subword segmentation lattices over a fixed vocabulary, with the forward algorithm in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkmart.llm.arrays import lengths_to_offsets, expand_ranges

WORD_START = b" "
# Text without whitespace is scored in parts of at most this many bytes to bound the number of
# steps. This only excludes segmentations in which a piece spans a part boundary.
MAX_PART_BYTES = 1024
_END_BYTE = ord("\n")


class PieceTrie(NamedTuple):
    """A byte trie. ``step[state, byte]`` is the next state; 0 means both root and no transition."""

    step: np.ndarray
    piece: np.ndarray

    @property
    def size(self) -> int:
        return int(self.piece.max()) + 1


def build_trie(pieces: Iterable[bytes]) -> PieceTrie:
    """Build a trie of within-word pieces, with byte fallback so that any word can be segmented."""
    valid_pieces = {piece for piece in pieces if piece and _END_BYTE not in piece}
    valid_pieces -= {piece for piece in valid_pieces if WORD_START in piece[1:]}
    pieces = sorted(
        valid_pieces | {bytes([byte]) for byte in range(256) if byte != _END_BYTE}
    )
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece))}
    )
    # Leaf states are numbered last and share one empty row of the transition table.
    states = {
        text: state for state, text in enumerate(dict.fromkeys(prefixes + pieces))
    }
    transitions = np.zeros((len(prefixes) + 1, 256), np.min_scalar_type(len(states)))
    for text, state in states.items():
        if text:
            transitions[states[text[:-1]], text[-1]] = state
    state_to_piece = np.full(len(states), -1, np.int32)
    state_to_piece[[states[text] for text in pieces]] = np.arange(len(pieces))
    return PieceTrie(transitions, state_to_piece)


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte positions and edges are pieces."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        prefixed_words = pc.binary_join_element_wise(
            WORD_START, words.cast(pa.binary()), b""
        )
        word_lens = pc.binary_length(prefixed_words).to_numpy()
        part_counts = -(-word_lens // MAX_PART_BYTES)
        self._word_parts = lengths_to_offsets(part_counts)
        part_offsets = (
            expand_ranges(np.zeros_like(part_counts), part_counts) * MAX_PART_BYTES
        )
        self._lengths = np.minimum(
            np.repeat(word_lens, part_counts) - part_offsets, MAX_PART_BYTES
        )
        text_bytes = np.frombuffer(
            prefixed_words.buffers()[2], np.uint8, word_lens.sum()
        )
        self._data = np.insert(text_bytes, np.cumsum(self._lengths), _END_BYTE)
        self._starts = lengths_to_offsets(self._lengths + 1)[:-1]
        self._ends = self._starts + self._lengths
        self._trie = trie

    def _edges(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of edges as (sources, targets, pieces) in topological order."""
        transitions, state_to_piece = self._trie
        frontier = self._starts
        while len(frontier):
            sources = frontier
            states = np.zeros(len(frontier), transitions.dtype)
            length = 0
            while len(sources):
                states = transitions[
                    np.minimum(states, len(transitions) - 1),
                    self._data[sources + length],
                ]
                active = np.flatnonzero(states)
                sources = sources[active]
                states = states[active]
                length = length + 1
                pieces = state_to_piece[states]
                matches = np.flatnonzero(pieces >= 0)
                yield sources[matches], sources[matches] + length, pieces[matches]
            frontier = frontier[self._data[frontier + 1] != _END_BYTE] + 1

    def _sum_paths(
        self, start_nodes: np.ndarray, edges: Iterable, log_probs: np.ndarray
    ) -> np.ndarray:
        log_mass = np.full(
            (len(self._data), *log_probs.shape[1:]), -np.inf, log_probs.dtype
        )
        log_mass[start_nodes] = 0
        for sources, targets, pieces in edges:
            incoming = log_mass.take(sources, axis=0) + log_probs.take(pieces, axis=0)
            log_mass[targets] = np.logaddexp(log_mass.take(targets, axis=0), incoming)
        return log_mass

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute (words, models) log-likelihoods from ``log_probs`` of shape (pieces, models)."""
        forward = self._sum_paths(self._starts, self._edges(), log_probs)
        return np.add.reduceat(
            forward[self._ends], self._word_parts[:-1], dtype=np.float64
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model using the forward-backward algorithm."""
        edges = list(self._edges())
        forward = self._sum_paths(self._starts, edges, log_probs)
        reversed_edges = (
            (targets, sources, pieces) for sources, targets, pieces in reversed(edges)
        )
        backward = self._sum_paths(self._ends, reversed_edges, log_probs)
        log_weights = (
            np.repeat(np.log(word_counts), np.diff(self._word_parts))
            - forward[self._ends]
        )
        forward += np.repeat(log_weights, self._lengths + 1)
        sources, targets, pieces = map(np.concatenate, zip(*edges))
        edge_counts = np.exp(forward[sources] + log_probs[pieces] + backward[targets])
        return np.bincount(pieces, edge_counts, len(log_probs))

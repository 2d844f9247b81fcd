"""Forward-backward sums over all segmentations of words into vocabulary pieces.

Each lattice edge is one occurrence of a piece. A position that no piece spans is a boundary in
every segmentation, so the sum factorises over the segments between such boundaries. All segments
are processed together, one byte per step.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stationlake.llm.arrays import (
    binary_array,
    byte_view,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    slice_column,
)
from stationlake.llm.transducer import Transducer

# Words with more bytes than this are split into chunks to bound a lattice's steps and memory.
MAX_WORD_LENGTH = 1024


class Lattice:
    """Segmentation lattice for a batch of words. The vocabulary must contain every single byte."""

    def __init__(self, words: pa.Array, vocabulary: Transducer):
        data, self._offsets = byte_view(words)
        self._starts, self._ends, self.pieces = vocabulary.occurrences(
            data, self._offsets
        )
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, self._starts + 1, self._ends)
        self._is_cut = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))

    @property
    def words(self) -> np.ndarray:
        """The word index of each edge."""
        return offsets_to_row_indices(self._offsets)[self._starts]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood from edge log probabilities, one column per model."""
        _, log_sums = _forward_pass(self._starts, self._ends, self._is_cut, log_probs)
        cuts = np.flatnonzero(self._is_cut)[1:]
        totals = np.zeros((len(self._offsets) - 1, log_probs.shape[1]))
        np.add.at(
            totals, offsets_to_row_indices(self._offsets)[cuts - 1], log_sums[cuts]
        )
        return totals

    def posteriors(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability, given the edge log probabilities."""
        size = len(self._is_cut) - 1
        alpha, log_sums = _forward_pass(
            self._starts, self._ends, self._is_cut, log_probs
        )
        beta, _ = _forward_pass(
            size - self._ends, size - self._starts, self._is_cut[::-1], log_probs
        )
        cuts = np.flatnonzero(self._is_cut)
        return np.exp(
            alpha + log_probs + beta - log_sums[cuts[np.searchsorted(cuts, self._ends)]]
        )


def build_lattices(
    words: pa.Array, vocabulary: Transducer, batch_bytes: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield ``(row indices, lattice)`` for the words, in batches of about ``batch_bytes`` bytes."""
    data, offsets = byte_view(words)
    counts = -(-np.diff(offsets) // MAX_WORD_LENGTH)
    rows = np.repeat(np.arange(len(words)), counts)
    starts = (
        offsets[rows] + concat_ranges(np.zeros_like(counts), counts) * MAX_WORD_LENGTH
    )
    chunks = binary_array(data, np.append(starts, len(data)))
    return (
        (rows[batch], Lattice(chunks[batch], vocabulary))
        for batch in slice_column(chunks, batch_bytes)
    )


def _forward_pass(
    starts: np.ndarray, ends: np.ndarray, is_cut: np.ndarray, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum over paths from the previous boundary to each edge and each position."""
    positions = np.arange(len(is_cut))
    depths = ends - np.maximum.accumulate(positions * is_cut)[starts]
    # No edge ends at position 0, so its sum stays log(1) and can initialise every segment.
    sources = np.where(is_cut[starts], 0, starts)
    log_sums = np.zeros((len(positions), *log_probs.shape[1:]))

    order = np.argsort(depths * len(positions) + ends)
    edge_offsets = run_offsets(ends[order])
    first_edges = order[edge_offsets[:-1]]
    sorted_sources = sources[order]
    log_probs = log_probs[order]
    targets = ends[first_edges]
    for lo, hi in pairwise(run_offsets(depths[first_edges]).tolist()):
        edges = slice(edge_offsets[lo], edge_offsets[hi])
        path_scores = log_sums[sorted_sources[edges]] + log_probs[edges]
        log_sums[targets[lo:hi]] = np.logaddexp.reduceat(
            path_scores, edge_offsets[lo:hi] - edges.start
        )
    return log_sums[sources], log_sums

"""Split texts into overlapping passages by minimizer so that identical byte windows can be grouped.

A window's anchor (its minimizer) is the smallest hash among its substrings of a fixed, shorter
length. Identical windows have the same anchor regardless of position, and adjacent windows usually
share one. A passage is a run of windows with the same anchor, and every window belongs to exactly
one passage.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationlake.llm.arrays import byte_view, concat_ranges, run_offsets, mix_hash64

# Number of windows hashed per chunk, chosen so that the hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# Periodic text can keep the same anchor indefinitely, so runs are split after this many windows.
_MAX_RUN_LENGTH = 512


class Passages(NamedTuple):
    """Parallel arrays with each passage's anchor, source row index and byte span in the text."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # Whether the anchor may repeat within the passage. Only then can it contain duplicate windows.
    echoes: np.ndarray


def split_passages(texts: pa.Array, window_size: int, anchor_length: int) -> Passages:
    """Split each text into passages. Null texts and texts shorter than a window produce none."""
    data, offsets = byte_view(texts)
    change_points, anchors, may_repeat = _find_anchor_changes(
        data, window_size, anchor_length
    )
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, stops]))
    row_indices = np.searchsorted(offsets[1:-1], boundaries[:-1], "right")
    # Exclude windows that cross into the next text.
    window_counts = np.diff(boundaries) * (boundaries[:-1] < stops[row_indices])

    passage_counts = -(-window_counts // _MAX_RUN_LENGTH)
    run_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    offsets_in_run = (
        concat_ranges(np.zeros_like(passage_counts), passage_counts) * _MAX_RUN_LENGTH
    )
    starts = boundaries[run_indices] + offsets_in_run
    anchor_indices = np.searchsorted(change_points, starts, "right") - 1
    return Passages(
        anchors=anchors[anchor_indices].view(np.int64),
        rows=row_indices[run_indices],
        starts=(starts - offsets[row_indices[run_indices]]).astype(np.int32),
        lengths=(
            np.minimum(window_counts[run_indices] - offsets_in_run, _MAX_RUN_LENGTH)
            + window_size
            - 1
        ).astype(np.int32),
        echoes=may_repeat[anchor_indices],
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the positions where the anchor changes, the new anchors, and whether each repeats."""
    chunk_results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + window_size - 1].astype(np.uint64)
        hashes = mix_hash64(_rolling_reduce(chunk, anchor_length, _combine_hashes))
        minima = _rolling_reduce(hashes, window_size - anchor_length + 1, np.minimum)
        run_starts = run_offsets(minima)[:-1]
        is_repeat = hashes[window_size - anchor_length :] == minima
        is_repeat[run_starts[1:]] = False
        chunk_results.append(
            (
                start + run_starts,
                minima[run_starts],
                np.logical_or.reduceat(is_repeat, run_starts),
            )
        )
    positions, anchors, may_repeat = map(np.concatenate, zip(*chunk_results))
    run_starts = run_offsets(anchors)[:-1]
    return (
        positions[run_starts],
        anchors[run_starts],
        np.logical_or.reduceat(may_repeat, run_starts),
    )


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the width in each pass."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (first >> 29)) * np.uint64(0x9E3779B97F4A7C15) + second

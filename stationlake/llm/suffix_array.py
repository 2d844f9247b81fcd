"""Suffix arrays by two-stage sorting (Itoh and Tanaka, 1999), and longest common prefixes (LCP)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationlake.llm.arrays import run_offsets


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of non-empty ``data``, sorted by at least ``depth`` leading bytes.

    Only S-type suffixes, which are smaller than their successors, are sorted directly. The rest
    are placed by induced sorting: among suffixes with the same first byte, they follow the order
    of their successors, so one ascending scan over the first-byte buckets is enough.
    """
    run_bounds = run_offsets(data)
    run_bytes = data[run_bounds[:-1]]
    is_s_type = np.repeat(
        np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(run_bounds)
    )
    # Reverse so that a zero-padded suffix sorts before a longer one that continues with zeros.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    sort_keys = _get_prefixes(data, s_suffixes, depth).view(f"S{depth}").ravel()
    s_buckets = _bucket_by_first_byte(
        data, s_suffixes[np.argsort(sort_keys, kind="stable")]
    )

    empty = s_suffixes[:0]
    induced = {
        byte: [empty] for byte in np.flatnonzero(np.bincount(run_bytes)).tolist()
    }
    induced[int(data[-1])].append(np.array([len(data) - 1]))
    # Index -1 is a sentinel that precedes the first suffix and is lower than any byte.
    byte_at = np.append(data.astype(np.int16), -1)
    buckets = []
    for byte, pending in induced.items():
        layers = [np.concatenate(pending)]
        while len(predecessors := layers[-1] - 1):
            layers.append(predecessors[byte_at[predecessors] == byte])
        buckets.append(np.concatenate([*layers, s_buckets.get(byte, empty)]))
        predecessors = buckets[-1] - 1
        for higher_byte, suffixes in _bucket_by_first_byte(
            data, predecessors[byte_at[predecessors] > byte]
        ).items():
            induced[higher_byte].append(suffixes)
    return np.concatenate(buckets)


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each pair of adjacent ``suffixes``, capped at ``depth`` bytes."""
    prefixes = _get_prefixes(data, suffixes, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return np.minimum(lcp_lengths, len(data) - np.maximum(suffixes[1:], suffixes[:-1]))


def _get_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)[suffixes]


def _bucket_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> dict[int, np.ndarray]:
    """Group suffixes by first byte, preserving their order within each bucket."""
    suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
    bounds = run_offsets(data[suffixes]).tolist()
    return {
        int(data[suffixes[start]]): suffixes[start:end]
        for start, end in zip(bounds, bounds[1:])
    }

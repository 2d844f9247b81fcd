"""SetSketch: a sketch of a few hundred bytes for estimating the similarity of two sets.

Based on Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021. Each element
draws an exponential variate per register, and each register stores the truncated logarithm of the
minimum. Sketches are merged by element-wise maximum, and the fraction of equal registers in two
sketches approximates the Jaccard similarity of their sets.
"""

import numpy as np

from stationlake.llm.arrays import offsets_to_row_indices, run_offsets, mix_hash64

REGISTERS = 256

# With this base and rate, a one-byte register supports cardinalities from 1 to 100 million.
_BASE = 1.12
_RATE = 20.0
# The SplitMix64 increment.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set gives all zeros.

    Each element generates its variates in ascending order, with exponential spacings, and stops
    early once it can no longer lower any register's minimum.
    """
    minima = np.full((len(offsets) - 1, REGISTERS), np.inf)
    set_indices = offsets_to_row_indices(offsets)
    last_variates = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 4, dtype=np.uint64
        )[:, None]
        bits = mix_hash64(elements + draw_indices * _STRIDE)
        spacings = -np.log(((bits >> 11) + 1) * 2.0**-53) / (_RATE * REGISTERS)
        variates = last_variates + np.cumsum(spacings, axis=0)
        register_indices = set_indices * REGISTERS + (bits & (REGISTERS - 1)).view(
            np.int64
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), variates.ravel())

        set_offsets = run_offsets(set_indices)
        is_active = variates[-1] < np.repeat(
            minima[set_indices[set_offsets[:-1]]].max(axis=1), np.diff(set_offsets)
        )
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_variates = variates[-1][is_active]
        num_draws += len(draw_indices)
    return np.clip(np.floor(1 - np.log(minima) / np.log(_BASE)), 0, 255).astype(
        np.uint8
    )


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty set to each other set by maximum likelihood.

    The joint likelihood uses the counts of greater, smaller and equal registers and the set sizes.
    It is maximised by grid search, in steps of 1% of the highest similarity the sizes allow.
    """
    size_fraction = (size / (size + other_sizes))[:, None]
    other_fraction = 1 - size_fraction
    grid = np.minimum(
        size_fraction / other_fraction, other_fraction / size_fraction
    ) * np.linspace(0, 1, 101)

    def prob_register_greater(difference: np.ndarray) -> np.ndarray:
        return -np.log1p(-difference * (_BASE - 1) / _BASE) / np.log(_BASE)

    def log_likelihood_term(outcomes: np.ndarray, prob: np.ndarray) -> np.ndarray:
        return outcomes.sum(axis=1, keepdims=True) * np.log(np.maximum(prob, 1e-300))

    p_greater = prob_register_greater(size_fraction - other_fraction * grid)
    p_less = prob_register_greater(other_fraction - size_fraction * grid)
    log_likelihood = (
        log_likelihood_term(sketch > other_sketches, p_greater)
        + log_likelihood_term(sketch < other_sketches, p_less)
        + log_likelihood_term(sketch == other_sketches, 1 - p_greater - p_less)
    )
    return grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]


def choose_band_width(threshold: float, false_negative_rate: float) -> int:
    """Return the most registers per LSH band that meet the false negative rate at ``threshold``."""
    widths = range(1, REGISTERS + 1)
    valid_widths = (
        width
        for width in widths
        if (1 - threshold**width) ** (REGISTERS // width) <= false_negative_rate
    )
    return max(valid_widths, default=1)

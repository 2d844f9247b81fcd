"""Breakpoint detection on one station's weekly differences from its neighbours.

Uses binary segmentation with refinement: accept the strongest breakpoint, re-estimate each
breakpoint between its adjacent ones, and search the resulting segments. A step is only measured
between adjacent breakpoints, so two nearby shifts do not bias each other's estimates.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum overlapping days per week, before the highest and lowest differences are trimmed.
MIN_DAYS_PER_WEEK = 4

_WEEKS_PER_YEAR = 365.25 / 7
# Variance floor for weekly differences, since readings have a resolution of one tenth.
_MIN_VARIANCE = 0.001


class ShiftCriteria(NamedTuple):
    """Thresholds for detecting a level shift.

    Up to ``window_weeks`` on either side are compared, without crossing another breakpoint. A
    segment must contain at least ``min_weeks`` weeks with data.

    Testing every week requires a high ``min_evidence``, which combines daily highs and lows. Once
    a breakpoint is located, an element counts as shifted at ``min_score`` and ``min_degrees``.
    """

    window_weeks: int = 52
    min_weeks: int = 12
    min_evidence: float = 5.0
    min_score: float = 2.5
    min_degrees: float = 0.5


class Tests(NamedTuple):
    """Step sizes and t-statistics by element, neighbour and position, and evidence by position.

    Values are NaN where there are too few weeks or neighbours to run the test.
    """

    steps: np.ndarray
    scores: np.ndarray
    evidence: np.ndarray


def compute_weekly_differences(
    target: np.ndarray, neighbours: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weeks that overlap any neighbour and their differences for :class:`BreakpointSearch`.

    Each record is a row of day numbers, in any order, followed by one row of values per element.
    A weekly difference is the trimmed mean of the daily ones, so it is robust to a single spike.
    """
    weeks = np.unique(target[0].astype(np.int64) // 7)
    calendar = np.full((len(target) - 1, 1 + len(neighbours), 7, len(weeks)), np.nan)
    for i, record in enumerate([target, *neighbours]):
        week, weekday = np.divmod(record[0].astype(np.int64), 7)
        in_target = np.isin(week, weeks)
        calendar[:, i, weekday[in_target], weeks.searchsorted(week[in_target])] = (
            record[1:, in_target]
        )
    daily_diffs = calendar[:, :1] - calendar[:, 1:]
    day_counts = (~np.isnan(daily_diffs)).sum(axis=2)
    trimmed_sum = (
        np.nansum(daily_diffs, axis=2)
        - np.fmin.reduce(daily_diffs, axis=2)
        - np.fmax.reduce(daily_diffs, axis=2)
    )
    has_min_days = day_counts >= MIN_DAYS_PER_WEEK
    has_overlap = has_min_days.any(axis=(0, 1))
    return (
        weeks[has_overlap],
        (trimmed_sum / np.where(has_min_days, day_counts - 2, np.nan))[
            ..., has_overlap
        ],
    )


class BreakpointSearch:
    """Find level shifts in ``diffs``, indexed by element, neighbour and week; NaN if missing.

    ``weeks`` must be in ascending order.
    """

    def __init__(self, weeks: np.ndarray, diffs: np.ndarray, criteria: ShiftCriteria):
        self._weeks, self._criteria = weeks, criteria
        self._present = ~np.isnan(diffs)
        self._gaps = np.nan_to_num(diffs)
        # The start index of each segment, followed by the end of the series.
        self._bounds = [0, len(weeks)]
        self._sum_up()

    def is_possible(self) -> bool:
        """Return whether there is enough data to test at least one week."""
        return self._best(0, len(self._weeks))[0] >= 0

    def run(self) -> tuple[np.ndarray, Tests]:
        """Return the breakpoint weeks and their test results."""
        while True:
            evidence, position = max(map(self._best, self._bounds, self._bounds[1:]))
            if evidence < self._criteria.min_evidence:
                break
            self._revise(sorted([*self._bounds, position]))
        while True:
            bounds = np.array(self._bounds)
            tests = self._test(bounds[:-2], bounds[1:-1], bounds[2:])
            evidence = np.nan_to_num(tests.evidence)
            if (evidence >= self._criteria.min_evidence).all():
                return self._weeks[bounds[1:-1]], tests._replace(
                    steps=self._steps(bounds)
                )
            self._revise(np.delete(bounds, 1 + evidence.argmin()).tolist())

    def _revise(self, bounds: list[int]) -> None:
        """Re-estimate each breakpoint between its adjacent ones until a segmentation repeats."""
        self._bounds, seen = bounds, set()
        self._sum_up()
        while tuple(bounds) not in seen:
            seen.add(tuple(bounds))
            for i in range(1, len(bounds) - 1):
                evidence, position = self._best(bounds[i - 1], bounds[i + 1])
                if evidence >= 0:
                    bounds[i] = position
            self._sum_up()

    def _steps(self, bounds: np.ndarray) -> np.ndarray:
        """Return the steps between segment means, trimming edge weeks that may straddle a shift."""
        trim = np.diff(bounds) > 2
        num_weeks, total, _ = (
            self._sums[..., bounds[1:] - trim] - self._sums[..., bounds[:-1] + trim]
        )
        return np.diff(total / np.maximum(num_weeks, 1))

    def _best(self, start: int, stop: int) -> tuple[float, int]:
        """Return the maximum evidence in a segment (-1 if untestable) and its position."""
        evidence = np.nan_to_num(
            self._test(start, np.arange(start, stop), stop).evidence, nan=-1
        )
        return evidence.max(), start + int(evidence.argmax())

    def _test(
        self, start: int | np.ndarray, positions: np.ndarray, stop: int | np.ndarray
    ) -> Tests:
        """Run Welch's t-test per station pair, then take the score a majority of pairs reaches."""
        window_weeks = self._criteria.window_weeks
        weeks = self._weeks
        window_start = np.maximum(
            start, np.searchsorted(weeks, weeks[positions] - window_weeks)
        )
        window_stop = np.minimum(
            stop, np.searchsorted(weeks, weeks[positions] + window_weeks)
        )
        (mean_before, var_before), (mean_after, var_after) = self._level(
            window_start, positions
        ), self._level(positions, window_stop)
        scores = (mean_after - mean_before) / np.sqrt(var_before + var_after)

        sorted_scores = np.sort(scores, axis=1)
        num_pairs = (~np.isnan(scores)).sum(axis=1, keepdims=True)
        lower, upper = (
            np.take_along_axis(sorted_scores, (num_pairs - n) // 2, axis=1)
            for n in (1, 0)
        )
        majority_score = np.where(
            num_pairs >= 2, np.maximum(np.maximum(lower, -upper), 0), 0
        )
        evidence = np.sqrt((majority_score**2).sum(axis=(0, 1)))
        return Tests(
            mean_after - mean_before,
            scores,
            np.where((num_pairs >= 2).any(axis=(0, 1)), evidence, np.nan),
        )

    def _level(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's mean over the given index ranges, and the variance of that mean."""
        num_weeks, total, sum_squares = self._sums[..., stop] - self._sums[..., start]
        num_weeks = np.where(
            num_weeks >= max(self._criteria.min_weeks, 2), num_weeks, np.nan
        )
        variance = np.maximum(
            (sum_squares - total**2 / num_weeks) / (num_weeks - 1), _MIN_VARIANCE
        )
        return total / num_weeks, variance / num_weeks

    def _sum_up(self) -> None:
        deseasonalised = (self._gaps - self._seasons()) * self._present
        terms = np.stack([self._present, deseasonalised, deseasonalised**2])
        self._sums = np.insert(np.cumsum(terms, axis=-1), 0, 0, axis=-1)

    def _seasons(self) -> np.ndarray:
        """Return each pair's annual seasonality, fitted jointly with the current segment means.

        Over a short window, seasonality can be mistaken for a step. Pairs with under two years of
        data get no adjustment, because the two effects cannot be separated.
        """
        angle = 2 * np.pi * self._weeks / _WEEKS_PER_YEAR
        harmonics = np.stack([np.cos(angle), np.sin(angle)])
        present = self._present[:, :, None]

        def sum_by_segment(values: np.ndarray) -> np.ndarray:
            totals = np.add.reduceat(values * present, self._bounds[:-1], axis=-1)
            return np.repeat(totals, np.diff(self._bounds), axis=-1)

        centred = (
            harmonics
            - sum_by_segment(harmonics) / np.maximum(sum_by_segment(np.ones(1)), 1)
        ) * present
        normal_matrix = centred @ centred.swapaxes(-1, -2) + np.eye(2)
        coefficients = np.linalg.solve(normal_matrix, centred @ self._gaps[..., None])
        return (coefficients * harmonics).sum(axis=-2) * (
            present.sum(axis=-1) >= 2 * _WEEKS_PER_YEAR
        )

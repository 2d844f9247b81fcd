"""Two-way fixed effects (unit offsets and period levels) for an unbalanced panel.

The model is ``value = offset[unit] + level[period]``. The number of units is unbounded, so their
offsets are eliminated and never collected to the driver. That leaves one equation per period,
solved by conjugate gradients with one aggregation per iteration. Units that cover the same periods
are collapsed into one weighted row, a coverage pattern, for those iterations.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.sources.scratch import materialise

# Covers every month of the years 1 to 9999. Per-period vectors are held on the driver.
MAX_PERIODS = 120_000

RESIDUAL_TOLERANCE = 1e-13


def fit_period_effects(
    panel_df: DataFrame, unit_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Return the period, ``units``, ``raw_mean`` and least-squares ``level`` per observed period.

    The panel must have one row per unit and integer period. Offsets sum to zero within each
    connected component of units linked by shared periods.
    """
    entry = F.struct(F.col(period_col).alias("period"), F.col(value_col).alias("value"))
    units_df = materialise(
        panel_df.groupBy(unit_col)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.avg(value_col).alias("unit_mean"),
        )
        .drop(unit_col)
    )
    entry_weight = 1 / F.size("entries")
    periods_df = materialise(
        units_df.select(F.inline("entries"), "unit_mean", entry_weight.alias("share"))
        .groupBy("period")
        .agg(
            F.count("*").alias("units"),
            F.avg("value").alias("raw_mean"),
            F.sum(F.col("value") - F.col("unit_mean")).alias("excess"),
            F.sum("share").alias("shares"),
            F.sum(F.col("share") * F.col("unit_mean")).alias("shared_means"),
        )
    )
    period_stats = periods_df.orderBy("period").take(MAX_PERIODS + 1)
    period_to_index = _build_period_indexer([row.period for row in period_stats])

    def to_vector(name: str) -> np.ndarray:
        return np.array([row[name] for row in period_stats], dtype=float)

    patterns_df = materialise(
        units_df.groupBy(F.col("entries.period").alias("periods"))
        .agg(F.count("*").alias("units"))
        .select(F.transform("periods", period_to_index).alias("slots"), "units")
    )
    component_ids = _find_period_components(patterns_df, len(period_stats))
    levels = _solve_period_effects(
        patterns_df, component_ids, to_vector("units"), to_vector("excess")
    )
    # A unit's offset is its mean value minus its mean level. Shift the levels of each component
    # so that its offsets sum to zero.
    period_weights = to_vector("shares")
    levels += _ratio_per_component(
        component_ids,
        to_vector("shared_means") - period_weights * levels,
        period_weights,
    )

    level = _array_literal(levels)[period_to_index(F.col("period"))]
    return periods_df.select(
        F.col("period").alias(period_col), "units", "raw_mean", level.alias("level")
    )


def _build_period_indexer(sorted_periods: list[int]) -> Callable[[Column], Column]:
    """Build a function that maps a period to its index among the periods that have data."""
    first = min(sorted_periods, default=0)
    last = max(sorted_periods, default=0)
    if last - first >= MAX_PERIODS:
        raise ValueError(f"The panel spans more than {MAX_PERIODS} periods")
    indices = _array_literal(np.searchsorted(sorted_periods, range(first, last + 1)))
    return lambda period: indices[period - first].cast("int")


def _solve_period_effects(
    patterns_df: DataFrame,
    component_ids: np.ndarray,
    counts: np.ndarray,
    demeaned_sums: np.ndarray,
) -> np.ndarray:
    """Solve for levels whose per-period sums, demeaned by unit, match those of the values."""

    def weighted_mean(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return F.col("units") * total / F.size("slots")

    def centre_residual(residual: np.ndarray) -> np.ndarray:
        # Residuals sum to zero within a component. Any remainder is rounding error that no level
        # can fit, so remove it.
        return residual - counts * _ratio_per_component(component_ids, residual, counts)

    levels, residual = np.zeros_like(demeaned_sums), centre_residual(demeaned_sums)
    direction = residual / counts
    sq_norm = residual @ direction
    tolerance = RESIDUAL_TOLERANCE**2 * max(sq_norm, counts.sum())
    for _ in range(2 * len(demeaned_sums) + 20):
        if sq_norm <= tolerance:
            return levels
        matvec = counts * direction - _reduce_over_patterns(
            patterns_df, direction, weighted_mean, F.sum
        )
        step_size = sq_norm / (direction @ matvec)
        levels, residual = levels + step_size * direction, centre_residual(
            residual - step_size * matvec
        )
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / counts)
        direction = residual / counts + sq_norm / prev_sq_norm * direction
    raise RuntimeError("The period levels did not converge")


def _ratio_per_component(
    component_ids: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """For each period, return ``sum(numerator) / sum(denominator)`` over its component."""
    return (
        np.bincount(component_ids, numerator)[component_ids]
        / np.bincount(component_ids, denominator)[component_ids]
    )


def _find_period_components(patterns_df: DataFrame, num_periods: int) -> np.ndarray:
    """Label each period with the index of the earliest period connected to it through units."""
    labels = np.arange(num_periods)
    while labels.any():
        min_labels = _reduce_over_patterns(
            patterns_df, labels, F.array_min, F.min
        ).astype(int)
        if (min_labels == labels).all():
            break
        np.minimum.at(labels, labels.copy(), min_labels)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _reduce_over_patterns(
    patterns_df: DataFrame,
    vector: np.ndarray,
    pattern_reducer: Callable[[Column], Column],
    period_reducer: Callable[[str], Column],
) -> np.ndarray:
    """Reduce a vector over each pattern's periods, then aggregate those results by period."""
    entries = _array_literal(vector)
    reduced = pattern_reducer(F.transform("slots", lambda index: entries[index]))
    rows = (
        patterns_df.withColumn("reduced", reduced)
        .select(F.explode("slots").alias("slot"), "reduced")
        .groupBy("slot")
        .agg(period_reducer("reduced").alias("result"))
        .collect()
    )
    result = np.zeros(len(vector))
    result[[row.slot for row in rows]] = [row.result for row in rows]
    return result


def _array_literal(vector: np.ndarray) -> Column:
    """Build an ``array<double>`` constant, passed to Spark as one literal regardless of length."""
    return F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")

"""Significance of the report's correlations, given that a station's days are not independent.

Standard errors use a leave-one-station-out jackknife. Every leave-one-out correlation is derived
from per-station moments, so the archive is read once.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.generators import stack_rows
from stationlake.functions.statistics import correlation_from_moments
from stationlake.operators.normal_equations import (
    cell,
    compute_moments,
    upper_triangle_indices,
)
from stationlake.plans.dependency.report import VARIABLES
from stationlake.plans.preparation.station_days import station_days
from stationlake.sources.scratch import materialise

# The first column is correlated with each of the others.
_COLUMNS = ("tmax", "tmin", "month")
_COLUMN_INDICES = range(len(_COLUMNS))
_UPPER_TRIANGLE_CELLS = upper_triangle_indices(len(_COLUMNS))

# Two-sided 5% critical value of the standard normal distribution.
_CRITICAL_VALUE = 1.96
# Subtracting a station loses too much precision if less than this fraction of a sum of squares remains.
_CANCELLATION_THRESHOLD = 1e-3


def jackknife_correlations(days: DataFrame) -> DataFrame:
    """Correlate the high with the low and with the month, with jackknife standard errors.

    The standard error is null unless every leave-one-out correlation is defined.
    """
    bounds = {f"low_{i}": F.min(name) for i, name in enumerate(_COLUMNS)}
    bounds |= {f"high_{i}": F.max(name) for i, name in enumerate(_COLUMNS)}
    station_moments = materialise(
        compute_moments(days, _COLUMNS, ["station_id"], **bounds)
    )
    pooled = _pool_moments(station_moments)
    leave_one_out = _leave_one_out_moments(station_moments, pooled)

    def build_summary(y: int) -> dict[str, object]:
        moment_cols = cell(0, y), cell(0, 0), cell(y, y)
        overall_corr = correlation_from_moments(
            *(F.lit(pooled[name]) for name in moment_cols)
        )
        replicate_corr = correlation_from_moments(*map(F.col, moment_cols))
        count = F.count("*")
        std_error = F.when(
            F.count(replicate_corr) == count,
            F.sqrt((count - 1) * F.var_pop(replicate_corr)),
        )
        return {
            "x": VARIABLES[_COLUMNS[0]],
            "y": VARIABLES[_COLUMNS[y]],
            "station_count": count,
            "pearson": overall_corr,
            "standard_error": std_error,
            "significant": F.abs(overall_corr) > _CRITICAL_VALUE * std_error,
        }

    return leave_one_out.agg(stack_rows(map(build_summary, _COLUMN_INDICES[1:])))


def _pool_moments(station_moments: DataFrame) -> Row:
    """Merge per-station moments into one row. A constant column's co-moments are exactly 0."""
    row_count = F.col("rows")
    means = station_moments.agg(
        *(
            F.sum(row_count * F.col(f"mean_{i}")) / F.sum(row_count)
            for i in _COLUMN_INDICES
        )
    ).first()
    pooled_means = [
        F.lit(mean or 0.0).alias(f"mean_{i}") for i, mean in enumerate(means)
    ]
    deltas = [F.col(f"mean_{i}") - pooled_means[i] for i in _COLUMN_INDICES]
    has_variance = [F.min(f"low_{i}") < F.max(f"high_{i}") for i in _COLUMN_INDICES]

    def pool_comoment(i: int, j: int) -> Column:
        total = F.sum(F.col(cell(i, j)) + row_count * deltas[i] * deltas[j])
        return (
            F.when(has_variance[i] & has_variance[j], total)
            .otherwise(0.0)
            .alias(cell(i, j))
        )

    comoments = (pool_comoment(i, j) for i, j in _UPPER_TRIANGLE_CELLS)
    return station_moments.agg(
        F.zeroifnull(F.sum(row_count)).alias("rows"), *pooled_means, *comoments
    ).first()


def _leave_one_out_moments(station_moments: DataFrame, pooled: Row) -> DataFrame:
    """For each station, compute the pooled second moments of all other stations."""
    row_count = F.col("rows")
    weight = row_count * F.try_divide(F.lit(pooled.rows), pooled.rows - row_count)
    deltas = [F.col(f"mean_{i}") - pooled[f"mean_{i}"] for i in _COLUMN_INDICES]
    leave_one_out = station_moments.withColumns(
        {
            cell(i, j): pooled[cell(i, j)]
            - F.col(cell(i, j))
            - weight * deltas[i] * deltas[j]
            for i, j in _UPPER_TRIANGLE_CELLS
        }
    )
    # A station with a sentinel value dominates a sum of squares, so re-aggregate the other stations
    # to avoid catastrophic cancellation. This affects at most two stations per variable.
    is_unstable = F.greatest(
        *(
            F.col(cell(i, i)) < _CANCELLATION_THRESHOLD * pooled[cell(i, i)]
            for i in _COLUMN_INDICES
        )
    )
    for (station_id,) in (
        leave_one_out.filter(is_unstable).select("station_id").collect()
    ):
        is_excluded = F.col("station_id") == station_id
        recomputed = _pool_moments(station_moments.filter(~is_excluded))
        moment_cols = (cell(i, j) for i, j in _UPPER_TRIANGLE_CELLS)
        leave_one_out = leave_one_out.withColumns(
            {
                c: F.when(is_excluded, recomputed[c]).otherwise(F.col(c))
                for c in moment_cols
            }
        )
    return leave_one_out


@named_query
def dependency_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the high's correlations with the low and the month differ from zero."""
    return jackknife_correlations(station_days(spark, data_dir))

"""Statistical aggregates and labels. Undefined statistics return null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive lower bounds for labelling a correlation as high or moderate.
HIGH_CORRELATION = 0.8
MODERATE_CORRELATION = 0.5


def has_variation(value: Column) -> Column:
    """Aggregate: return whether the group contains at least two distinct values.

    Variance is unreliable here: merging partial aggregates of a constant introduces rounding error.
    """
    return F.min(value) < F.max(value)


def co_moment(x: Column, y: Column) -> Column:
    """Aggregate: sum the products of deviations from the means; exactly 0 if either is constant."""
    return F.when(has_variation(x) & has_variation(y), F.regr_sxy(y, x)).otherwise(0.0)


def correlation_from_moments(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute Pearson correlation from second central moments; null if either variance is 0."""
    return F.try_divide(xy, F.sqrt(xx * yy))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute the Pearson correlation over rows where both values are non-null.

    Returns null for fewer than two such rows or a constant column, where ``corr`` raises in ANSI
    mode.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    coefficient = correlation_from_moments(
        F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)
    )
    return F.when(has_variation(x) & has_variation(y), coefficient)


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate: compute the root mean squared error."""
    error = actual - predicted
    return F.sqrt(F.avg(error * error))


def corr_strength(correlation: Column) -> Column:
    """Return ``'high'``, ``'moderate'`` or null. Uses the signed value, so -0.9 gets no label."""
    return (
        F.when(F.isnan(correlation), None)
        .when(correlation > HIGH_CORRELATION, "high")
        .when(correlation > MODERATE_CORRELATION, "moderate")
    )


def median_elements(sorted_array: Column) -> tuple[Column, Column]:
    """Return the two middle elements of a sorted array (the same one twice for an odd length)."""
    size = F.size(sorted_array)
    return F.get(sorted_array, F.shiftright(size - 1, 1)), F.get(
        sorted_array, F.shiftright(size, 1)
    )

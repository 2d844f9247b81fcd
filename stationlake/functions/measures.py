"""Row-level conversions of weather measurements."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperatures are stored in tenths of a degree and precipitation in tenths of a millimetre.
TENTHS_PER_UNIT = 10


def scale_tenths(value: Column) -> Column:
    """Convert a raw reading from tenths to whole units, as a double."""
    return value.cast("double") / TENTHS_PER_UNIT


def pair_mean(first: Column, second: Column) -> Column:
    """Average two readings without integer overflow. Returns null if either is null."""
    return (first.cast("double") + second.cast("double")) / 2


def binary_label(text: Column, positive: str = "Yes") -> Column:
    """Return 1 if the text exactly matches ``positive``, otherwise 0 (including for null)."""
    return F.when(text == positive, 1).otherwise(0)


def is_missing(value: Column) -> Column:
    """Return whether a numeric value is null or NaN."""
    return value.isNull() | F.isnan(value)


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble numeric columns, in order, into an array of doubles.

    A missing value fails the job with an error that names the column. Use
    ``pyspark.ml.functions.array_to_vector`` to convert the result to an MLlib vector.
    """
    features = (
        F.when(is_missing(F.col(name)), F.raise_error(f"The feature {name} is missing"))
        .otherwise(F.col(name))
        .cast("double")
        for name in feature_cols
    )
    return F.array(*features)

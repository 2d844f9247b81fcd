"""Pivot readings from long to wide format.

Elements are listed explicitly, so the schema does not depend on the data and no job is needed to
discover them. Conditional sums need one shuffle where ``GroupedData.pivot`` needs two, and they
aggregate on the map side, so even a key with billions of readings shuffles one row per task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.exact import fraction
from stationlake.functions.measures import TENTHS_PER_UNIT


class Measure(NamedTuple):
    """An element and the divisor that converts its raw values to its unit."""

    element: str
    divisor: int | None = TENTHS_PER_UNIT


def pivot_mean(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    include_exact: bool = False,
) -> DataFrame:
    """Pivot to one row per key, with each measure's mean in a column named as in ``measures``.

    A mean is null if the element has no values or its divisor is null or zero. Integers are
    summed first and divided once, so means that are equal as fractions are also equal as doubles.
    With ``include_exact``, each mean is also returned as a fraction in ``<column>_exact``.
    """
    if not measures:
        return readings.select(*keys).distinct()
    means, fractions = [], []
    for name, (element, divisor) in measures.items():
        value = F.when(F.col("element") == element, F.col("value"))
        total = F.sum(value)
        denominator = F.count(value) * F.lit(divisor).cast("bigint")
        means.append(F.try_divide(total, denominator).alias(name))
        if include_exact:
            fractions.append(fraction(total, denominator).alias(f"{name}_exact"))
    return readings.groupBy(*keys).agg(*means, *fractions)

"""Exact rational arithmetic on means of integer readings.

A mean is a single division of two integers, so equal means produce the same double and ordering is
preserved. Differences are subject to rounding error: in floating point, 25.1 - 10.1 exceeds 15.
Checks that compare a difference with a threshold therefore use exact fractions.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INTEGER = "decimal(38, 0)"

# Compare as doubles when the value differs from the threshold by more than this tolerance. It is
# well above the rounding error from summing a few means of 32-bit readings.
_ROUNDING_TOLERANCE = 1e-5


def fraction(numerator: Column, denominator: Column) -> Column:
    """Pack two integers into a struct for :class:`Ratio`. The denominator must be positive."""
    return F.struct(numerator.alias("numerator"), denominator.alias("denominator"))


@dataclass(frozen=True, eq=False)
class Ratio:
    """A column of exact fractions with their floating-point approximations."""

    numerator: Column
    denominator: Column
    approximation: Column

    @classmethod
    def of(cls, fraction_col: Column) -> Ratio:
        """Unpack a struct column created by :func:`fraction`."""
        num = fraction_col["numerator"]
        denom = fraction_col["denominator"]
        return cls(
            num.cast(_WIDE_INTEGER), denom.cast(_WIDE_INTEGER), F.try_divide(num, denom)
        )

    def __add__(self, other: Ratio) -> Ratio:
        return Ratio(
            self.numerator * other.denominator + other.numerator * self.denominator,
            self.denominator * other.denominator,
            self.approximation + other.approximation,
        )

    def __sub__(self, other: Ratio) -> Ratio:
        return self + Ratio(-other.numerator, other.denominator, -other.approximation)

    def __mul__(self, factor: int | Column) -> Ratio:
        return Ratio(
            self.numerator * factor, self.denominator, self.approximation * factor
        )

    def __truediv__(self, divisor: int) -> Ratio:
        return Ratio(
            self.numerator, self.denominator * divisor, self.approximation / divisor
        )

    def value(self) -> Column:
        """Convert the fraction to a double, avoiding catastrophic cancellation."""
        return F.try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )

    def beyond(self, threshold: float) -> Column:
        """Return 1 if strictly above ``threshold``, -1 if strictly below ``-threshold``, else 0.

        The slower decimal arithmetic is only evaluated for values close to the threshold.
        """
        bound = Fraction(str(threshold))
        margin = F.abs(self.approximation) - threshold
        exact_check = (
            F.abs(self.numerator) * bound.denominator
            > self.denominator * bound.numerator
        )
        exceeds = F.when(F.abs(margin) > _ROUNDING_TOLERANCE, margin > 0).otherwise(
            exact_check
        )
        return F.when(exceeds, F.signum(self.approximation).cast("int")).otherwise(0)

    def whole_multiples_of(self, unit: Ratio) -> Column:
        """Floor-divide this non-negative fraction by a positive ``unit``; null if ``unit`` is 0."""
        divisor = F.nullif(self.denominator * unit.numerator, F.lit(0))
        return F.call_function("div", self.numerator * unit.denominator, divisor)

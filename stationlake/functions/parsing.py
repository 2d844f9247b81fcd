"""Strict parsers for string columns. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASIC_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_date(text: Column) -> Column:
    """Parse exactly eight ASCII digits (yyyyMMdd) as a Gregorian date.

    A cast is used instead of ``to_date`` so that neither the session time zone nor the
    legacy time parser policy affects which dates are valid.
    """
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_BASIC_DATE_PATTERN), iso_date.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign and no whitespace."""
    return F.when(text.rlike(_SIGNED_INTEGER_PATTERN), text.try_cast("int"))

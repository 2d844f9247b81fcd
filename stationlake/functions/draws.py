"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike ``rand`` and ``sample``, the results are stable across task retries and repartitioning, and
can be reproduced in any system that supports MD5.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_digest(key_cols: Sequence[str], seed: int) -> Column:
    """Return the hex MD5 of ``seed:key1:key2...``. Sorting by it gives a pseudo-random order."""
    key_parts = [F.col(name).cast("string") for name in key_cols]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *key_parts))


def uniform(digest: Column) -> Column:
    """Map the first 32 bits of a digest to a uniform value in [0, 1)."""
    return F.conv(digest.substr(1, 8), 16, 10).cast("bigint") / 2.0**32

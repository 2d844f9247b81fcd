"""Generator expressions that emit a fixed number of rows per input row."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Expand each input row into the given rows, whose values are columns or literals.

    Unlike ``unpivot``, this supports multiple value columns and preserves the input partitioning.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    Predicate pushdown would otherwise inline the whole expression into each filter that uses it.
    """
    return F.explode(F.array(expr))

"""Column expressions shared by several text operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` to ``value`` in order, evaluating each intermediate result only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    boxed = F.array(value)
    for step in steps:
        boxed = F.transform(boxed, step)
    return boxed[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in O(log n) passes."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride)))

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values.cast("array<int>"), add_shifted)

    return let(numbers, scan)


def replace_spans(content: Column, spans: Column, replacement: str = "") -> Column:
    """Replace sorted, disjoint byte spans in the UTF-8 bytes ``content`` with ``replacement``."""

    def segment_before(span: Column, i: Column) -> Column:
        start = F.zeroifnull(F.get(spans, i - 1)["end"])
        return content.substr(start + 1, span["start"] - start)

    last_end = F.zeroifnull(F.try_element_at(spans, F.lit(-1))["end"])
    segments = F.array_append(
        F.transform(spans, segment_before), F.substr(content, last_end + 1)
    )
    return F.array_join(segments.cast("array<string>"), replacement).cast("binary")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``start, end`` spans into sorted, disjoint spans."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        # With both sorted independently, there is a gap wherever a start exceeds the previous end.
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: F.ifnull(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_bounds(items: Column) -> Column:
        return F.struct(
            F.sort_array(items["start"]).alias("starts"),
            F.sort_array(items["end"]).alias("ends"),
        )

    return let(spans, sort_bounds, merge_sorted)

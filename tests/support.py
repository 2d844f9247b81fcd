"""Test helpers for building small tables, comparing results and inspecting query plans."""

import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stationlake.crosscheck import get_sql
from stationlake.plans.preparation.station_days import build_station_days
from stationlake.sources.schemas import OBSERVATIONS, TABLE_SCHEMAS
from stationlake.sources.tables import to_struct_type


def to_arrow_table(rows, schema):
    """Convert tuples to an Arrow table, filling missing trailing fields with nulls."""
    schema = to_arrow_schema(to_struct_type(schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing fields with nulls."""
    return spark.createDataFrame(to_arrow_table(rows, schema), to_struct_type(schema))


def write_tables(data_dir, **rows):
    """Write every table to a data directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def date_int(day):
    return day.isoformat().replace("-", "")


def readings(station, highs, lows=None, start=date(2024, 1, 1)):
    """Build raw TMAX and TMIN rows for consecutive dates. None skips a date; a list adds several rows."""
    rows = []
    for element, series in (("TMAX", highs), ("TMIN", lows or [0] * len(highs))):
        for offset, values in enumerate(series):
            for value in values if isinstance(values, list) else [values]:
                if value is not None:
                    rows.append(
                        (station, date_int(start + timedelta(offset)), element, value)
                    )
    return rows


def build_exact_days(spark, rows):
    """Build station-days from raw readings in exact mode."""
    return build_station_days(table(spark, rows, OBSERVATIONS), exact=True)


def run_sql(data_dir, statement):
    """Run a DuckDB statement over a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, name):
    """Run the named reference SQL query and return an Arrow table."""
    return run_sql(data_dir, get_sql(name))


def tuples(result):
    """Return the rows of a DataFrame, Arrow table or list as sorted tuples.

    Float and list columns are compared last, so floating-point error does not affect the order.
    """
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(row) for row in result]
    inexact_columns = {
        i
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, (float, list))
    }

    def sort_key(row):
        column_order = sorted(range(len(row)), key=inexact_columns.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two results have the same rows in any order, with relative or absolute float tolerance."""
    actual = tuples(actual)
    expected = tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:9]}"
    for actual_row, expected_row in zip(actual, expected):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in value_pairs
        ), f"{actual_row} instead of {expected_row}"


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text, without AQE's initial plans."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_indent is None or indent < initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())

"""Test ranks, correlations, histograms and sampling against MLlib, NumPy and pandas."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import functions as F

from stationlake.operators import correlation
from stationlake.operators.ordering import (
    limit_rows,
    with_preceding_max,
    replace_with_mean_ranks,
    with_preceding_sum,
)
from stationlake.operators.profile import describe_columns, compute_histogram
from stationlake.operators.sampling import sample_rows, assign_train_test_split
from stationlake.plans.climate.distributions import compute_highs_histogram, tmax_sample
from stationlake.plans.dependency.report import VARIABLES
from stationlake.plans.preparation.station_days import station_days
from stationlake.sources.scratch import materialise
from tests.awkward_tables import INT_MAX, NAN
from tests.support import (
    assert_same_rows,
    build_exact_days,
    run_reference_query,
    readings,
    table,
    tuples,
)


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlation_matrices_match_mllib(spark, sample_dir, method):
    days = materialise(station_days(spark, sample_dir))
    vectors = VectorAssembler(inputCols=list(VARIABLES), outputCol="vector").transform(
        days
    )
    expected = Correlation.corr(vectors, "vector", method).first()[0].toArray()

    actual = getattr(correlation, f"{method}_matrix")(days, VARIABLES)

    names = list(enumerate(VARIABLES.values()))
    assert_same_rows(
        actual, [(x, y, expected[i, j]) for i, x in names for j, y in names]
    )


def test_constant_column_has_null_correlation_except_with_itself(spark):
    df = table(spark, [(1.0, 7), (2.0, 7), (NAN, 8)], "a double, b int")

    for matrix_fn in (correlation.pearson_matrix, correlation.spearman_matrix):
        cells = tuples(matrix_fn(df, {"a": "A", "b": "B"}))
        assert cells == [
            ("A", "A", 1.0),
            ("A", "B", None),
            ("B", "A", None),
            ("B", "B", 1.0),
        ]


def test_mean_ranks_match_pandas_across_blocks(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (n, rng.choice([0.0, -0.0, None, rng.random()]), rng.randrange(4))
        for n in range(600)
    ]
    df = table(spark, rows, "id int, a double, b int")

    ranks = (
        replace_with_mean_ranks(df, ["a", "b"]).toPandas().set_index("id").sort_index()
    )

    np.testing.assert_array_equal(
        ranks, df.toPandas().set_index("id").sort_index().rank()
    )


def test_running_aggregates_split_skewed_group_and_stay_exact(spark, as_if_large):
    rng = random.Random(6)
    rows = [
        (rng.choice(["hot", "hot", f"g{n % 40}"]), n, rng.randrange(-9, n + 1))
        for n in range(900)
    ]
    df = table(spark, rows, "key string, position int, value int")
    preceding = [[v for k, _, v in rows[:n] if k == key] for key, n, _ in rows]

    sum_df = with_preceding_sum(df, ["key"], "position", "value", "result")
    max_df = with_preceding_max(df, ["key"], "position", "value", "result")

    assert_same_rows(
        sum_df, [(*row, sum(values)) for row, values in zip(rows, preceding)]
    )
    assert_same_rows(
        max_df,
        [(*row, max(values, default=None)) for row, values in zip(rows, preceding)],
    )
    blocks = (
        spark.read.parquet(*sum_df.inputFiles()).where("key = 'hot'").select("block")
    )
    assert blocks.distinct().count() >= 4


def test_describe_columns_matches_spark_describe(spark):
    df = table(spark, [(1.5, 3), (2.5, None), (9.0, 4)], "a double, b int")
    expected = df.describe().toPandas()

    assert_same_rows(
        describe_columns(df, {"a": "a", "b": "b"}),
        [(name, *expected[name].astype(float)) for name in ("a", "b")],
    )


def test_histogram_of_doubles_matches_numpy(spark):
    values = np.random.default_rng(1).normal(size=500).tolist()
    counts, edges = np.histogram(values, bins=40)

    bins = compute_histogram(
        table(spark, [(v,) for v in [*values, None, NAN]], "x double"), "x", bins=40
    )

    assert_same_rows(bins, zip(range(1, 41), edges, edges[1:], counts))


def test_high_on_bin_edge_falls_in_upper_bin(spark):
    bins = compute_highs_histogram(
        build_exact_days(spark, readings("A", list(range(1, 32))))
    )

    assert [row[3] for row in tuples(bins)] == [1] * 29 + [2]


def test_bin_edge_midway_between_sentinel_values_is_exact(spark):
    bins = compute_highs_histogram(
        build_exact_days(spark, readings("A", [INT_MAX, -INT_MAX - 1, [0, -1]]))
    )

    assert tuples(bins.where("bin = 16").select("lower_edge", "station_days")) == [
        (-0.05, 1)
    ]


def test_equal_highs_all_fall_in_first_bin(spark):
    bins = compute_highs_histogram(build_exact_days(spark, readings("A", [7, [6, 8]])))

    assert tuples(bins) == [(n, 0.7, 0.7, 2 if n == 1 else 0) for n in range(1, 31)]


def test_limit_rows_respects_sort_order(spark):
    assert limit_rows(spark.range(100), 2, [F.desc("id")]).collect() == [(99,), (98,)]


def test_capped_sample_is_uniform_and_independent_of_partitioning(spark):
    ids = spark.range(200_000)

    sample = tuples(sample_rows(ids, ["id"]))

    ids_by_hash = sorted(
        range(200_000), key=lambda n: hashlib.md5(b"42:%d" % n).digest()
    )
    assert sample == [(n,) for n in sorted(ids_by_hash[:5000])]
    assert sample == tuples(sample_rows(ids.repartition(13), ["id"]))
    assert sample != tuples(sample_rows(ids, ["id"], seed=43))
    decile_counts = np.bincount(np.ravel(sample) // 20_000)
    assert np.abs(decile_counts - 500).max() < 5 * math.sqrt(450)


def test_unseeded_sample_differs_between_calls_but_not_between_evaluations(spark):
    first, second = (
        sample_rows(spark.range(5000), ["id"], seed=None) for _ in range(2)
    )

    assert tuples(first) == tuples(first.repartition(3)) != tuples(second)


def test_tmax_sample_matches_population_distribution(spark, sample_dir):
    highs = np.sort(run_reference_query(sample_dir, "station_days")["tmax"].to_numpy())

    sample = np.ravel(tuples(tmax_sample(spark, sample_dir)))

    assert abs(len(sample) - len(highs) / 10) < 6 * math.sqrt(0.09 * len(highs))
    ecdfs = [
        np.searchsorted(values, highs, "right") / len(values)
        for values in (sample, highs)
    ]
    assert np.abs(ecdfs[0] - ecdfs[1]).max() < 3 / math.sqrt(len(sample))
    assert np.isin(sample, highs).all()


def test_train_test_assignment_is_stable_when_table_changes(spark):
    assignments = dict(tuples(assign_train_test_split(spark.range(20_000), ["id"])))
    subset_assignments = dict(
        tuples(assign_train_test_split(spark.range(0, 20_000, 3, 5), ["id"]))
    )

    assert abs(list(assignments.values()).count("test") - 4000) < 5 * math.sqrt(3200)
    assert subset_assignments.items() <= assignments.items()


def test_invalid_fractions_and_bin_counts_are_rejected(spark):
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(1), ["id"], fraction=10)
    with pytest.raises(ValueError, match="share"):
        assign_train_test_split(spark.range(1), ["id"], train_share=80)
    with pytest.raises(ValueError, match="bin"):
        compute_histogram(spark.range(1), "id", bins=0)

"""Tests for fitted models, checked against MLlib, NumPy references and holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from stationlake.crosscheck import get_sql
from stationlake.operators.binned_model import Bins, fit_binned
from stationlake.operators.convex_fit import fit_huber, fit_logistic
from stationlake.operators.cross_validation import cross_validate
from stationlake.operators.least_squares import LinearModel, fit_linear, predict
from stationlake.plans.models import rain_tomorrow, rainfall, temperature
from stationlake.plans.preparation.daily_records import PREDICTORS, read_clean_records
from tests.awkward_tables import INT_MAX
from tests.support import (
    assert_same_rows,
    build_exact_days,
    run_reference_query,
    readings,
    run_sql,
    table,
    tuples,
)

REGRESSION_SCHEMA = "a double, b double, y double"


def build_design_matrix(examples):
    return np.column_stack([np.ones(len(examples)), examples[["x1", "x2", "x3"]]])


def split_by_latest_year(examples):
    latest_year = examples.year.max()
    return examples[examples.year < latest_year], examples[examples.year == latest_year]


def assemble_features(df):
    return VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(df)


def test_linear_model_and_rmse_match_mllib(spark, sample_dir):
    model, scored_df = rainfall.fit_and_score(read_clean_records(spark, sample_dir))
    features_df = assemble_features(scored_df.drop("prediction"))

    mllib_model = LinearRegression(labelCol="rainfall").fit(
        features_df.where("split = 'train'")
    )

    assert model.coefficients == pytest.approx(list(mllib_model.coefficients), rel=1e-9)
    assert model.intercept == pytest.approx(mllib_model.intercept, rel=1e-9)
    holdout_df = mllib_model.transform(features_df.where("split = 'test'"))
    expected_rmse = RegressionEvaluator(labelCol="rainfall").evaluate(holdout_df)
    assert rainfall.summarise_holdout(scored_df).first().rmse == pytest.approx(
        expected_rmse, rel=1e-9
    )


@pytest.mark.parametrize(
    "second", [lambda a: 0.1, lambda a: 0.3 * a - 7], ids=["flat", "copy"]
)
def test_linear_fit_handles_collinear_predictor(spark, second):
    df = table(
        spark,
        [(a / 10, second(a / 10), 1 + a / 5) for a in range(50)],
        REGRESSION_SCHEMA,
    )

    model = fit_linear(df.repartition(4), ["a", "b"], "y")

    assert not model.unique
    assert all(
        row.prediction == pytest.approx(row.y) for row in predict(df, model).collect()
    )


def test_fit_returns_none_without_complete_rows(spark):
    incomplete_df = table(spark, [(1.0, None, 1.0)], REGRESSION_SCHEMA)

    assert fit_linear(incomplete_df, ["a", "b"], "y") is None
    assert fit_logistic(incomplete_df, ["a", "b"], "y") is None
    assert fit_huber(incomplete_df, ["a", "b"], "y", 1.0) is None
    assert predict(incomplete_df, None).first().prediction is None


def test_model_save_and_load_round_trips_exactly(spark, tmp_path):
    model = LinearModel(["a", "b"], [0.1 + 0.2, -1e-300], 1 / 3, unique=False)

    model.save(spark, str(tmp_path / "model"))

    assert LinearModel.load(spark, str(tmp_path / "model")) == model


def test_cross_validation_error_is_null_for_rank_deficient_training_folds(spark):
    rows = [(0.1, float(n), float(n), 1 + n % 2) for n in range(6)]
    rows += [(5.0, 1.0, 3.0, 0), (7.0, 2.0, 0.0, 0)]
    folds_df = table(spark, rows, f"{REGRESSION_SCHEMA}, fold int")

    errors_df = cross_validate(folds_df, {"a": "A", "b": "B"}, "y", "fold").where(
        "fold = 0"
    )

    assert_same_rows(
        errors_df, [("A", 0, 2, None), ("A+B", 0, 2, None), ("B", 0, 2, 2.0)]
    )


def reference_logistic_predictions(examples):
    """Fit with undamped Newton steps and return the scored test rows and training base rate."""
    train, test = split_by_latest_year(examples)
    x = build_design_matrix(train)
    y = train.rain_tomorrow_binary.to_numpy()
    weights = np.zeros(4)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (probs * (1 - probs)) @ x, x.T @ (y - probs))
    return (
        test.assign(probability=1 / (1 + np.exp(-build_design_matrix(test) @ weights))),
        y.mean(),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def test_rain_probabilities_match_numpy_reference(spark, filled_dir):
    expected, _ = reference_logistic_predictions(
        run_reference_query(filled_dir, "rainfall_examples").to_pandas()
    )

    actual = rain_tomorrow.rain_tomorrow_classifier(spark, filled_dir)

    assert_same_rows(actual, expected[actual.columns].itertuples(index=False))


def test_rain_metrics_match_pairwise_auc_and_brier_scores(spark, filled_dir):
    test, base_rate = reference_logistic_predictions(
        run_reference_query(filled_dir, "rainfall_examples").to_pandas()
    )
    labels = test.rain_tomorrow_binary.to_numpy()
    probs = test.probability.to_numpy()
    pairwise_diffs = np.subtract.outer(probs[labels == 1], probs[labels == 0])
    auc = np.mean((pairwise_diffs > 1e-14) + 0.5 * (np.abs(pairwise_diffs) <= 1e-14))

    metrics_df = rain_tomorrow.rain_tomorrow_evaluation(spark, filled_dir)

    expected = (
        len(test),
        auc,
        np.mean((probs - labels) ** 2),
        np.mean((base_rate - labels) ** 2),
    )
    assert_same_rows(metrics_df, [expected])


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [
        (date(2024, 1, 1), *row) for row in [(0.2, 0), (0.5, 0), (0.5, 1), (0.9, 1)]
    ]
    forecasts_df = table(
        spark, rows, "obs_date date, probability double, rain_tomorrow_binary int"
    )

    assert rain_tomorrow.evaluate_forecasts(forecasts_df, 0.5).first().auc == 3.5 / 4
    assert (
        rain_tomorrow.evaluate_forecasts(forecasts_df.limit(2), 0.5).first().auc is None
    )


def test_logistic_model_matches_mllib(spark, sample_dir):
    records_df = read_clean_records(spark, sample_dir)

    fit = fit_logistic(records_df, PREDICTORS, rain_tomorrow.LABEL)

    mllib_model = LogisticRegression(labelCol=rain_tomorrow.LABEL, tol=1e-12).fit(
        assemble_features(records_df)
    )
    assert fit.model.coefficients == pytest.approx(
        list(mllib_model.coefficients), abs=1e-6
    )


@pytest.mark.parametrize(
    ("points", "exists"),
    [
        pytest.param([(1, 0), (2, 0), (3, 0)], False, id="one outcome"),
        pytest.param([(1, 0), (2, 0), (3, 1), (4, 1)], False, id="separated"),
        pytest.param(
            [(1, 0), (2, 0), (2, 1), (3, 1)], False, id="separated but for a tie"
        ),
        pytest.param([(2, 0), (2, 1)], False, id="constant predictor"),
        pytest.param(
            [(1, 0), (2.01, 0), (2, 1), (3, 1)], True, id="barely overlapping"
        ),
    ],
)
def test_logistic_fit_exists_only_if_classes_overlap(spark, points, exists):
    fit = fit_logistic(table(spark, points, "x double, y int"), ["x"], "y")

    assert (fit is not None) == exists


def huber_loss(x, y, weights):
    abs_residuals = np.abs(y - x @ weights)
    return np.where(
        abs_residuals <= 1, abs_residuals * abs_residuals / 2, abs_residuals - 0.5
    ).mean()


def minimise_huber_loss(x, y):
    """Return the minimum mean Huber loss, found by iteratively reweighted least squares."""
    weights = np.zeros(x.shape[1])
    for _ in range(1000):
        sqrt_row_weights = np.maximum(np.abs(y - x @ weights), 1) ** -0.5
        weights = np.linalg.lstsq(x * sqrt_row_weights[:, None], y * sqrt_row_weights)[
            0
        ]
    return huber_loss(x, y, weights)


def test_robust_regression_minimises_huber_loss(spark, filled_dir):
    examples = run_reference_query(filled_dir, "rainfall_examples").to_pandas()
    x = build_design_matrix(examples)
    y = examples.y.to_numpy()

    [(day_count, *weights, loss)] = tuples(
        rainfall.robust_rainfall_regression(spark, filled_dir)
    )

    assert day_count == len(examples)
    assert loss == pytest.approx(huber_loss(x, y, np.array(weights)), rel=1e-10)
    assert loss == pytest.approx(minimise_huber_loss(x, y), rel=1e-10)


def test_huber_fit_handles_outliers_and_collinear_predictor(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=40)
    y = 5000 + 300 * a + 200 * rng.standard_cauchy(40)

    fit = fit_huber(
        table(spark, zip(a, 2 * a, y), REGRESSION_SCHEMA), ["a", "b"], "y", 1.0
    )

    assert (
        fit.mean_loss
        <= minimise_huber_loss(np.column_stack([np.ones(40), a]), y) + 1e-9
    )


def make_records_with_sentinel(spark, sentinel_indices, outcome=1):
    """Generate three years of synthetic records, with a sentinel value in the first record.

    The sentinel is set in the predictors at `sentinel_indices`. Return the DataFrame, its design
    matrix and the rainfall values.
    """
    rng = np.random.default_rng(6)
    x = rng.normal([15, 60, 20], [8, 15, 6], (600, 3))
    labels = (rng.random(600) < 1 / (1 + np.exp(4 - x @ [0.0, 0.04, 0.08]))).astype(int)
    y = x @ [0.02, 0.05, 0.1] + rng.exponential(2, 600)
    x[0, sentinel_indices], labels[0] = INT_MAX, outcome
    records = pd.DataFrame(x, columns=PREDICTORS).assign(
        rainfall=y, wet=labels, year=np.arange(600) % 3, station_id=["A", "B"] * 300
    )
    return (
        spark.createDataFrame(pa.table(records)),
        np.column_stack([np.ones(600), x]),
        y,
    )


def solve_least_squares(x, y):
    column_norms = np.linalg.norm(x, axis=0)
    return np.linalg.lstsq(x / column_norms, y, 1e-13)[0] / column_norms


@pytest.mark.parametrize("outcome", [0, 1])
def test_logistic_fit_converges_with_sentinel_value(spark, outcome):
    records_df, _, _ = make_records_with_sentinel(spark, [2], outcome)

    model = fit_logistic(records_df, PREDICTORS, "wet").model

    # A sentinel row whose label follows the trend has no effect. Otherwise it forces the slope to 0.
    active_predictors = PREDICTORS[: 2 + outcome]
    expected = fit_logistic(
        records_df.where("avg_wind_speed < 1000"), active_predictors, "wet"
    ).model
    assert model.coefficients == pytest.approx(
        [*expected.coefficients, 0][:3], abs=1e-7
    )
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-6)


def test_linear_fits_handle_sentinel_value_in_two_predictors(spark):
    records_df, x, y = make_records_with_sentinel(spark, [0, 2])
    predictor_labels = dict(zip(PREDICTORS, "123"))

    station_fits = tuples(rainfall.fit_per_station(records_df))
    cv_errors = tuples(cross_validate(records_df, predictor_labels, "rainfall", "year"))
    huber_fit = fit_huber(records_df, PREDICTORS, "rainfall", 1.0)

    for offset, (_, _, *weights, rmse) in enumerate(station_fits):
        expected = solve_least_squares(x[offset::2], y[offset::2])
        assert weights == pytest.approx(expected, rel=1e-6)
        assert rmse == pytest.approx(np.std((y - x @ expected)[offset::2]), rel=1e-6)
    assert len(cv_errors) == 21
    for subset_label, year, _, rmse in cv_errors:
        x_subset = x[:, [0, *map(int, subset_label.split("+"))]]
        is_holdout = np.arange(600) % 3 == year
        residuals = (
            y - x_subset @ solve_least_squares(x_subset[~is_holdout], y[~is_holdout])
        )[is_holdout]
        assert rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), rel=1e-6)
    assert huber_fit.mean_loss == pytest.approx(minimise_huber_loss(x, y), rel=1e-9)


def test_nonlinear_model_beats_humidity_band_baseline_on_latest_year(spark, sample_dir):
    train, test = split_by_latest_year(
        run_reference_query(sample_dir, "rainfall_examples").to_pandas()
    )
    baseline = (test.x2 // 10).map(train.groupby(train.x2 // 10).y.mean()).fillna(0)

    result = rainfall.rainfall_nonlinear_model(spark, sample_dir).toPandas()

    assert sorted(result.row_id) == sorted(test.row_id)
    assert np.isfinite(result.prediction).all() and (result.prediction >= 0).all()
    assert ((result.prediction - result.rainfall) ** 2).mean() < (
        (baseline - test.y) ** 2
    ).mean()


def test_nonlinear_model_is_independent_of_partitioning_and_test_labels(
    spark, awkward_dir
):
    records_df = read_clean_records(spark, awkward_dir)
    masked_rainfall = F.when(F.year("obs_date") == 2024, 999.0).otherwise(
        F.col("rainfall")
    )

    altered_df = rainfall.predict_latest_year(
        records_df.withColumn("rainfall", masked_rainfall).repartition(5)
    )

    original_df = rainfall.predict_latest_year(records_df)
    assert_same_rows(altered_df.drop("rainfall"), original_df.drop("rainfall"))


def test_nonlinear_model_predicts_zero_for_negative_means_and_unseen_bands(spark):
    schema = f"row_id long, obs_date date, rainfall double, {' double, '.join(PREDICTORS)} double"
    rows = [
        (1, date(2023, 1, 1), -4.0, 5, 55, 5),
        (2, date(2024, 1, 1), 1.0, 5, 55, 5),
        (3, date(2024, 1, 1), 1.0, 500, 95, -5),
    ]

    predictions_df = rainfall.predict_latest_year(table(spark, rows, schema))

    assert tuples(predictions_df) == [(2, 1.0, 0.0), (3, 1.0, 0.0)]
    assert rainfall.predict_latest_year(table(spark, rows[1:], schema)).isEmpty()


def test_fit_binned_rejects_grid_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="cells"):
        fit_binned(spark.range(1), [Bins("id", 0.0, 1.0, 2000)] * 2, "id")


def reference_forecasts(days):
    """Return the test examples with predictions from a dense least-squares fit."""
    examples = days
    for lag in (1, 2):
        lagged = days[["station_id", "day", "tmax", "tmin"]].assign(day=days.day + lag)
        examples = examples.merge(
            lagged, on=["station_id", "day"], suffixes=("", f"_{lag}")
        )
    train, test = split_by_latest_year(examples.assign(one=1.0))
    feature_cols = ["one", "tmax_1", "tmin_1", "tmax_2", "tmin_2"]
    column_norms = np.linalg.norm(train[feature_cols], axis=0)
    weights = (
        np.linalg.lstsq(train[feature_cols] / column_norms, train.tmax)[0]
        / column_norms
    )
    test = test.assign(prediction=test[feature_cols] @ weights)
    return test[["station_id", "obs_date", "tmax", "prediction"]].itertuples(
        index=False
    )


def test_tmax_forecasts_match_numpy_reference(spark, filled_dir):
    epoch_days_sql = (
        f"SELECT *, obs_date - DATE '1970-01-01' AS day FROM ({get_sql('exact_days')})"
    )

    expected = reference_forecasts(run_sql(filled_dir, epoch_days_sql).to_pandas())

    assert_same_rows(
        temperature.next_day_tmax_forecast(spark, filled_dir), expected, 1e-8
    )


def test_tmax_forecasts_handle_sentinel_in_both_tmax_and_tmin(spark):
    rng = np.random.default_rng(4)
    highs, lows = (
        rng.integers(lower_bound, lower_bound + 60, 500).tolist()
        for lower_bound in (100, 0)
    )
    highs[100] = lows[100] = INT_MAX
    days_df = build_exact_days(spark, readings("A", highs, lows, date(2023, 1, 1)))
    epoch_days_df = days_df.withColumns(
        {"day": F.unix_date("obs_date"), "year": F.year("obs_date")}
    )

    expected = reference_forecasts(pd.DataFrame(epoch_days_df.toArrow().to_pylist()))

    assert_same_rows(temperature.forecast_highs(days_df), expected, 1e-6)


@pytest.mark.parametrize(
    "query",
    [
        rain_tomorrow.rain_tomorrow_classifier,
        rain_tomorrow.rain_tomorrow_evaluation,
        rainfall.rainfall_nonlinear_model,
        rainfall.robust_rainfall_regression,
        temperature.next_day_tmax_forecast,
    ],
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

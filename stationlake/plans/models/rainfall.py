"""Regression models of daily rainfall from mean temperature, humidity and wind speed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.functions.measures import feature_array
from stationlake.functions.statistics import rmse
from stationlake.operators.binned_model import Bins, fit_binned
from stationlake.operators.convex_fit import fit_huber
from stationlake.operators.cross_validation import cross_validate
from stationlake.operators.filters import require
from stationlake.operators.least_squares import (
    LinearModel,
    fit_groups,
    fit_linear,
    model_coefficients,
    predict,
)
from stationlake.operators.ordering import limit_rows
from stationlake.operators.profile import describe_columns
from stationlake.operators.sampling import split_latest_year, assign_train_test_split
from stationlake.plans.preparation.daily_records import (
    MEASURE_LABELS,
    PREDICTOR_LABELS,
    PREDICTORS,
    clean_records,
    count_dropped_records,
    read_clean_records,
    with_row_id,
)
from stationlake.sources.folders import join_path
from stationlake.sources.formats import scan_parquet
from stationlake.sources.publish import (
    claim_folder,
    compute_provenance,
    publish,
    publish_all,
)
from stationlake.sources.scratch import new_scratch_path
from stationlake.sources.tables import literal_table, table_path

log = logging.getLogger(__name__)

# Output columns for the coefficients, in the same order as PREDICTORS.
COEFFICIENT_COLUMNS = ("temp_coef", "humidity_coef", "wind_coef")

# Humidity is the strongest predictor of rain, so it is binned first and at the finest resolution.
RAINFALL_BINS = (
    Bins("avg_humidity", 0.0, 100.0, 10),
    Bins("avg_humidity", 0.0, 100.0, 40),
    Bins("avg_temp", -50.0, 50.0, 10),
    Bins("avg_wind_speed", 0.0, 100.0, 10),
)


def fit_and_score(records: DataFrame) -> tuple[LinearModel | None, DataFrame]:
    """Split clean records 80/20, fit on the training set, and score all records."""
    split_df = assign_train_test_split(records, ["row_id"])
    model = fit_linear(
        split_df.filter(F.col("split") == "train"), PREDICTORS, "rainfall"
    )
    return model, predict(split_df, model)


def summarise_holdout(scored: DataFrame) -> DataFrame:
    """Summarise actual and predicted rainfall on the test set, including the RMSE."""
    return describe_columns(
        scored.filter(F.col("split") == "test"),
        {"rainfall": MEASURE_LABELS["rainfall"], "prediction": "prediction"},
        rmse=rmse(F.col("rainfall"), F.col("prediction")),
    )


def write_rainfall_report(spark: SparkSession, daily: str, output: str) -> DataFrame:
    """Clean, split, fit, predict and evaluate, writing each result under the output folder.

    Writes ``cleaning_counts``, ``statistics``, ``coefficients``, ``holdout`` and ``predictions``,
    and returns ``predictions``. The saved ``model`` can score a stream later. An output folder is
    tied to one report and one input; a rerun writes only the missing outputs.
    """
    claim_folder(spark, output, compute_provenance(spark, "rainfall report", daily))
    raw_df = with_row_id(scan_parquet(spark, daily))
    records = clean_records(raw_df)
    model, scored = fit_and_score(records)
    if model:
        model.save(spark, join_path(output, "model"))
    table_builders = {
        "cleaning_counts": lambda: count_dropped_records(raw_df),
        "statistics": lambda: describe_columns(records, MEASURE_LABELS),
        "coefficients": lambda: model_coefficients(spark, model, PREDICTOR_LABELS),
        "holdout": lambda: summarise_holdout(scored),
    }
    published = publish_all(spark, table_builders, output)
    holdout_rmse = published["holdout"].first().rmse
    log.info("Fitted %s; its held-out RMSE is %s", model, holdout_rmse)

    test_rmse = F.lit(holdout_rmse).cast("double").alias("test_rmse")
    predictions = scored.select(
        "row_id", "rainfall", "rain_tomorrow_binary", "split", "prediction", test_rmse
    )
    return publish(predictions, join_path(output, "predictions"))


def fit_per_station(records: DataFrame, min_days: int = 30) -> DataFrame:
    """Return each station's linear model and training RMSE; null where the fit is not unique."""
    fits = fit_groups(
        require(records, "station_id"), PREDICTORS, "rainfall", ["station_id"]
    )
    result_cols = {
        "intercept": F.col("intercept"),
        **{
            name: F.col("coefficients")[i] for i, name in enumerate(COEFFICIENT_COLUMNS)
        },
        "rmse": F.sqrt(F.col("residual_squares") / F.col("rows")),
    }
    return fits.filter(F.col("rows") >= min_days).select(
        "station_id",
        F.col("rows").alias("clean_days"),
        *(
            F.when(F.col("unique"), value).alias(name)
            for name, value in result_cols.items()
        ),
    )


def fit_huber_regression(records: DataFrame, threshold_mm: float = 1.0) -> DataFrame:
    """Fit a linear model minimising mean Huber loss. Return one row, or no rows for empty input."""
    result_cols = ("intercept", *COEFFICIENT_COLUMNS, "mean_loss")
    rows = []
    if fit := fit_huber(records, PREDICTORS, "rainfall", threshold_mm):
        values = (fit.model.intercept, *fit.model.coefficients, fit.mean_loss)
        rows.append({"clean_days": fit.rows, **dict(zip(result_cols, values))})
    schema = ", ".join(["clean_days long", *(f"{name} double" for name in result_cols)])
    return literal_table(records.sparkSession, rows, schema)


def predict_latest_year(records: DataFrame) -> DataFrame:
    """Fit a binned model on earlier years and predict the latest year, clipping at zero."""
    train, test = split_latest_year(records)
    model = fit_binned(train, RAINFALL_BINS, "rainfall")
    predictions = model.predict(test.limit(0) if model.cells.isEmpty() else test)
    return predictions.select(
        "row_id", "rainfall", F.greatest("prediction", F.lit(0.0)).alias("prediction")
    )


@named_query
def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean day's features and label with a deterministic 80/20 train/test split."""
    split_df = assign_train_test_split(read_clean_records(spark, data_dir), ["row_id"])
    return split_df.select(
        "row_id", feature_array(PREDICTORS).alias("features"), "rainfall", "split"
    )


@named_query
def rainfall_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rainfall job and return each clean day's prediction with the holdout RMSE."""
    daily_path = table_path(data_dir, "daily_weather")
    return write_rainfall_report(spark, daily_path, new_scratch_path(spark, "rainfall"))


@named_query
def rainfall_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and intercept of the final linear model, fitted on all clean days."""
    model = fit_linear(read_clean_records(spark, data_dir), PREDICTORS, "rainfall")
    return model_coefficients(spark, model, PREDICTOR_LABELS)


@named_query
def rainfall_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise actual and predicted rainfall on the holdout; empty if there is no unique fit."""
    model, scored = fit_and_score(read_clean_records(spark, data_dir))
    summary = summarise_holdout(scored)
    return summary if model and model.unique else summary.limit(0)


@named_query
def rainfall_worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's ten largest absolute errors on the holdout, for manual review."""
    _, scored = fit_and_score(read_clean_records(spark, data_dir))
    errors = require(scored.filter(F.col("split") == "test"), "prediction").select(
        "row_id",
        "rainfall",
        "prediction",
        (F.col("prediction") - F.col("rainfall")).alias("error"),
    )
    return limit_rows(errors, 10, [F.abs("error").desc(), "row_id"])


@named_query
def rainfall_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-year-out cross-validation error for each subset of predictors."""
    records = read_clean_records(spark, data_dir).withColumn(
        "held_out_year", F.year("obs_date")
    )
    errors = cross_validate(records, PREDICTOR_LABELS, "rainfall", "held_out_year")
    return errors.withColumnRenamed("test_rows", "test_days")


@named_query
def rainfall_models_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear rainfall model for every station with at least 30 clean days."""
    return fit_per_station(read_clean_records(spark, data_dir))


@named_query
def robust_rainfall_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear rainfall model with Huber loss so that outliers do not dominate it."""
    return fit_huber_regression(read_clean_records(spark, data_dir))


@named_query
def rainfall_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-negative rainfall predictions for the latest year from a nonlinear model."""
    return predict_latest_year(read_clean_records(spark, data_dir))

"""Logistic regression for the probability of rain tomorrow, given today's averages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.operators.convex_fit import ConvexFit, fit_logistic, sigmoid
from stationlake.operators.least_squares import predict
from stationlake.operators.ordering import with_preceding_sum
from stationlake.operators.sampling import split_latest_year
from stationlake.plans.preparation.daily_records import PREDICTORS, read_clean_records

LABEL = "rain_tomorrow_binary"


def forecast_latest_year(records: DataFrame) -> tuple[ConvexFit | None, DataFrame]:
    """Fit on earlier years, and add ``probability`` to the latest year's records.

    The forecasts are empty if there is no unique finite fit.
    """
    train, test = split_latest_year(records)
    fit = fit_logistic(train, PREDICTORS, LABEL)
    scored = predict(test, fit.model) if fit else predict(test.limit(0), None)
    return fit, scored.withColumn("probability", sigmoid(F.col("prediction"))).drop(
        "prediction"
    )


def evaluate_forecasts(forecasts: DataFrame, base_rate: float) -> DataFrame:
    """Compute the exact AUC, the Brier score and a constant baseline's Brier score per year.

    All metrics are derived from the wet and dry day counts at each distinct probability.
    """
    label_counts = forecasts.groupBy(
        F.year("obs_date").alias("year"), "probability"
    ).agg(
        F.count_if(F.col(LABEL) == 1).alias("wet"),
        F.count_if(F.col(LABEL) == 0).alias("dry"),
    )
    wet_count, dry_count = F.col("wet"), F.col("dry")
    total_days = F.sum(wet_count + dry_count)
    concordant_pairs = F.sum(wet_count * (F.col("dry_below") + dry_count / 2))

    def brier_score(probability: Column) -> Column:
        return (
            F.sum(
                wet_count * F.pow(1 - probability, 2)
                + dry_count * F.pow(probability, 2)
            )
            / total_days
        )

    return (
        with_preceding_sum(label_counts, ["year"], "probability", "dry", "dry_below")
        .groupBy("year")
        .agg(
            total_days.alias("test_days"),
            F.try_divide(
                concordant_pairs, F.sum(wet_count).cast("double") * F.sum(dry_count)
            ).alias("auc"),
            brier_score(F.col("probability")).alias("brier"),
            brier_score(F.lit(base_rate)).alias("baseline_brier"),
        )
    )


@named_query
def rain_tomorrow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of next-day rain for the latest year, training on earlier years."""
    _, forecasts = forecast_latest_year(read_clean_records(spark, data_dir))
    return forecasts.select("row_id", LABEL, "probability")


@named_query
def rain_tomorrow_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rain classifier on the latest year against always predicting the base rate."""
    fit, forecasts = forecast_latest_year(read_clean_records(spark, data_dir))
    return evaluate_forecasts(forecasts, fit.mean_label if fit else 0.0).drop("year")

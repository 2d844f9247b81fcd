"""Least-squares models of daily temperatures: seasonality, trends and next-day highs."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.catalog import named_query
from stationlake.operators.least_squares import fit_groups, fit_linear, predict
from stationlake.operators.sampling import split_latest_year
from stationlake.operators.series import (
    date_ordered_window,
    repartition_by_station,
    has_consecutive_dates,
)
from stationlake.plans.preparation.station_days import (
    DAY_KEY,
    TEMPERATURE_COLUMNS,
    station_days,
)
from stationlake.sources.scratch import materialise

DAYS_PER_YEAR = 365.25


def fit_annual_harmonic(days: DataFrame, min_months: int = 6) -> DataFrame:
    """Regress each station's highs on cosine and sine terms of the day of year.

    A station needs data in at least ``min_months`` distinct calendar months to constrain the fit.
    """
    angle = F.col("day_of_year") * (2 * math.pi / DAYS_PER_YEAR)
    harmonic_terms = {"cosine": F.cos(angle), "sine": F.sin(angle)}
    month_count = F.bit_count(F.bit_or(F.expr("shiftleft(1, month)")))
    features_df = repartition_by_station(days).withColumns(harmonic_terms)
    fits = fit_groups(
        features_df,
        list(harmonic_terms),
        "tmax",
        ["station_id"],
        bounded=True,
        months=month_count,
    )

    cos_coef = F.col("coefficients")[0]
    sin_coef = F.col("coefficients")[1]
    return fits.filter(F.col("months") >= min_months).select(
        "station_id",
        F.col("rows").alias("station_days"),
        F.col("intercept").alias("base_level"),
        cos_coef.alias("cos_coef"),
        sin_coef.alias("sin_coef"),
        F.hypot(cos_coef, sin_coef).alias("amplitude"),
        (1 - F.try_divide("residual_squares", "total_squares")).alias("r_squared"),
    )


def fit_trends(days: DataFrame) -> DataFrame:
    """Fit each station's yearly trend in highs and lows, with calendar-month fixed effects.

    The slope comes from regressing temperature on the year, centred within each calendar month.
    Centring uses integer sums, so a month observed in only one year contributes exactly zero.
    """
    year = F.col("year")
    day_count = F.col("days")
    centred_year = F.col("distance")
    month_window = Window.partitionBy("station_id", "month")
    month_days = F.sum(day_count).over(month_window)
    month_year_sum = F.sum(year * day_count).over(month_window)
    sum_of_squares = F.sum(day_count * centred_year * centred_year)
    trends = (
        F.try_divide(F.sum(centred_year * F.col(name)), sum_of_squares).alias(
            f"{name}_trend"
        )
        for name in TEMPERATURE_COLUMNS
    )
    return (
        repartition_by_station(days)
        .groupBy("station_id", "month", F.year("obs_date").alias("year"))
        .agg(
            F.count("*").alias("days"),
            *(F.sum(name).alias(name) for name in TEMPERATURE_COLUMNS),
        )
        .withColumn("distance", (year * month_days - month_year_sum) / month_days)
        .groupBy("station_id")
        .agg(F.sum(day_count).alias("station_days"), *trends)
        .filter(F.col("tmax_trend").isNotNull())
    )


def forecast_highs(days: DataFrame, history_days: int = 2) -> DataFrame:
    """Predict the latest year's highs from lagged highs and lows.

    A single model is trained on the earlier years of all stations. The result is empty if there
    is no unique fit.
    """
    lag_features = {
        f"{name}_{lag}_before": F.lag(name, lag).over(date_ordered_window())
        for lag in range(1, history_days + 1)
        for name in TEMPERATURE_COLUMNS
    }
    examples = materialise(
        days.withColumns(
            {**lag_features, "complete": has_consecutive_dates(-history_days)}
        )
        .filter("complete")
        .select(*DAY_KEY, "tmax", *lag_features)
    )
    train, test = split_latest_year(examples)
    model = fit_linear(train, list(lag_features), "tmax")
    forecasts = predict(test, model).select(*DAY_KEY, "tmax", "prediction")
    return forecasts if model and model.unique else forecasts.limit(0)


@named_query
def seasonal_harmonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual harmonic to each station's highs to capture nonlinear seasonality."""
    return fit_annual_harmonic(station_days(spark, data_dir))


@named_query
def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's seasonally adjusted change in highs and lows per year."""
    return fit_trends(station_days(spark, data_dir))


@named_query
def next_day_tmax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each daily high in the latest year from the previous two days."""
    return forecast_highs(station_days(spark, data_dir))

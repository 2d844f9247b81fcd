"""Streaming inference on daily records with a saved rainfall model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.catalog import named_query
from stationlake.operators.least_squares import LinearModel, fit_linear, predict
from stationlake.operators.sampling import get_latest_year
from stationlake.plans.preparation.daily_records import (
    PREDICTORS,
    clean_records,
    read_clean_records,
)
from stationlake.sources.scratch import new_scratch_path
from stationlake.sources.tables import empty_table
from stationlake.streaming.runner import append_to_parquet, run_once, read_table_stream

_SCHEMA = "row_id long, rainfall double, prediction double"


def start_rainfall_scoring(
    daily: DataFrame, model: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append a prediction for each clean incoming record, using the model saved at ``model``."""
    scored_df = predict(
        clean_records(daily), LinearModel.load(daily.sparkSession, model)
    )
    return append_to_parquet(
        scored_df.select("row_id", "rainfall", "prediction"), target, interval
    )


@named_query
def stream_rainfall_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of the latest year's records with a linear model fitted on earlier years."""
    records_df = read_clean_records(spark, data_dir)
    year = F.year("obs_date")
    latest_year = F.lit(get_latest_year(records_df))
    model = fit_linear(records_df.filter(year < latest_year), PREDICTORS, "rainfall")
    if model is None or not model.unique:
        return empty_table(spark, _SCHEMA)

    model_path = new_scratch_path(spark, "model")
    model.save(spark, model_path)
    stream_df = read_table_stream(spark, data_dir, "daily_weather").filter(
        year == latest_year
    )
    predictions_path = run_once(start_rainfall_scoring, stream_df, model=model_path)
    return spark.read.schema(_SCHEMA).parquet(predictions_path)

"""Monthly means and the correlation of highs with lows, updated incrementally from the live feed.

Each month stores integer sums of its readings, their squares and their cross products. When a day
changes, its old contribution is subtracted and the new one added. The arithmetic is exact, so even
an extreme outlier leaves no rounding error once corrected, and no month needs a full recompute.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.catalog import named_query
from stationlake.functions.measures import scale_tenths
from stationlake.functions.statistics import correlation_from_moments
from stationlake.sources.folders import join_path
from stationlake.sources.versioned import DELETED_COLUMN, KeyedTable, by_month
from stationlake.streaming.messages import resolve_station_days
from stationlake.streaming.runner import for_each_batch, run_once, read_table_stream

MONTHLY_STATS_COLUMNS = [
    "year",
    "month",
    "station_days",
    "avg_tmax",
    "avg_tmin",
    "pearson",
]

_MONTH_KEY = ["year", "month"]
_DAY_KEY = ["obs_date", "station_id"]
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_PRODUCT_PAIRS = (("tmax", "tmax"), ("tmin", "tmin"), ("tmax", "tmin"))
_SUM_COLUMNS = ["sum_tmax", "sum_tmin", *(f"sum_{x}_{y}" for x, y in _PRODUCT_PAIRS)]
_DAYS_SCHEMA = "station_id string, obs_date date, tmax int, tmin int"
_MONTHS_SCHEMA = (
    "year int, month int, station_days long, avg_tmax double, avg_tmin double, pearson double, "
    + ", ".join(f"{name} {_EXACT_DECIMAL_TYPE}" for name in _SUM_COLUMNS)
)


def live_months(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of statistics and running sums maintained by :func:`start_monthly_means`."""
    return KeyedTable(
        spark, join_path(target, "months"), _MONTHS_SCHEMA, _MONTH_KEY, F.lit(0)
    )


def start_monthly_means(
    feed: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each month's station-day count, mean high and low, and high-low correlation."""
    spark = feed.sparkSession
    months_table = live_months(spark, target)
    days_table = KeyedTable(
        spark, join_path(target, "days"), _DAYS_SCHEMA, _DAY_KEY, by_month("obs_date")
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        previous_df = days_table.lookup(changes_df, _DAY_KEY, before=batch_id)
        deltas_df = _compute_sum_deltas(previous_df, -1).unionByName(
            _compute_sum_deltas(changes_df.filter(~F.col(DELETED_COLUMN)), 1)
        )
        sums_df = (
            deltas_df.unionByName(
                months_table.read(before=batch_id).select(*deltas_df.columns)
            )
            .groupBy(*_MONTH_KEY)
            .agg(*(F.sum(name).alias(name) for name in ("station_days", *_SUM_COLUMNS)))
        )
        months_table.apply(_with_monthly_stats(sums_df), batch_id)
        days_table.apply(changes_df, batch_id)

    return for_each_batch(resolve_station_days(feed), process_batch, target, interval)


def _compute_sum_deltas(days_df: DataFrame, sign: int) -> DataFrame:
    """Return each station-day's signed contribution to its month's running sums."""
    raw_columns = {name: F.col(name).cast("long") for name in ("tmax", "tmin")}
    terms = [
        *raw_columns.values(),
        *(raw_columns[x] * raw_columns[y] for x, y in _PRODUCT_PAIRS),
    ]
    return days_df.select(
        F.year("obs_date").alias("year"),
        F.month("obs_date").alias("month"),
        F.lit(sign).cast("long").alias("station_days"),
        *(
            (term * sign).cast(_EXACT_DECIMAL_TYPE).alias(name)
            for name, term in zip(_SUM_COLUMNS, terms)
        ),
    )


def _with_monthly_stats(sums_df: DataFrame) -> DataFrame:
    day_count = F.nullif("station_days", F.lit(0))

    def mean(name: str) -> Column:
        return F.col(f"sum_{name}").cast("double") / day_count

    def comoment(x: str, y: str) -> Column:
        # Shift by the rounded means in exact arithmetic so the floating-point correction is small.
        shift_x = F.rint(mean(x)).cast(_EXACT_DECIMAL_TYPE)
        shift_y = F.rint(mean(y)).cast(_EXACT_DECIMAL_TYPE)
        residual_x = F.col(f"sum_{x}") - shift_x * day_count
        residual_y = F.col(f"sum_{y}") - shift_y * day_count
        shifted_product_sum = (
            F.col(f"sum_{x}_{y}") - shift_x * F.col(f"sum_{y}") - shift_y * residual_x
        )
        return (
            shifted_product_sum.cast("double")
            - (residual_x * residual_y).cast("double") / day_count
        )

    tmax_moment, tmin_moment, cross_moment = (comoment(x, y) for x, y in _PRODUCT_PAIRS)
    return sums_df.withColumns(
        {
            "avg_tmax": scale_tenths(mean("tmax")),
            "avg_tmin": scale_tenths(mean("tmin")),
            "pearson": correlation_from_moments(cross_moment, tmax_moment, tmin_moment),
            DELETED_COLUMN: day_count.isNull(),
        }
    )


@named_query
def stream_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each month's mean high and low and the high-low correlation."""
    target = run_once(
        start_monthly_means, read_table_stream(spark, data_dir, "observation_feed")
    )
    return live_months(spark, target).read().select(*MONTHLY_STATS_COLUMNS)

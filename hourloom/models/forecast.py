"""Day-ahead PM2.5 forecasting: hourly concentration and daily exceedance probability.

A single global model covers all stations. Each station's historical mean is used as a feature, so
the model size does not depend on the number of stations.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    when,
)

from hourloom import defaults, storage
from hourloom.analytics.daily import compute_daily_pm25
from hourloom.functions.times import SECONDS_PER_DAY, LOCAL_TZ, add_seconds, hour_of_day
from hourloom.models.linear import (
    finite_or_null,
    fit_least_squares,
    fit_logistic_regression,
)
from hourloom.operators.lookup import join_lookup
from hourloom.operators.series import with_trailing_means
from hourloom.report import JobReport
from hourloom.schemas import HOUR_KEY
from hourloom.session import materialize, create_scratch_folder
from hourloom.sources.tables import load, read_table, table_path

# Default cutoff (local midnight): models train on earlier data and forecast from this point on.
TRAINING_END = datetime(2025, 1, 5, tzinfo=LOCAL_TZ)

# Weather variables that drive particle dispersion and washout.
_DISPERSION_COLUMNS = ("wind_speed_10m", "boundary_layer_height", "precipitation")


def _leave_one_out_mean(label_col: str, is_training: Column) -> Column:
    """Return `usual_sum / usual_n`, excluding a training row's own label to avoid leakage."""
    mean_without_label = expr(f"try_divide(usual_sum - {label_col}, usual_n - 1)")
    return when(is_training, mean_without_label).otherwise(
        expr("try_divide(usual_sum, usual_n)")
    )


def day_ahead(hours: DataFrame, cut: datetime) -> DataFrame:
    """Forecast PM2.5 24 hours ahead of each stored value at or after `cut`.

    The model predicts the change from the current value. Its features capture reversion to the
    trailing 24-hour mean and to the station's historical mean for that hour of day, plus the
    effect of weather anomalies.
    """
    hourly_df = hours.filter("pm2_5_cams IS NOT NULL").select(
        *HOUR_KEY,
        hour_of_day("datetime", LOCAL_TZ).alias("hour"),
        col("pm2_5_cams").cast("double").alias("current"),
        *_DISPERSION_COLUMNS,
    )
    baseline_df = (
        hourly_df.filter(col("datetime") < cut)
        .groupBy("location_id", "hour")
        .agg(
            F.sum(finite_or_null("current")).alias("usual_sum"),
            count(finite_or_null("current")).alias("usual_n"),
            *[avg(name).alias(f"usual_{name}") for name in _DISPERSION_COLUMNS],
        )
    )
    actuals_df = hourly_df.selectExpr(
        "location_id", "datetime AS target_time", "current AS actual"
    )
    trailing_df = with_trailing_means(hourly_df, ["location_id"], {"current": 24})
    samples_df = materialize(
        join_lookup(
            trailing_df, materialize(baseline_df), "left", ["location_id", "hour"]
        )
        .withColumn("target_time", add_seconds("datetime", SECONDS_PER_DAY))
        .join(actuals_df, ["location_id", "target_time"], "left")
    )

    is_training = col("target_time") < cut
    current = col("current")
    features = [
        col("current_mean") - current,
        _leave_one_out_mean("actual", is_training) - current,
        *[expr(f"current * ({name} - usual_{name})") for name in _DISPERSION_COLUMNS],
    ]
    predicted_change = fit_least_squares(
        samples_df.filter(is_training), features, col("actual") - current
    )
    return samples_df.filter(col("datetime") >= cut).select(
        "location_id",
        col("datetime").alias("issued_at"),
        "target_time",
        current.alias("current_pm2_5"),
        col("actual").alias("actual_pm2_5"),
        greatest(finite_or_null(current + predicted_change), lit(0.0)).alias(
            "predicted_pm2_5"
        ),
    )


def compute_forecast_rmse(forecasts_df: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of the `day_ahead` forecasts and of a persistence (no-change) baseline."""
    metrics_df = forecasts_df.selectExpr(
        "count(actual_pm2_5) AS forecasts_checked",
        "sqrt(avg(pow(predicted_pm2_5 - actual_pm2_5, 2))) AS rmse",
        "sqrt(avg(pow(current_pm2_5 - actual_pm2_5, 2))) AS rmse_of_no_change",
    )
    return metrics_df.first().asDict()


def predict_exceedance_probabilities(
    hours: DataFrame, cut: datetime, above: float
) -> DataFrame:
    """For each station-day from `cut` on, predict the probability the next day exceeds `above`.

    The model uses the log ratios of the daily level and the station's mean to that threshold.
    """
    cutoff_date = cut.astimezone(LOCAL_TZ).date()
    daily_df = materialize(compute_daily_pm25(hours))
    baseline_df = (
        daily_df.filter(col("local_day") < cutoff_date)
        .groupBy("location_id")
        .agg(
            F.sum(finite_or_null("level")).alias("usual_sum"),
            count(finite_or_null("level")).alias("usual_n"),
        )
    )
    next_day_df = daily_df.selectExpr(
        "location_id", "local_day - 1 AS local_day", "level AS next_level"
    )
    samples_df = join_lookup(
        daily_df, materialize(baseline_df), "left", spread_by=["local_day"]
    )
    samples_df = samples_df.join(next_day_df, ["location_id", "local_day"], "left")

    def log_ratio_to_threshold(level: Column) -> Column:
        return log((greatest(level, lit(0.0)) + 1) / (above + 1))

    is_training = col("local_day") + 1 < cutoff_date
    exceeded = col("next_level") > above
    features = [
        log_ratio_to_threshold(col("level")),
        log_ratio_to_threshold(
            coalesce(_leave_one_out_mean("next_level", is_training), "level")
        ),
        expr("double(weekday(local_day + 1) >= 5)"),
    ]
    probability = fit_logistic_regression(
        samples_df.filter(is_training), features, exceeded
    )
    return samples_df.filter(col("local_day") >= cutoff_date).select(
        "location_id",
        "local_day",
        exceeded.alias("exceeded_next_day"),
        probability.alias("probability"),
    )


def forecast_pm25(
    spark: SparkSession, hours: str, output_path: str, cut: datetime
) -> JobReport:
    """Train on the hourly table before `cut` and write day-ahead forecasts from `cut` on.

    The report includes the RMSE of the forecasts and of a persistence baseline.
    """
    report = JobReport("forecast-pm25", output_path)
    forecasts_df = day_ahead(read_table(spark, hours, "station_hours"), cut)
    with storage.create_version(spark, output_path) as version_dir:
        forecasts_df.write.parquet(version_dir)
    written_df = spark.read.schema(forecasts_df.schema).parquet(
        storage.current(spark, output_path)
    )
    report.tables["forecasts"] = written_df
    report.note(**compute_forecast_rmse(written_df))
    return report


def pm25_day_ahead_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_END
) -> DataFrame:
    """Return a 24-hour-ahead PM2.5 forecast for each stored hour at or after `cut`."""
    hours_path = table_path(data_dir, "station_hours")
    output_path = create_scratch_folder(spark, "forecast")
    return forecast_pm25(spark, hours_path, output_path, cut).tables["forecasts"]


def pm25_exceedance_warning(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = TRAINING_END,
    above: float = defaults.POLLUTION_THRESHOLD,
) -> DataFrame:
    """Return the next-day PM2.5 exceedance probability for each station-day from `cut` on."""
    return predict_exceedance_probabilities(
        load(spark, data_dir, "station_hours"), cut, above
    )

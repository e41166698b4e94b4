"""Per-station bias correction of the air quality model against sensor measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, least

from hourloom.operators.readings import aggregate_hourly_pm25
from hourloom.schemas import HOUR_KEY
from hourloom.sources.tables import load, load_valid_measurements

MIN_FITTED_HOURS = 48


def fit_bias_correction(readings: DataFrame, station_hours: DataFrame) -> DataFrame:
    """Fit observed = intercept + slope * modelled PM2.5 per station, by least squares.

    The coefficients and RMSE derive from a few moments, so one aggregation fits all stations.
    """
    modelled = station_hours.selectExpr(
        *HOUR_KEY, "double(pm2_5_cams) AS modelled"
    ).dropna()
    explained_variance = (
        "regr_slope(observed, modelled) * covar_pop(observed, modelled)"
    )
    return (
        aggregate_hourly_pm25(readings)
        .join(modelled, HOUR_KEY)
        .groupBy("location_id")
        .agg(
            expr("count(*) AS n_hours"),
            expr("regr_intercept(observed, modelled) AS intercept"),
            expr("regr_slope(observed, modelled) AS slope"),
            expr("sqrt(avg(pow(observed - modelled, 2))) AS rmse_before"),
            expr(
                f"sqrt(greatest(var_pop(observed) - {explained_variance}, 0)) AS rmse_after"
            ),
            expr("min(modelled) < max(modelled) AS model_varies"),
        )
        .filter(f"n_hours >= {MIN_FITTED_HOURS} AND model_varies")
        .withColumn("rmse_after", least("rmse_after", "rmse_before"))
        .drop("model_varies")
    )


def model_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's linear correction of modelled PM2.5, with RMSE before and after."""
    readings = load_valid_measurements(spark, data_dir)
    return fit_bias_correction(readings, load(spark, data_dir, "station_hours"))

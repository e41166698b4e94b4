"""Weather normalisation of PM2.5, making a station's daily values comparable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, log

from hourloom.functions.times import LOCAL_TZ, to_local_date
from hourloom.models.linear import finite_or_null, fit_per_group
from hourloom.operators.lookup import join_lookup
from hourloom.schemas import HOUR_KEY
from hourloom.session import materialize
from hourloom.sources.tables import load

PREDICTORS = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "pressure_msl",
)
MIN_HOURS = 7 * 24


def compute_weather_adjusted_pm25(station_hours: DataFrame) -> DataFrame:
    """Return each station's daily mean PM2.5, both raw and adjusted to its average weather.

    Log PM2.5 is regressed on the weather predictors per station by least squares. A station needs
    at least a week's worth of hours with positive PM2.5 and no missing predictors.
    """
    finite_cols = (
        finite_or_null(name).alias(name) for name in ("pm2_5_cams", *PREDICTORS)
    )
    valid_hours = (
        station_hours.select(*HOUR_KEY, *finite_cols).dropna().filter("pm2_5_cams > 0")
    )
    fits = fit_per_group(valid_hours, ["location_id"], PREDICTORS, log("pm2_5_cams"))
    weather_effect = sum(
        expr(f"{name}_slope * ({name} - {name}_mean)") for name in PREDICTORS
    )
    return (
        join_lookup(valid_hours, materialize(fits.filter(fits.n >= MIN_HOURS)))
        .groupBy("location_id", to_local_date("datetime", LOCAL_TZ).alias("local_day"))
        .agg(
            count("*").alias("n_hours"),
            avg("pm2_5_cams").alias("pm2_5_mean"),
            avg(col("pm2_5_cams") * exp(-weather_effect)).alias("adjusted_mean"),
            F.max("r_squared").alias("r_squared"),
        )
    )


def weather_adjusted_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily PM2.5 adjusted to the station's average weather."""
    return compute_weather_adjusted_pm25(load(spark, data_dir, "station_hours"))

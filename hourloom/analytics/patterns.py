"""Per-station pollution patterns by time of day and weather conditions."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    pmod,
    weekday,
    when,
)

from hourloom.functions.times import LOCAL_TZ, to_local_date, hour_of_day
from hourloom.operators.ranks import mean_and_median
from hourloom.schemas import AIR, WEATHER
from hourloom.sources.tables import load

WIND_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
CALM_WIND_THRESHOLD_KMH = 2
MIN_CORRELATED_HOURS = 24
_SATURDAY = 5


def compute_hourly_profile(station_hours: DataFrame) -> DataFrame:
    """Compute mean and exact median PM2.5 per station, weekend flag and local hour."""
    time_cols = {
        "is_weekend": weekday(to_local_date("datetime", LOCAL_TZ)) >= _SATURDAY,
        "local_hour": hour_of_day("datetime", LOCAL_TZ),
    }
    profile = mean_and_median(
        station_hours.withColumns(time_cols), ["location_id", *time_cols], "pm2_5_cams"
    )
    rename_map = {"n": "n_hours", "mean": "pm2_5_mean", "median": "pm2_5_median"}
    return profile.withColumnsRenamed(rename_map)


def compute_pollution_rose(station_hours: DataFrame) -> DataFrame:
    """Aggregate PM2.5 by station and upwind sector, grouping calm hours separately."""
    sector_width = 360 / len(WIND_SECTORS)
    degrees = pmod(col("wind_direction_10m").cast("double"), lit(360))
    sector_index = (
        floor((degrees + sector_width / 2) / sector_width) % len(WIND_SECTORS)
    ).cast("int")
    sector = when(col("wind_speed_10m") < CALM_WIND_THRESHOLD_KMH, "calm").otherwise(
        get(lit(WIND_SECTORS), sector_index)
    )
    n_hours = count("*")
    return (
        station_hours.dropna(
            subset=["pm2_5_cams", "wind_speed_10m", "wind_direction_10m"]
        )
        .groupBy("location_id", sector.alias("sector"))
        .agg(
            n_hours.alias("n_hours"),
            (n_hours / F.sum(n_hours).over(Window.partitionBy("location_id"))).alias(
                "hour_share"
            ),
            avg("pm2_5_cams").alias("pm2_5_mean"),
            avg("wind_speed_10m").alias("wind_speed_mean"),
        )
    )


def compute_weather_correlations(station_hours: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pollutant with each weather variable, per station.

    Wind direction is excluded because it is a circular variable. The correlation is null if a pair
    has too few observations or either column is constant.
    """
    weather_cols = [name for name in WEATHER.measures if name != "wind_direction_10m"]
    pairs = list(product(AIR.measures, weather_cols))
    stack_args = ", ".join(f"{index}, {x}, {y}" for index, (x, y) in enumerate(pairs))
    unpivoted = station_hours.selectExpr(
        "location_id", f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    )
    non_null_filter = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
    pair_stats = unpivoted.groupBy("location_id", "pair").agg(
        expr(f"count(*) {non_null_filter} AS n_hours"),
        expr(
            f"min(x) {non_null_filter} < max(x) {non_null_filter} AND min(y) {non_null_filter} < max(y) {non_null_filter} AS both_vary"
        ),
        expr("try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x))) AS r"),
    )
    is_defined = f"n_hours >= {MIN_CORRELATED_HOURS} AND both_vary AND nanvl(r, NULL) IS NOT NULL"
    return pair_stats.select(
        "location_id",
        lit(AIR.measures)[expr(f"int(pair div {len(weather_cols)})")].alias(
            "pollutant"
        ),
        lit(weather_cols)[col("pair") % len(weather_cols)].alias("weather_variable"),
        "n_hours",
        expr(f"IF({is_defined}, greatest(-1D, least(1D, r)), NULL) AS correlation"),
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's mean and median PM2.5 by local hour, for weekdays and weekends."""
    return compute_hourly_profile(load(spark, data_dir, "station_hours"))


def pollution_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's pollution rose: mean PM2.5 and share of hours by wind direction."""
    return compute_pollution_rose(load(spark, data_dir, "station_hours"))


def weather_pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation of each pollutant with each weather variable, per station."""
    return compute_weather_correlations(load(spark, data_dir, "station_hours"))

"""Daily aggregations of hourly station data, by local date."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, create_map, expr, lit

from hourloom.functions.times import LOCAL_TZ, to_local_date
from hourloom.functions.values import piecewise_linear
from hourloom.operators.ranks import rank_descending
from hourloom.operators.series import with_trailing_means
from hourloom.sources.tables import load

# A valid daily mean requires values for at least 75% of the day's hours.
MIN_HOURS_PER_DAY = 18

# Daily PM2.5 AQI breakpoints: (concentration in µg/m³, index) at each health band boundary.
AQI_BREAKPOINTS = (
    (0, 0),
    (9, 50),
    (35.4, 100),
    (55.4, 150),
    (125.4, 200),
    (225.4, 300),
    (325.4, 500),
)

# WHO 2021 short-term guideline limits in µg/m³. They apply to the daily mean, except for ozone,
# which uses the daily maximum 8-hour mean.
GUIDELINE_LIMITS = {
    "pm2_5_cams": 15.0,
    "pm10_cams": 45.0,
    "nitrogen_dioxide_cams": 25.0,
    "sulphur_dioxide_cams": 40.0,
    "carbon_monoxide_cams": 4000.0,
    "ozone_cams": 100.0,
}


def compute_daily_pm25(station_hours: DataFrame) -> DataFrame:
    """Compute mean PM2.5 (`level`) per station and `local_day`, dropping days with too few values."""
    return (
        station_hours.groupBy(
            "location_id", to_local_date("datetime", LOCAL_TZ).alias("local_day")
        )
        .agg(avg("pm2_5_cams").alias("level"), count("pm2_5_cams").alias("n_values"))
        .filter(col("n_values") >= MIN_HOURS_PER_DAY)
        .drop("n_values")
    )


def compute_daily_summaries(station_hours: DataFrame) -> DataFrame:
    """Aggregate air quality and weather per station and local day, including incomplete days."""
    peak_sort_key = "IF(pm2_5_cams IS NULL, NULL, struct(-pm2_5_cams, datetime))"
    agg_exprs = (
        "count(*) AS n_hours",
        "count(pm2_5_cams) AS pm2_5_hours",
        "avg(pm2_5_cams) AS pm2_5_mean",
        "double(max(pm2_5_cams)) AS pm2_5_max",
        f"min_by(datetime, {peak_sort_key}) AS peak_time",
        "double(min(temperature_2m)) AS temperature_min",
        "double(max(temperature_2m)) AS temperature_max",
        "sum(precipitation) AS precipitation_sum",
        "avg(wind_speed_10m) AS wind_speed_mean",
    )
    by_day = station_hours.groupBy(
        "location_id", to_local_date("datetime", LOCAL_TZ).alias("local_day")
    )
    return by_day.agg(*map(expr, agg_exprs))


def air_index(station_hours: DataFrame) -> DataFrame:
    """Compute the AQI, health band (1 to 6) and within-day rank for each station-day."""
    level = col("level")
    band = sum(
        ((level > limit).cast("int") for limit, _ in AQI_BREAKPOINTS[1:-1]), lit(1)
    )
    return rank_descending(
        compute_daily_pm25(station_hours), ["local_day"], "level", "day_rank"
    ).select(
        "location_id",
        "local_day",
        level.alias("pm2_5_mean"),
        piecewise_linear(level, AQI_BREAKPOINTS).alias("air_index"),
        band.alias("band"),
        "day_rank",
    )


def count_guideline_exceedances(station_hours: DataFrame) -> DataFrame:
    """Count days with sufficient data and days above the guideline, per station and pollutant."""

    def daily_level_expr(pollutant: str) -> Column:
        agg_func = "max" if pollutant == "ozone_cams" else "avg"
        return expr(
            f"IF(count({pollutant}) >= {MIN_HOURS_PER_DAY}, {agg_func}({pollutant}), NULL)"
        )

    limits = create_map(*map(lit, chain.from_iterable(GUIDELINE_LIMITS.items())))
    return (
        with_trailing_means(station_hours, ["location_id"], {"ozone_cams": 8})
        .withColumn("ozone_cams", expr("IF(ozone_cams_n >= 6, ozone_cams_mean, NULL)"))
        .groupBy("location_id", to_local_date("datetime", LOCAL_TZ).alias("local_day"))
        .agg(
            *[
                daily_level_expr(pollutant).alias(pollutant)
                for pollutant in GUIDELINE_LIMITS
            ]
        )
        .unpivot(
            ["location_id", "local_day"], list(GUIDELINE_LIMITS), "pollutant", "level"
        )
        .filter("level IS NOT NULL")
        .withColumn("guideline", limits[col("pollutant")])
        .groupBy("location_id", "pollutant", "guideline")
        .agg(
            expr("count(*) AS n_days"),
            expr("count_if(level > guideline) AS n_days_above"),
            expr("max(level) AS highest_level"),
            expr("max(local_day) FILTER (WHERE level > guideline) AS last_day_above"),
        )
    )


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PM2.5, temperature, precipitation and wind per station and local day."""
    return compute_daily_summaries(load(spark, data_dir, "station_hours"))


def daily_air_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily PM2.5 air quality index and health band, ranking stations within each day."""
    return air_index(load(spark, data_dir, "station_hours"))


def guideline_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days exceeding the WHO guideline for each station and pollutant."""
    return count_guideline_exceedances(load(spark, data_dir, "station_hours"))

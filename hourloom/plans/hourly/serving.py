"""Serving queries on the hourly table for the model and backend teams."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, substring_index

from hourloom.functions.times import LOCAL_TZ, format_local_timestamp
from hourloom.operators.keys import top_per_key
from hourloom.operators.quality import profile_columns
from hourloom.sources.tables import load

LATEST_HOURS = 10
_COLUMNS = (
    "datetime",
    "location_id",
    "pm2_5_cams",
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
)
LATEST_READINGS_SQL = f"""
    SELECT {", ".join(_COLUMNS)}
    FROM {{hours}}
    WHERE location_id = :station AND pm2_5_cams IS NOT NULL
    ORDER BY datetime DESC
    LIMIT {LATEST_HOURS}
"""


def run_sql(hourly_df: DataFrame, statement: str, **parameters: Any) -> DataFrame:
    """Run SQL with `{hours}` bound to `hourly_df` and each `:name` bound to a named parameter."""
    return hourly_df.sparkSession.sql(statement, parameters, hours=hourly_df)


def get_latest_per_station(hourly_df: DataFrame, n: int = LATEST_HOURS) -> DataFrame:
    """Return each station's latest `n` rows with PM2.5, formatting `datetime` in local time."""
    pm25_df = hourly_df.filter("pm2_5_cams IS NOT NULL").select(*_COLUMNS)
    latest_df = top_per_key(pm25_df, ["location_id"], [desc("datetime")], n)
    return latest_df.withColumn(
        "datetime",
        substring_index(format_local_timestamp("datetime", LOCAL_TZ), ".", 1),
    )


def latest_readings_sql(
    spark: SparkSession,
    data_dir: str,
    station: int | None = None,
    statement: str = LATEST_READINGS_SQL,
) -> DataFrame:
    """Return a station's latest ten rows with PM2.5, defaulting to the lowest ID that has any."""
    hourly_df = load(spark, data_dir, "station_hours")
    if station is None:
        station = (
            hourly_df.filter("pm2_5_cams IS NOT NULL")
            .agg(F.min("location_id"))
            .first()[0]
        )
    return run_sql(hourly_df, statement, station=station)


def latest_readings_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest ten rows with PM2.5, formatting `datetime` in local time."""
    return get_latest_per_station(
        load(spark, data_dir, "station_hours", "pm2_5_cams IS NOT NULL")
    )


def hourly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and range of each column in the stored table."""
    return profile_columns(load(spark, data_dir, "station_hours"))

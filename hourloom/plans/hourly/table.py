"""Hourly table definition shared by all load jobs."""

from pyspark.sql import DataFrame, SparkSession

from hourloom.schemas import HOUR_KEY, STATION_HOURS, TIME, struct
from hourloom.sinks.keyed_table import KeyedTable

# `loaded_run` is the timestamp of the scheduled run that inserted the row, or null if backfilled.
SCHEMA = struct(STATION_HOURS, loaded_run=TIME)
COMMENT = (
    "Modelled weather and air quality with coordinates, one row per station and hour"
)
HISTORY_BATCH = "history"


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a handle to the hourly table at `path`, which may not exist yet."""
    return KeyedTable(spark, path, SCHEMA, HOUR_KEY, "datetime")


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly table without the `loaded_run` audit column."""
    return hourly_table(spark, path).read().drop("loaded_run")

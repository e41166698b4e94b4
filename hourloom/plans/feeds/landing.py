"""Ingest history payloads into hourly CSV files partitioned by station."""

from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.types import StructType

from hourloom import defaults
from hourloom.functions.times import LOCAL_TZ, UTC, to_local_date
from hourloom.operators.keys import first_per_key, last_per_key
from hourloom.operators.payloads import accepted_of_feed, expand, rejected
from hourloom.report import JobReport
from hourloom.schemas import (
    AIR,
    AIR_WITH_DUST,
    BIGINT,
    FLOAT,
    SURFACE_WEATHER,
    TIME,
    WEATHER,
    Feed,
    struct,
)
from hourloom.session import materialize, create_scratch_folder
from hourloom.sinks.csv import write_partitioned_csv
from hourloom.sources.csv import read_csv, list_written_partitions
from hourloom.sources.stations import LIFETIME_COLUMNS, read_stations
from hourloom.sources.tables import read_table, table_path

_PARTITION_COLUMNS = ["location_id"]


def _build_landing_schema(feed: Feed) -> StructType:
    return struct(
        location_id=BIGINT, datetime=TIME, **dict.fromkeys(feed.measures, FLOAT)
    )


def read_landed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read the station-partitioned output of a landing job."""
    return read_csv(spark, path, _build_landing_schema(feed))


def _read_valid_payloads(
    spark: SparkSession, path: str, feed: Feed, report: JobReport
) -> DataFrame:
    payloads = read_table(spark, path, "history_payloads").filter(
        col("feed") == feed.name
    )
    report.flag("rejected_payloads", rejected(payloads, [feed]))
    return accepted_of_feed(payloads, feed)


def land_history(
    spark: SparkSession,
    feed: Literal["air", "weather"],
    payloads: str,
    stations: str,
    output: str,
    first_day: date = defaults.HISTORY_FIRST_DAY,
    last_day: date = defaults.HISTORY_LAST_DAY,
) -> JobReport:
    """Ingest a feed's history in local time, skipping stations that already have a partition.

    Uses each station's first accepted payload, since an ingested station is not fetched again.
    """
    report = JobReport("land-history", output)
    feed_spec = {AIR.name: AIR, WEATHER.name: WEATHER}[feed]
    station_ids = read_stations(spark, stations, _PARTITION_COLUMNS).select(
        *_PARTITION_COLUMNS
    )
    landed_ids = list_written_partitions(
        spark, output, _build_landing_schema(feed_spec), _PARTITION_COLUMNS
    )
    first_payloads = first_per_key(
        _read_valid_payloads(spark, payloads, feed_spec, report),
        _PARTITION_COLUMNS,
        "payload_id",
    )
    pending_payloads = first_payloads.join(
        station_ids, _PARTITION_COLUMNS, "left_semi"
    ).join(landed_ids, _PARTITION_COLUMNS, "left_anti")
    in_date_range = to_local_date("datetime", LOCAL_TZ).between(first_day, last_day)
    hourly_df = expand(
        materialize(pending_payloads), feed_spec, _PARTITION_COLUMNS
    ).filter(in_date_range)
    report.note(
        hours_written=write_partitioned_csv(
            hourly_df, output, _PARTITION_COLUMNS, "datetime", LOCAL_TZ
        )
    )
    report.attach(
        "stations_written",
        hourly_df.groupBy(*_PARTITION_COLUMNS).agg(count("*").alias("n_hours")),
    )
    return report


def _explode_latest_payloads(
    payloads: DataFrame, lifetimes: DataFrame, feed: Feed
) -> DataFrame:
    """Explode each station's latest payload, adding its lifetime as UTC `first_day`/`last_day`."""
    date_ranges = lifetimes.select(
        *_PARTITION_COLUMNS,
        to_local_date("start_date", UTC).alias("first_day"),
        to_local_date("end_date", UTC).alias("last_day"),
    )
    return expand(
        last_per_key(payloads, _PARTITION_COLUMNS, "payload_id").join(
            date_ranges, _PARTITION_COLUMNS
        ),
        feed,
        date_ranges.columns,
    )


def land_air_lifetimes(
    spark: SparkSession,
    payloads: str,
    stations: str,
    output: str,
    model_start: datetime = defaults.AIR_MODEL_START,
) -> JobReport:
    """Ingest air quality and dust data for each station's lifetime, clamped to `model_start`.

    Timestamps are written in UTC, and a rerun overwrites the station's partition.
    """
    report = JobReport("land-air-lifetimes", output)
    lifetimes = read_stations(spark, stations, LIFETIME_COLUMNS).select(
        *LIFETIME_COLUMNS
    )
    clamped_df = lifetimes.withColumn(
        "start_date", greatest("start_date", lit(model_start))
    )
    valid_payloads = _read_valid_payloads(spark, payloads, AIR_WITH_DUST, report)
    report.flag("stations_out_of_range", clamped_df.filter("start_date > end_date"))
    hourly_df = _explode_latest_payloads(
        valid_payloads, clamped_df.filter("start_date <= end_date"), AIR_WITH_DUST
    )
    hourly_df = hourly_df.filter(
        to_local_date("datetime", UTC).between(hourly_df.first_day, hourly_df.last_day)
    )
    hourly_df = hourly_df.drop("first_day", "last_day")
    report.note(
        hours_written=write_partitioned_csv(
            hourly_df, output, _PARTITION_COLUMNS, "datetime"
        )
    )
    return report


def land_weather_lifetimes(
    spark: SparkSession, payloads: str, stations: str, output: str
) -> JobReport:
    """Ingest the seven surface weather variables for each station's lifetime.

    The weather service uses local-time day boundaries. Timestamps are written in UTC, and a rerun
    overwrites the station's partition.
    """
    report = JobReport("land-weather-lifetimes", output)
    lifetimes = read_stations(spark, stations, LIFETIME_COLUMNS)
    valid_payloads = _read_valid_payloads(spark, payloads, SURFACE_WEATHER, report)
    hourly_df = _explode_latest_payloads(valid_payloads, lifetimes, SURFACE_WEATHER)
    hourly_df = hourly_df.filter(
        to_local_date("datetime", LOCAL_TZ).between(
            hourly_df.first_day, hourly_df.last_day
        )
    )
    hourly_df = hourly_df.drop("first_day", "last_day")
    report.note(
        hours_written=write_partitioned_csv(
            hourly_df, output, _PARTITION_COLUMNS, "datetime"
        )
    )
    return report


def _prepare_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    input_paths = table_path(data_dir, "history_payloads"), table_path(
        data_dir, "stations"
    )
    return *input_paths, create_scratch_folder(spark, "landing")


def air_history_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the modelled air history for all listed stations and read back the output."""
    return read_landed(
        spark, land_history(spark, "air", *_prepare_paths(spark, data_dir)).output, AIR
    )


def weather_history_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the modelled weather history for all listed stations and read back the output."""
    report = land_history(spark, "weather", *_prepare_paths(spark, data_dir))
    return read_landed(spark, report.output, WEATHER)


def air_history_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return air quality and dust for station lifetimes within the model's range."""
    report = land_air_lifetimes(spark, *_prepare_paths(spark, data_dir))
    return read_landed(spark, report.output, AIR_WITH_DUST)


def weather_history_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return modelled surface weather for each station's lifetime."""
    report = land_weather_lifetimes(spark, *_prepare_paths(spark, data_dir))
    return read_landed(spark, report.output, SURFACE_WEATHER)

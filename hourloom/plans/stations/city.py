"""Build a city's observed dataset from directory pages, archived readings and weather data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from hourloom import defaults
from hourloom.functions.times import (
    SECONDS_PER_HOUR,
    UTC,
    add_seconds,
    time_bucket_start,
)
from hourloom.functions.values import is_valid_concentration
from hourloom.operators.columns import create_empty_df
from hourloom.operators.lookup import join_lookup, filter_within_lifetime
from hourloom.operators.readings import pollutant_means
from hourloom.plans.stations.directory import (
    flag_invalid_entries,
    in_bounding_box,
    build_stations_from_pages,
)
from hourloom.plans.weather.export import MEASURES
from hourloom.plans.weather.stations import (
    ApprovedStations,
    assign_nearest_weather_stations,
    read_catalogue,
)
from hourloom.report import JobReport
from hourloom.schemas import BIGINT, DOUBLE, POLLUTANTS, TEXT, TIME, struct
from hourloom.session import materialize, create_scratch_folder, run_concurrently
from hourloom.sinks.csv import write_csv
from hourloom.sources.csv import KEEP_EMPTY_STRINGS, read_csv
from hourloom.sources.pages import read_location_pages
from hourloom.sources.tables import load, read_table, table_path

SCHEMA = struct(
    location_id=BIGINT,
    hour_start=TIME,
    **dict.fromkeys(["lat", "lon", *POLLUTANTS], DOUBLE),
    weather_station_id=TEXT,
    **dict.fromkeys(MEASURES.values(), DOUBLE),
)


def _aggregate_hourly_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Average valid readings by hour over each station's lifetime, with `n_valid`/`n_invalid`."""
    return (
        filter_within_lifetime(
            readings.filter(readings.parameter.isin(*POLLUTANTS)), stations
        )
        .withColumn("value", when(is_valid_concentration(), col("value")))
        .groupBy(
            "location_id",
            time_bucket_start("datetime", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            *pollutant_means(),
            expr("count(value) AS n_valid"),
            expr("count_if(value IS NULL) AS n_invalid"),
        )
    )


def _with_weather(
    hourly_df: DataFrame,
    stations: DataFrame,
    station_mapping: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    station_lookup = stations.select("location_id", "lat", "lon").join(
        station_mapping, "location_id", "left"
    )
    join_keys = ["weather_station_id", "hour_start"]
    weather_df = observations.select("station_id", "time", *MEASURES).toDF(
        *join_keys, *MEASURES.values()
    )
    mapped_ids = station_mapping.select("weather_station_id").distinct()
    weather_df = join_lookup(
        weather_df, mapped_ids, "left_semi", mapped_ids.columns, ["hour_start"]
    )
    enriched_df = join_lookup(hourly_df, station_lookup, spread_by=["hour_start"])
    return enriched_df.join(weather_df.distinct(), join_keys, "left").select(
        *SCHEMA.names
    )


def build_city_dataset(
    spark: SparkSession,
    pages: str,
    readings: str,
    catalogue: str,
    observations: str,
    output: str,
    box: defaults.Box = defaults.CITY_BOX,
    approved: ApprovedStations | None = None,
    as_of: datetime | None = None,
) -> JobReport:
    """Write a city's stations, weather station mapping and hourly readings joined with weather.

    Writes three CSV datasets under `output`: `stations`, `weather_stations` and `hours`. Stations
    without a last reading use `as_of` (default: now) as their end date. Weather comes from the
    nearest station among the `approved` IDs; if omitted, the catalogue determines approval. If the
    bounding box contains no stations, the job reports a warning and writes nothing.
    """
    report = JobReport("build-city-dataset", output)
    pages_df = read_location_pages(spark, pages)
    all_stations = build_stations_from_pages(pages_df, as_of=as_of or datetime.now(UTC))
    stations = materialize(all_stations.filter(in_bounding_box(box)))
    if stations.isEmpty():
        report.warn(stations=0, problem=f"no station lies in {box}")
        return report
    catalogue_df = read_catalogue(spark, catalogue, approved)
    weather_df = read_table(spark, observations, "weather_observations")
    station_mapping, hourly_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            assign_nearest_weather_stations(stations, materialize(catalogue_df))
        ),
        lambda: materialize(
            _aggregate_hourly_means(
                read_table(spark, readings, "measurements"), stations
            )
        ),
        lambda: flag_invalid_entries(report, pages_df),
    )
    report.note(invalid_readings=hourly_df.agg(F.sum("n_invalid")).first()[0] or 0)
    enriched_df = _with_weather(
        hourly_df.filter("n_valid > 0"), stations, station_mapping, weather_df
    )
    for name, df in {
        "stations": stations,
        "weather_stations": station_mapping,
        "hours": enriched_df,
    }.items():
        sort_columns = [key for key in SCHEMA.names[:2] if key in df.columns]
        report.note(
            **{
                name: write_csv(
                    df, f"{output}/{name}", sort_columns, byte_order_mark=True
                )
            }
        )
    return report


def find_hourly_reporting_stations(observations: DataFrame) -> DataFrame:
    """Return the `station_id` of weather stations with two observations exactly one hour apart."""
    shifted_df = observations.select(
        "station_id", add_seconds("time", SECONDS_PER_HOUR).alias("time")
    )
    return (
        observations.join(shifted_df, shifted_df.columns, "left_semi")
        .select("station_id")
        .distinct()
    )


def city_observed_dataset(
    spark: SparkSession,
    data_dir: str,
    box: defaults.Box = defaults.CITY_BOX,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Build and read back a city's hourly dataset, using weather stations that report hourly."""
    table_names = (
        "location_pages",
        "measurements",
        "weather_stations",
        "weather_observations",
    )
    input_paths = [table_path(data_dir, name) for name in table_names]
    output = create_scratch_folder(spark, "city")
    approved = find_hourly_reporting_stations(
        load(spark, data_dir, "weather_observations")
    )
    if not build_city_dataset(
        spark, *input_paths, output, box, approved, as_of
    ).figures["stations"]:
        return create_empty_df(spark, SCHEMA)
    return read_csv(spark, f"{output}/hours", SCHEMA, **KEEP_EMPTY_STRINGS)

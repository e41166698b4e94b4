"""Join the air and weather feeds on station and hour, and add station coordinates."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnull, lit, when

from hourloom import storage
from hourloom.errors import JobError
from hourloom.functions.times import LOCAL_TZ, parse_timestamp
from hourloom.operators import quality
from hourloom.operators.columns import (
    conform_to_schema,
    require_columns,
    select_available,
    stack,
)
from hourloom.operators.feeds import (
    MERGE_MODES,
    align_evenly,
    readable,
    parse_timestamps,
)
from hourloom.operators.keys import has_null, last_per_key
from hourloom.operators.lookup import attach_coordinates
from hourloom.report import JobReport
from hourloom.schemas import (
    AIR,
    BIGINT,
    DOUBLE,
    HOUR_KEY,
    HOURLY_MEASURES,
    TEXT,
    TIME,
    WEATHER,
    Feed,
    struct,
)
from hourloom.session import materialize, create_scratch_folder, run_concurrently
from hourloom.sinks.csv import write_csv
from hourloom.sources.csv import read_by_header, read_csv
from hourloom.sources.stations import read_stations
from hourloom.sources.tables import load

# Schema of the merged dataset. Downstream consumers depend on this column order.
MERGED_SCHEMA = struct(
    datetime=TEXT,
    **dict.fromkeys(AIR.measures, DOUBLE),
    location_id=BIGINT,
    **dict.fromkeys(WEATHER.measures, DOUBLE),
    lat=DOUBLE,
    lon=DOUBLE,
)


def build_merged_hours(
    air: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    mode: str = "outer",
    largest_key: int | None = None,
) -> DataFrame:
    """Join two feeds with parsed timestamps, add coordinates and select columns in schema order."""
    joined_df = align_evenly(air, weather, mode, largest_key=largest_key)
    return select_available(
        attach_coordinates(joined_df, stations), MERGED_SCHEMA.names
    )


def read_hourly_csv(
    spark: SparkSession, path: str, dataset_name: str, multiline: bool = False
) -> DataFrame:
    """Read the known columns of a feed or merged dataset, parsing `datetime` as a timestamp.

    Rows without a station ID or a parseable timestamp keep the raw timestamp in `time_text`.
    """
    raw_df = read_by_header(spark, path, MERGED_SCHEMA, multiLine=multiline)
    raw_df = select_available(
        require_columns(raw_df, HOUR_KEY, dataset_name), MERGED_SCHEMA.names
    )
    parsed_df = raw_df.withColumns(
        {"time_text": raw_df.datetime, "datetime": parse_timestamp("datetime")}
    )
    return parsed_df.withColumn(
        "time_text", when(has_null(HOUR_KEY), parsed_df.time_text)
    )


def _report_quality(report: JobReport, stored: DataFrame) -> None:
    report.note(
        datasets=[row.asDict() for row in quality.summarize_datasets(stored).collect()],
        null_shares=[row.asDict() for row in quality.null_shares(stored).collect()],
    )
    missing_coords_df = stored.filter("dataset = 'merged' AND n_filled['lat'] = 0")
    report.flag(
        "stations_without_coordinates",
        missing_coords_df.select("location_id", "n_rows"),
    )


def merge_feeds(
    spark: SparkSession,
    air: str,
    weather: str,
    stations: str,
    output: str,
    mode: Literal["outer", "inner", "left", "right"] = "outer",
    strict: bool = False,
    multiline: bool = False,
) -> JobReport:
    """Merge the combined air and weather CSVs into the final dataset, written in local time.

    Rows without a station ID or a parseable timestamp are quarantined; with `strict`, they also
    fail the job. Use `multiline` for quoted line breaks; each file is then read by a single task.
    """
    report = JobReport("merge-feeds", output)
    storage.require_inputs(spark, air=air, weather=weather, stations=stations)
    stations_df = read_stations(spark, stations)

    def materialize_feed(path: str, feed: Feed) -> DataFrame:
        df = read_hourly_csv(spark, path, feed.name, multiline)
        return materialize(
            select_available(df, [*HOUR_KEY, "time_text", *feed.measures])
        )

    feed_dfs = run_concurrently(
        spark,
        lambda: materialize_feed(air, AIR),
        lambda: materialize_feed(weather, WEATHER),
    )
    null_key_df = stack({"air": feed_dfs[0], "weather": feed_dfs[1]}, "feed").filter(
        has_null(HOUR_KEY)
    )
    station_metrics = quality.with_coordinate_counts(
        quality.compute_station_quality(*feed_dfs, mode), stations_df
    )
    null_key_count, station_metrics = run_concurrently(
        spark,
        partial(report.flag, "unreadable_rows", null_key_df),
        partial(report.attach, "quality_by_station", station_metrics),
    )
    if null_key_count and strict:
        raise JobError(
            f"rows lack a station or a readable time: {report.paths['unreadable_rows']}"
        )

    def write_merged() -> int:
        valid_dfs = [df.filter(~has_null(HOUR_KEY)) for df in feed_dfs]
        largest_key = station_metrics.agg(F.max("largest_key")).first()[0]
        return write_csv(
            build_merged_hours(*valid_dfs, stations_df, mode, largest_key),
            output,
            HOUR_KEY,
            LOCAL_TZ,
        )

    row_count, _ = run_concurrently(
        spark, write_merged, partial(_report_quality, report, station_metrics)
    )
    report.note(rows_written=row_count)
    return report


def air_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CSV copies of the feed and station tables and read back the output."""
    scratch_dir = create_scratch_folder(spark, "merge")
    input_paths = {
        name: f"{scratch_dir}/{name}"
        for name in ("air_hourly", "weather_hourly", "stations")
    }
    copy_tasks = [
        partial(write_csv, load(spark, data_dir, name), input_paths[name])
        for name in input_paths
    ]
    run_concurrently(spark, *copy_tasks)
    report = merge_feeds(
        spark, *input_paths.values(), f"{scratch_dir}/merged", multiline=True
    )
    return read_csv(spark, report.output, MERGED_SCHEMA)


def feeds_merge_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inner, left and right joins of the feeds, labelled by `merge_mode`.

    All three derive from one outer join. `row_id` and `landed_at` always come from the air feed.
    """
    air = readable(load(spark, data_dir, "air_hourly")).withColumn("has_air", lit(True))
    weather = readable(load(spark, data_dir, "weather_hourly")).withColumn(
        "has_weather", lit(True)
    )
    modes = {mode: spec for mode, spec in MERGE_MODES.items() if mode != "outer"}
    matching_modes = (
        when(
            isnull("has_weather"),
            lit([mode for mode, spec in modes.items() if spec.air]),
        )
        .when(
            isnull("has_air"),
            lit([mode for mode, spec in modes.items() if spec.weather]),
        )
        .otherwise(lit(list(modes)))
    )
    return (
        align_evenly(air, weather)
        .withColumn("merge_mode", explode(matching_modes))
        .selectExpr(
            "merge_mode",
            *HOUR_KEY,
            "row_id",
            "landed_at",
            *AIR.measures,
            *WEATHER.measures,
        )
    )


def feed_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest air row per station and hour, parsing naive timestamps as local time."""
    air = readable(load(spark, data_dir, "air_hourly"), LOCAL_TZ)
    versions = air.selectExpr(*HOUR_KEY, *AIR.measures, "row_id")
    return last_per_key(versions, HOUR_KEY, "row_id", count_as="n_versions")


def sources_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored table and both feeds by column name."""
    sources = {
        "stored": load(spark, data_dir, "station_hours"),
        "air": parse_timestamps(load(spark, data_dir, "air_hourly")),
        "weather": parse_timestamps(load(spark, data_dir, "weather_hourly")),
    }
    numeric_fields = dict.fromkeys([*HOURLY_MEASURES, "lat", "lon"], DOUBLE)
    schema = struct(source=TEXT, location_id=BIGINT, datetime=TIME, **numeric_fields)
    return conform_to_schema(
        stack(sources, "source").drop("row_id", "landed_at"), schema
    )

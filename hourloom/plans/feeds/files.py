"""Validate a landing folder of per-station feed files and combine them into one dataset."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    col,
    count,
    create_map,
    explode,
    expr,
    format_string,
    get,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from hourloom import storage
from hourloom.errors import JobError
from hourloom.functions.times import LOCAL_TZ
from hourloom.operators.columns import ALIASES
from hourloom.operators.feeds import parse_timestamps
from hourloom.report import JobReport
from hourloom.schemas import (
    AIR_WITH_DUST,
    BIGINT,
    DOUBLE,
    FEEDS,
    HOUR_KEY,
    TIME,
    WEATHER,
    struct,
)
from hourloom.session import materialize, create_scratch_folder
from hourloom.sinks.csv import write_csv
from hourloom.sources import feed_files
from hourloom.sources.csv import read_csv
from hourloom.sources.replay import restore_feed_files
from hourloom.sources.stations import read_stations
from hourloom.sources.tables import load, table_path

_FEEDS = {"air": AIR_WITH_DUST, "weather": WEATHER}
COMBINED_SCHEMAS = {
    "air": struct(
        datetime=TIME,
        **dict.fromkeys(AIR_WITH_DUST.measures, DOUBLE),
        location_id=BIGINT,
    ),
    "weather": struct(
        location_id=BIGINT, datetime=TIME, **dict.fromkeys(WEATHER.measures, DOUBLE)
    ),
}


def _explode_feeds(df: DataFrame) -> DataFrame:
    return df.withColumn("feed", explode(lit([feed.name for feed in FEEDS])))


def completeness(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Count files, stations with and without a file, and files matching no station, per feed."""
    file_counts = (
        files.select(
            feed_files.feed_from_csv_path().alias("feed"),
            feed_files.station_id_from_suffix().alias("location_id"),
        )
        .filter("feed IS NOT NULL")
        .groupBy("feed", "location_id")
        .agg(count("*").alias("n_files"))
    )
    expected = _explode_feeds(
        stations.select("location_id", lit(True).alias("is_listed"))
    )
    counts = (
        file_counts.join(expected, ["feed", "location_id"], "full")
        .groupBy("feed")
        .agg(
            expr("sum(n_files) AS n_files"),
            expr("count(is_listed) AS n_stations"),
            expr("count_if(is_listed AND n_files IS NOT NULL) AS n_landed"),
            expr("count_if(is_listed AND n_files IS NULL) AS n_missing"),
            expr("sum(n_files) FILTER (WHERE is_listed IS NULL) AS n_stray"),
        )
    )
    return (
        _explode_feeds(files.sparkSession.range(1).select())
        .join(counts, "feed", "left")
        .fillna(0)
    )


def find_pending_downloads(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station and feed whose expected file path has no exact match in `files`."""
    prefixes = create_map(
        *[lit(item) for feed in FEEDS for item in (feed.name, feed.file_prefix)]
    )
    path = format_string("%s/%s%s.csv", "feed", prefixes[col("feed")], "location_id")
    expected = _explode_feeds(stations).select(
        "location_id", "feed", path.alias("expected_path"), "lat", "lon"
    )
    return expected.join(files, expected.expected_path == files.file_path, "left_anti")


def validate_headers(files: DataFrame) -> DataFrame:
    """Resolve column aliases in each feed file's header and list any missing required columns."""
    output_prefixes = {
        "datetime": "datetime",
        "location_id": "id",
        "lat": "lat",
        "lon": "lon",
    }
    resolved = {
        f"{prefix}_column": get(
            "header", feed_files.header_position(ALIASES[canonical_name])
        )
        for canonical_name, prefix in output_prefixes.items()
    }
    required = create_map(
        *[lit(item) for feed in FEEDS for item in (feed.name, feed.measures)]
    )
    missing_columns = array_append(
        array_except(required[col("feed")], "folded"),
        when(isnull("datetime_column"), "datetime"),
    )
    csv_files = files.withColumn("feed", feed_files.feed_from_csv_path()).filter(
        "feed IS NOT NULL"
    )
    return (
        feed_files.with_header(csv_files)
        .withColumns(resolved)
        .select(
            "file_path",
            size("header").alias("n_columns"),
            *resolved,
            array_join(sort_array(missing_columns), ",").alias("missing_columns"),
        )
    )


def check_landing(spark: SparkSession, landing: str, stations: str) -> JobReport:
    """Compare the files in a landing folder with the station list."""
    report = JobReport("check-landing", landing)
    station_ids = read_stations(spark, stations, ["location_id"])
    if missing_feeds := [
        feed for feed in _FEEDS if not storage.exists(spark, f"{landing}/{feed}")
    ]:
        report.warn(missing_folders=missing_feeds)
    counts = materialize(
        completeness(feed_files.list_files(spark, landing), station_ids)
    )
    report.tables["completeness"] = counts
    for row in counts.collect():
        metrics = row.asDict()
        (report.warn if row.n_missing else report.note)(
            **{metrics.pop("feed"): metrics}
        )
    return report


def combine_feed(
    spark: SparkSession,
    feed: Literal["air", "weather"],
    landing: str,
    output: str,
    strict: bool = False,
) -> JobReport:
    """Combine a feed's per-station files into one CSV dataset, sorted by station and time.

    The station id is parsed from the file name. '.csv' files without one are reported and skipped,
    or fail the job if `strict` is set. Lines without a parseable timestamp are quarantined.
    """
    report = JobReport("combine-feed", output)
    storage.require_inputs(spark, landing=f"{landing}/{feed}")
    files = feed_files.read_landed_files(spark, spark.read, landing, feed)
    station_id = feed_files.station_id_from_filename(_FEEDS[feed])
    files_without_id = files.filter(station_id.isNull()).select("file_path")
    if report.flag("files_without_id", files_without_id) and strict:
        raise JobError(f"files have no station id: {report.paths['files_without_id']}")

    files = files.filter(station_id.isNotNull())
    chunks = feed_files.split_into_chunks(files).withColumn("location_id", station_id)
    lines = parse_timestamps(feed_files.parse_data_lines(chunks, _FEEDS[feed]))
    lines = materialize(lines.withColumn("line", when(isnull("datetime"), col("line"))))
    report.flag(
        "unreadable_lines", lines.filter("datetime IS NULL").select("file_path", "line")
    )
    valid_rows = lines.filter("datetime IS NOT NULL").select(
        *COMBINED_SCHEMAS[feed].names
    )
    report.note(
        files_read=files.count(),
        rows_written=write_csv(valid_rows, output, HOUR_KEY, LOCAL_TZ),
    )
    return report


def _restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing = create_scratch_folder(spark, "landing")
    restore_feed_files(load(spark, data_dir, "feed_files"), landing)
    return landing


def _combine_and_read_feed(
    spark: SparkSession, data_dir: str, feed: Literal["air", "weather"]
) -> DataFrame:
    output = create_scratch_folder(spark, feed)
    combine_feed(spark, feed, _restore_landing_folder(spark, data_dir), output)
    return read_csv(spark, output, COMBINED_SCHEMAS[feed])


def air_files_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the per-station air files and read back the resulting CSV."""
    return _combine_and_read_feed(spark, data_dir, "air")


def weather_files_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the per-station weather files of both naming schemes and read back the CSV."""
    return _combine_and_read_feed(spark, data_dir, "weather")


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed file counts per feed, compared against the station list."""
    landing = _restore_landing_folder(spark, data_dir)
    return check_landing(spark, landing, table_path(data_dir, "stations")).tables[
        "completeness"
    ]


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station and feed that has no file yet, for resuming a download."""
    return find_pending_downloads(
        load(spark, data_dir, "feed_files"), load(spark, data_dir, "stations")
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved column aliases and missing required columns for each landed file."""
    return validate_headers(load(spark, data_dir, "feed_files"))

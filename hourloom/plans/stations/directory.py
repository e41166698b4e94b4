"""Build and refresh the station list from the station directory's JSON pages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    isnull,
    least,
    lit,
    struct,
    when,
)

from hourloom import defaults
from hourloom.functions.text import is_json
from hourloom.functions.times import UTC, to_local_date, format_month
from hourloom.operators.keys import last_per_key
from hourloom.report import JobReport
from hourloom.schemas import STATIONS
from hourloom.session import create_scratch_folder
from hourloom.sinks.csv import write_csv
from hourloom.sources.pages import (
    LOCATION_ENTRY_SCHEMA,
    parse_location_entries,
    read_location_pages,
    results,
)
from hourloom.sources.stations import read_stations
from hourloom.sources.tables import load, table_path

PREVIEW_ROWS = 5


def _validation_status(require_coordinates: bool = True) -> Column:
    missing_coordinates = expr("lat IS NULL OR lon IS NULL") & lit(require_coordinates)
    return (
        when(isnull("location_id"), "no_id")
        .when(missing_coordinates, "no_coordinates")
        .when(isnull("first_time"), "no_first_time")
        .otherwise("valid")
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return last_per_key(entries, ["location_id"], struct("page_id", "position"))


def in_bounding_box(box: defaults.Box) -> Column:
    """Return a predicate that is true when `lat` and `lon` are within the bounding box."""
    within_west_bound = col("lon") >= box.west
    within_east_bound = col("lon") <= box.east
    in_lon_range = (
        within_west_bound & within_east_bound
        if box.west <= box.east
        else within_west_bound | within_east_bound
    )
    return in_lon_range & col("lat").between(box.south, box.north)


def build_stations_from_pages(
    pages_df: DataFrame, require_coordinates: bool = True, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per station ID, built from its latest valid entry.

    A missing name defaults to 'Unknown'. If there is no last reading, `end_date` falls back to
    `as_of`, then to the fetch timestamp.
    """
    valid_entries = parse_location_entries(pages_df).filter(
        _validation_status(require_coordinates) == "valid"
    )
    return _get_latest_entries(valid_entries).select(
        "location_id",
        expr("coalesce(name, 'Unknown') AS name"),
        col("first_time").alias("start_date"),
        coalesce("last_time", lit(as_of), "fetched_at").alias("end_date"),
        "lat",
        "lon",
    )


def upsert_stations(existing_df: DataFrame, crawled_df: DataFrame) -> DataFrame:
    """Upsert crawled stations into the list; `status` is added, changed, unchanged or not_seen."""
    attributes = struct(*STATIONS.names[1:])
    joined_df = existing_df.select("location_id", attributes.alias("listed")).join(
        crawled_df.select("location_id", attributes.alias("crawled")),
        "location_id",
        "full",
    )
    status_expr = """
        CASE WHEN listed IS NULL THEN 'added'
             WHEN crawled IS NULL THEN 'not_seen'
             WHEN listed <=> crawled THEN 'unchanged'
             ELSE 'changed'
        END AS status
    """
    merged_df = joined_df.selectExpr(
        "location_id", "coalesce(crawled, listed) AS station", status_expr
    )
    return merged_df.select("location_id", "station.*", "status")


def flag_invalid_entries(
    report: JobReport, pages_df: DataFrame, require_coordinates: bool = True
) -> None:
    """Flag unparseable pages and invalid entries in the report, with a reason for each."""
    reason = when(isnull("body"), "no_body").when(~is_json("body"), "invalid_json")
    invalid_pages = pages_df.filter(results().isNull()).withColumn(
        "reason", reason.otherwise("no_results")
    )
    report.flag("unreadable_pages", invalid_pages)
    entries = parse_location_entries(pages_df).withColumn(
        "reason", _validation_status(require_coordinates)
    )
    report.flag("skipped_entries", entries.filter("reason <> 'valid'"))


def build_station_table(
    spark: SparkSession,
    pages: str,
    output: str,
    require_coordinates: bool = True,
    box: defaults.Box | None = None,
    byte_order_mark: bool = False,
) -> JobReport:
    """Write the station list as CSV from the directory pages, skipping incomplete entries.

    If `box` is set, only stations whose latest valid entry falls within it are included.
    """
    report = JobReport("build-station-table", output)
    pages_df = read_location_pages(spark, pages)
    flag_invalid_entries(report, pages_df, require_coordinates)
    stations = build_stations_from_pages(pages_df, require_coordinates)
    stations = stations.filter(in_bounding_box(box)) if box else stations
    station_count = write_csv(
        stations, output, ["location_id"], byte_order_mark=byte_order_mark
    )
    report.note(stations=station_count)
    preview = read_stations(spark, output).orderBy("location_id").take(PREVIEW_ROWS)
    report.note(preview=[station.asDict() for station in preview])
    return report


def refresh_station_list(
    spark: SparkSession, pages: str, stations: str, output: str
) -> JobReport:
    """Update the station list from a new crawl and record each station's change status.

    `output` may be the same path as `stations`: the old version is kept until the write completes.
    """
    report = JobReport("refresh-station-list", output)
    existing_df = read_stations(spark, stations, STATIONS.names)
    pages_df = read_location_pages(spark, pages)
    flag_invalid_entries(report, pages_df)
    refreshed_df = upsert_stations(existing_df, build_stations_from_pages(pages_df))
    report.note(stations=write_csv(refreshed_df, output, ["location_id"]))
    status_counts = read_stations(spark, output).groupBy("status").count()
    report.note(by_status=dict(status_counts.collect()))
    return report


def station_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station list from the directory pages and read back the CSV output."""
    output = create_scratch_folder(spark, "stations")
    build_station_table(spark, table_path(data_dir, "location_pages"), output)
    return read_stations(spark, output)


def station_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the station list from the directory pages and return it with change statuses."""
    output = create_scratch_folder(spark, "stations")
    input_paths = table_path(data_dir, "location_pages"), table_path(
        data_dir, "stations"
    )
    refresh_station_list(spark, *input_paths, output)
    return read_stations(spark, output)


def location_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first station in each directory response, with its name, country and full JSON."""
    pages_df = load(spark, data_dir, "location_pages").select(
        "page_id", results().alias("results")
    )
    first_entries = pages_df.filter("size(results) > 0").selectExpr(
        "page_id",
        "size(results) AS n_results",
        "coalesce(results[0], 'null') AS entry_json",
    )
    return first_entries.withColumn(
        "entry", from_json("entry_json", LOCATION_ENTRY_SCHEMA)
    ).selectExpr(
        "page_id",
        "n_results",
        "entry.id AS location_id",
        "entry.name",
        "entry.country.name AS country_name",
        "entry_json",
    )


def active_stations_in_box(
    spark: SparkSession,
    data_dir: str,
    box: defaults.Box = defaults.CITY_BOX,
    since: datetime = defaults.CRAWL_START,
) -> DataFrame:
    """Return stations whose latest entry is within `box` and has a reading at or after `since`."""
    entries = parse_location_entries(load(spark, data_dir, "location_pages"))
    return (
        _get_latest_entries(entries.filter("location_id IS NOT NULL"))
        .filter(in_bounding_box(box))
        .filter(col("last_time") >= since)
        .select("location_id", "name", "lat", "lon", "first_time", "last_time")
    )


def location_crawl_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Count directory entries by validation status and find the first archive month to scan."""
    entries = parse_location_entries(load(spark, data_dir, "location_pages"))
    earliest_start = when(
        col("outcome") == "valid", least(F.min("first_time"), lit(as_of))
    )
    return (
        entries.withColumn("outcome", _validation_status())
        .groupBy("outcome")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("location_id").alias("n_ids"),
            earliest_start.alias("earliest_start"),
        )
        .withColumn("scan_from", format_month(to_local_date("earliest_start", UTC)))
    )

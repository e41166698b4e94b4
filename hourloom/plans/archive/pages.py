"""Extract sensor readings from the pages fetched from the readings service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from hourloom.functions.text import is_json
from hourloom.operators.keys import last_per_key
from hourloom.report import JobReport
from hourloom.schemas import BIGINT, DOUBLE, INT, TEXT, TIME, struct
from hourloom.session import materialize, create_scratch_folder
from hourloom.sinks.csv import write_partitioned_csv
from hourloom.sources.csv import KEEP_EMPTY_STRINGS, read_csv, list_written_partitions
from hourloom.sources.pages import parse_reading_entries
from hourloom.sources.tables import read_table, table_path

SCHEMA = struct(
    page_id=BIGINT,
    record_no=INT,
    location_id=BIGINT,
    sensors_id=BIGINT,
    datetime=TIME,
    parameter=TEXT,
    units=TEXT,
    value=DOUBLE,
)
_REQUEST_KEY = ["location_id", "window_start", "page_no"]
_PARTITION_COLUMNS = ["location_id"]


def page_failure_reason() -> Column:
    """Return the reason a fetched page is unusable, or null if it is valid."""
    http_error = when(
        col("http_status") != 200, format_string("status_%d", "http_status")
    )
    return http_error.when(~is_json("body"), "invalid_json")


def collect_pages(spark: SparkSession, pages: str, output: str) -> JobReport:
    """Write the readings from all fetched pages as CSV, partitioned by station.

    Pages fetched more than once are deduplicated to the latest successful response. Deduplication
    uses only ids, so the bodies of discarded pages are never shuffled or parsed into rows.
    """
    report = JobReport("collect-pages", output)
    fetched_pages = read_table(spark, pages, "measurement_pages")
    attempts = materialize(
        fetched_pages.withColumn("reason", page_failure_reason()).drop("body")
    )
    report.flag("failed_pages", attempts.filter("reason IS NOT NULL"))
    latest_pages = last_per_key(
        attempts.filter("reason IS NULL"), _REQUEST_KEY, "page_id"
    )
    readings = parse_reading_entries(
        fetched_pages.join(latest_pages, "page_id", "left_semi")
    )
    report.note(
        rows_written=write_partitioned_csv(
            readings, output, _PARTITION_COLUMNS, "datetime"
        )
    )
    written = list_written_partitions(spark, output, SCHEMA, _PARTITION_COLUMNS)
    requested = attempts.select(*_PARTITION_COLUMNS).distinct()
    report.flag(
        "stations_without_readings",
        requested.join(written, _PARTITION_COLUMNS, "left_anti"),
    )
    return report


def measurement_pages_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `collect_pages` and read the readings back from its partitioned CSV output."""
    output = create_scratch_folder(spark, "pages")
    collect_pages(spark, table_path(data_dir, "measurement_pages"), output)
    return read_csv(spark, output, SCHEMA, **KEEP_EMPTY_STRINGS)

"""Data quality audits for the feeds, intended to catch problems before a merge or load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from hourloom.operators import quality
from hourloom.operators.columns import stack
from hourloom.operators.feeds import (
    MERGE_MODES,
    key_census,
    merged_row_count,
    parse_timestamps,
)
from hourloom.operators.payloads import rejected
from hourloom.report import JobReport
from hourloom.schemas import HOUR_KEY
from hourloom.session import create_scratch_folder
from hourloom.sources.tables import load, read_table, table_path


def _load_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        parse_timestamps(load(spark, data_dir, name))
        for name in ("air_hourly", "weather_hourly")
    ]


def _count_rows_per_valid_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_census(*_load_feeds(spark, data_dir)).filter("datetime IS NOT NULL")


def quarantine_payloads(
    spark: SparkSession, history: str, recent: str, output: str
) -> JobReport:
    """Copy payloads that cannot be parsed into hourly rows to `output`, in full, with a reason."""
    report = JobReport("quarantine-payloads", output)
    sources = {
        "history": read_table(spark, history, "history_payloads"),
        "recent": read_table(spark, recent, "recent_payloads"),
    }
    report.flag("rejected_payloads", rejected(stack(sources, "source")))
    return report


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `quarantine_payloads` and return the rejected payloads with their rejection reasons."""
    input_paths = table_path(data_dir, "history_payloads"), table_path(
        data_dir, "recent_payloads"
    )
    report = quarantine_payloads(
        spark, *input_paths, create_scratch_folder(spark, "quarantine")
    )
    columns = "source", "payload_id", "location_id", "feed", "reason", "n_times"
    return report.tables["rejected_payloads"].select(*columns)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicate keys, stations and time range for both feeds and their merge."""
    feed_keys = [feed.select(*HOUR_KEY) for feed in _load_feeds(spark, data_dir)]
    return quality.summarize_datasets(quality.compute_station_quality(*feed_keys))


def feed_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate of each column that contains nulls, for both feeds and their merge."""
    station_quality = quality.compute_station_quality(*_load_feeds(spark, data_dir))
    stations = load(spark, data_dir, "stations")
    return quality.null_shares(
        quality.with_coordinate_counts(station_quality, stations)
    )


def merge_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's row count per feed and its expected row count per merge mode."""
    return (
        _count_rows_per_valid_key(spark, data_dir)
        .groupBy("location_id")
        .agg(
            F.sum("n_air").alias("n_air"),
            F.sum("n_weather").alias("n_weather"),
            *[F.sum(merged_row_count(mode)).alias(f"n_{mode}") for mode in MERGE_MODES],
        )
    )


def backfill_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that would fail an append: those duplicated in a feed or already stored."""
    existing_keys = load(spark, data_dir, "station_hours").select(
        *HOUR_KEY, lit(True).alias("is_stored")
    )
    return (
        _count_rows_per_valid_key(spark, data_dir)
        .join(existing_keys, HOUR_KEY, "left")
        .fillna({"is_stored": False})
        .filter("n_air > 1 OR n_weather > 1 OR is_stored")
    )


def stations_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station ids that have data but are not in the station list, so lack coordinates."""
    tables = {
        "air_rows": "air_hourly",
        "weather_rows": "weather_hourly",
        "measurements": "measurements",
    }
    ids_by_source = {
        label: load(spark, data_dir, name).select("location_id")
        for label, name in tables.items()
    }
    count_exprs = [
        expr(f"count_if(source = '{label}') AS n_{label}") for label in tables
    ]
    station_counts = (
        stack(ids_by_source, "source").groupBy("location_id").agg(*count_exprs)
    )
    return station_counts.join(
        load(spark, data_dir, "stations"), "location_id", "left_anti"
    )

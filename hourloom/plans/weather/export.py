"""Export hourly weather observations, partitioned by station."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    when,
)

from hourloom import defaults
from hourloom.functions.text import truncate_partition_value, slugify
from hourloom.functions.times import UTC
from hourloom.operators.columns import conform_to_schema
from hourloom.operators.lookup import join_lookup
from hourloom.plans.weather.stations import ApprovedStations, read_catalogue
from hourloom.report import JobReport
from hourloom.schemas import DOUBLE, TEXT, TIME, struct
from hourloom.session import tune_for_small_files, materialize, create_scratch_folder
from hourloom.sinks.csv import write_partitioned_csv
from hourloom.sources.csv import KEEP_EMPTY_STRINGS, read_csv, list_written_partitions
from hourloom.sources.tables import read_table, table_path

# Output column names. The `_ref` suffix distinguishes observed measures from modelled ones.
MEASURES = {
    name: f"{name}_ref" for name in ("temp", "rhum", "prcp", "wdir", "wspd", "pres")
}
SCHEMA = struct(
    station_id=TEXT,
    time=TIME,
    file_label=TEXT,
    **dict.fromkeys(MEASURES.values(), DOUBLE),
)


def _file_label() -> Column:
    locality = expr(
        "coalesce(address.city_district, address.suburb, address.city, 'Unknown')"
    )
    country = expr("coalesce(address.country_code, 'un')")
    slug = when(isnotnull("address"), slugify(concat(locality, lit("_"), country)))
    return concat_ws("_", lit("weather"), "station_id", coalesce(slug, "station_id"))


def build_labelled_reports(observations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Deduplicate observations, rename measures and add a file label from the station's address.

    Stations that are in the catalogue but not approved are excluded. Stations missing from the
    catalogue are kept and labelled by ID.
    """
    labels = catalogue.select(
        "station_id", "has_hourly", _file_label().alias("file_label")
    )
    weather_df = observations.withColumnsRenamed(MEASURES)
    weather_df = weather_df.select(
        *[name for name in weather_df.columns if name in SCHEMA.names]
    ).distinct()
    fallback_label = concat_ws("_", lit("weather"), "station_id", "station_id")
    labelled_df = (
        join_lookup(weather_df, labels, "left", ["station_id"], ["time"])
        .filter("has_hourly OR file_label IS NULL")
        .withColumn("file_label", coalesce("file_label", fallback_label))
    )
    return conform_to_schema(labelled_df.drop("has_hourly"), SCHEMA)


def export_weather(
    spark: SparkSession,
    observations: str,
    catalogue: str,
    output: str,
    start: datetime = defaults.WEATHER_REPORTS_START,
    end: datetime | None = None,
    approved: ApprovedStations | None = None,
) -> JobReport:
    """Write observations up to `end` (default: now) as CSV partitioned by station and label.

    Stations that already have a partition are skipped. Labels too long for a directory name are
    truncated in the partition path and reported; the `file_label` column keeps the full value.
    """
    report = JobReport("export-weather", output)
    weather_df = read_table(spark, observations, "weather_observations")
    weather_df = weather_df.filter(
        weather_df.time.between(start, end or datetime.now(UTC))
    )
    exported_ids = list_written_partitions(
        spark, output, struct(station=TEXT), ["station"]
    ).toDF("station_id")
    pending_df = join_lookup(
        weather_df, exported_ids, "left_anti", ["station_id"], ["time"]
    )
    labelled_df = build_labelled_reports(
        pending_df, read_catalogue(spark, catalogue, approved)
    )
    partition_label = truncate_partition_value(col("file_label"), "label")
    partition_columns = {"station": col("station_id"), "label": partition_label}
    row_count = write_partitioned_csv(
        labelled_df.withColumns(partition_columns),
        output,
        list(partition_columns),
        "time",
    )
    report.note(rows_written=row_count)
    truncated_labels = labelled_df.filter(
        partition_label != labelled_df.file_label
    ).select("station_id", "file_label")
    report.flag("labels_too_long_for_a_folder", truncated_labels.distinct())
    return report


def reference_weather_export(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Export hourly reference weather since 2022 and read back the partitioned output."""
    input_paths = table_path(data_dir, "weather_observations"), table_path(
        data_dir, "weather_stations"
    )
    report = export_weather(
        spark, *input_paths, create_scratch_folder(spark, "weather"), end=as_of
    )
    with tune_for_small_files(spark):
        return materialize(read_csv(spark, report.output, SCHEMA, **KEEP_EMPTY_STRINGS))

"""Consolidate sensor readings from the archive and the readings service into a single history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, isnull, when

from hourloom import storage
from hourloom.functions.values import is_valid_concentration
from hourloom.operators.columns import stack
from hourloom.plans.archive.pages import page_failure_reason
from hourloom.report import JobReport
from hourloom.session import materialize, create_scratch_folder, run_concurrently
from hourloom.sizing import sized_for
from hourloom.sources.pages import parse_reading_entries
from hourloom.sources.tables import read_table, table_path

READING_KEY = ["location_id", "sensors_id", "parameter", "units", "datetime"]


def _rejection_reason() -> Column:
    """Return the reason a record is rejected, or null if it is valid."""
    null_key_reasons = (when(isnull(name), f"no_{name}") for name in READING_KEY[1:])
    return coalesce(
        *null_key_reasons,
        when(~is_valid_concentration().eqNullSafe(True), "invalid_value"),
    )


def consolidated(records: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the latest value per `source`; the archive takes precedence.

    Uses one aggregation, combined map-side before a single shuffle, to avoid joining the sources.
    """
    order_by_source = {
        "archive": "landed_at, file_day",
        "service": "page_id, record_no",
    }
    latest_values = (
        expr(f"max(struct({order}, value)) FILTER (WHERE source = '{source}')")[
            "value"
        ].alias(f"{source}_value")
        for source, order in order_by_source.items()
    )
    status_expr = """
        CASE WHEN service_value IS NULL THEN 'archive_only'
             WHEN archive_value IS NULL THEN 'service_only'
             WHEN archive_value = service_value THEN 'agree'
             ELSE 'differ'
        END AS status
    """
    value_exprs = (
        "coalesce(archive_value, service_value) AS value",
        "archive_value",
        "service_value",
    )
    return (
        records.filter(_rejection_reason().isNull())
        .groupBy(*READING_KEY)
        .agg(*latest_values, count("*").alias("n_deliveries"))
        .selectExpr(*READING_KEY, *value_exprs, status_expr, "n_deliveries")
    )


def consolidate_readings(
    spark: SparkSession, readings: str, pages: str, output: str
) -> JobReport:
    """Write one value per sensor and timestamp, and report archive/service mismatches.

    Records with an incomplete key or an invalid value are counted and excluded, so they never
    overwrite a valid value.
    """
    report = JobReport("consolidate-readings", output)
    fetched_pages = read_table(spark, pages, "measurement_pages")
    service_readings = materialize(
        parse_reading_entries(fetched_pages.filter("http_status = 200"))
    )
    archive_readings = read_table(spark, readings, "measurements")
    records = stack(
        {"archive": archive_readings, "service": service_readings}, "source"
    )
    failed_pages = (
        fetched_pages.withColumn("reason", page_failure_reason())
        .drop("body")
        .dropna(subset="reason")
    )
    rejections = records.select("source", _rejection_reason().alias("reason")).dropna()
    with sized_for(records), storage.create_version(spark, output) as version_path:
        _, _, rejection_counts = run_concurrently(
            spark,
            lambda: consolidated(records).write.parquet(version_path),
            lambda: report.flag("failed_pages", failed_pages),
            rejections.groupBy("source", "reason").count().collect,
        )
    status_counts = (
        spark.read.parquet(storage.current(spark, output)).groupBy("status").count()
    )
    report.note(
        deliveries_set_aside=[row.asDict() for row in sorted(rejection_counts)],
        rows_by_status=dict(status_counts.collect()),
    )
    return report


def sensor_readings_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one value per sensor and timestamp, with its archive/service reconciliation status."""
    input_paths = table_path(data_dir, "measurements"), table_path(
        data_dir, "measurement_pages"
    )
    report = consolidate_readings(
        spark, *input_paths, create_scratch_folder(spark, "history")
    )
    return spark.read.parquet(storage.current(spark, report.output))

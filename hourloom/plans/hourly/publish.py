"""Publish the hourly table to a relational database for downstream teams."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourloom import storage
from hourloom.errors import JobError
from hourloom.plans.hourly.realtime import scheduled_runs
from hourloom.plans.hourly.table import hourly_table
from hourloom.report import JobReport
from hourloom.session import is_local_master, materialize, create_scratch_folder
from hourloom.sinks.database import DatabaseTable
from hourloom.sources.tables import load, table_path

SETTINGS_PREFIX = "spark.hourloom.jdbc."


def get_configured_table(
    spark: SparkSession, table_name: str, default_url: str | None = None
) -> DatabaseTable:
    """Return a database table configured from spark.hourloom.jdbc.url, .user and .password."""
    url = spark.conf.get(f"{SETTINGS_PREFIX}url", default_url)
    if not url:
        raise JobError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    credentials = {
        key: spark.conf.get(SETTINGS_PREFIX + key, None) for key in ("user", "password")
    }
    return DatabaseTable(
        spark,
        url,
        table_name,
        {key: value for key, value in credentials.items() if value},
    )


def publish(
    spark: SparkSession, table: str, name: str, since: datetime | None = None
) -> JobReport:
    """Insert the hourly table's rows into the database table `name` in a single transaction.

    Existing database rows are not updated. If `since` is set, only rows loaded by scheduled runs
    at or after that timestamp are published.
    """
    report = JobReport("publish", name)
    storage.require_inputs(spark, table=table)
    target = get_configured_table(spark, name)
    hourly_df = hourly_table(spark, table).read()
    if since:
        hourly_df = hourly_df.filter(col("loaded_run") >= since)
    target.create_if_absent()
    report.note(rows_inserted=target.insert_absent(hourly_df.drop("loaded_run")))
    return report


def _get_embedded_database_url(spark: SparkSession, base_dir: str) -> str | None:
    """Return the JDBC URL of an embedded Derby database in `base_dir`; None outside local mode."""
    scheme, _, path = storage.qualify_path(spark, base_dir).partition(":")
    if not is_local_master(spark.sparkContext.master):
        return None
    return f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path}/database;create=true"


def database_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored history and every scheduled run to a database table and return its rows.

    The table is temporary and is dropped after being read. If no database is configured, a
    local-mode session falls back to the embedded Derby database bundled with Spark.
    """
    report = JobReport("publish", create_scratch_folder(spark, "publish"))
    table_name = f"hours_{uuid.uuid4().hex[:12]}"
    target = get_configured_table(
        spark, table_name, _get_embedded_database_url(spark, report.output)
    )
    input_paths = table_path(data_dir, "recent_payloads"), table_path(
        data_dir, "stations"
    )
    with target.on_trial():
        report.note(
            history=target.insert_absent(load(spark, data_dir, "station_hours"))
        )
        for batch_id, batch_df in scheduled_runs(spark, *input_paths, None, report):
            report.note(**{batch_id: target.insert_absent(batch_df.drop("loaded_run"))})
        return materialize(target.read())

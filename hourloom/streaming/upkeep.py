"""Maintenance for tables that grow by one load per run or micro-batch."""

from typing import Literal

from pyspark.sql import SparkSession

from hourloom import storage
from hourloom.plans.hourly.table import hourly_table
from hourloom.report import JobReport
from hourloom.streaming.feed_merge import aligned_table
from hourloom.streaming.feed_tables import first_air_table, last_weather_table
from hourloom.streaming.readings import (
    condition_table,
    daily_count_table,
    wide_hour_table,
)

_TABLES = {
    "hourly": hourly_table,
    "aligned": aligned_table,
    "first-air": first_air_table,
    "last-weather": last_weather_table,
    "daily-counts": daily_count_table,
    "wide-hours": wide_hour_table,
    "conditions": condition_table,
}
TableKind = Literal[*_TABLES]


def compact_table(
    spark: SparkSession, kind: TableKind, table: str, name: str | None = None
) -> JobReport:
    """Rewrite a table as a new version without superseded rows, so the old version can expire.

    Regular loads already maintain performance; compaction only reclaims space. Run it while the
    job that writes the table is stopped. If the table is registered in the Spark catalog, pass its
    `name` to update the catalog entry.
    """
    storage.require_inputs(spark, table=table)
    report = JobReport("compact-table", table)
    target = _TABLES[kind](spark, table)
    report.note(rows=target.compact())
    if name:
        target.register(name, spark.catalog.getTable(name).description)
    return report

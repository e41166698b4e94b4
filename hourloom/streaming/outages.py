"""Detect station outages from the stream of readings.

A station's readings are grouped into sessions, and an outage is the gap between two sessions. A late
reading can still split or remove an outage until the lateness horizon has passed. Each batch
therefore merges its readings with the open sessions and writes the result as a new load: finalized
sessions are never reprocessed, and open ones carry over to the next batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lead, unix_micros

from hourloom.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    hours_between,
    time_bucket_index,
)
from hourloom.operators.columns import create_empty_df
from hourloom.report import JobReport
from hourloom.schemas import BIGINT, BOOLEAN, TIME, struct
from hourloom.session import cached
from hourloom.sinks.layout import observe_row_count
from hourloom.sinks.loads import (
    has_batch,
    find_last_load_number,
    format_load_folder,
    new_load,
)
from hourloom.streaming.runner import (
    HORIZON_S,
    read_inbox_stream,
    is_on_time,
    replay,
    run,
    to_table,
)

MAX_GAP_HOURS = 3
_SESSION_SCHEMA = struct(
    location_id=BIGINT,
    first_seen=TIME,
    last_seen=TIME,
    resumed_at=TIME,
    is_settled=BOOLEAN,
)
_INTERVAL_COLUMNS = ["location_id", "first_seen", "last_seen"]


def _read_open_sessions(spark: SparkSession, output: str) -> DataFrame:
    if not (last_load := find_last_load_number(spark, output)):
        return create_empty_df(spark, _SESSION_SCHEMA)
    sessions = spark.read.schema(_SESSION_SCHEMA).parquet(
        f"{output}/{format_load_folder(last_load)}"
    )
    return sessions.filter("NOT is_settled").select(*_SESSION_SCHEMA.names)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals at most `MAX_GAP_HOURS` apart into sessions; add the next session's start."""
    window = Window.partitionBy("location_id").orderBy("first_seen", "last_seen")
    prev_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "resumes", hours_between(prev_max_end, "first_seen") > MAX_GAP_HOURS
        )
        .withColumn("spell", count_if("resumes").over(window))
        .groupBy("location_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*_INTERVAL_COLUMNS, lead("first_seen").over(window).alias("resumed_at"))
    )


def _write_sessions(output: str, readings: DataFrame, batch_id: str) -> int:
    spark = readings.sparkSession
    if has_batch(spark, output, batch_id):
        return 0
    # No outage fits inside a time bucket, so pre-aggregate to at most eight intervals per station-day.
    buckets = readings.groupBy(
        "location_id", time_bucket_index("datetime", MAX_GAP_HOURS * SECONDS_PER_HOUR)
    ).agg(
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.max("landed_at").alias("landed_at"),
    )
    with cached(buckets):
        last_arrival_us = buckets.selectExpr("unix_micros(max(landed_at))").first()[0]
        if last_arrival_us is None:
            return 0
        open_sessions = _read_open_sessions(spark, output)
        sessions = _merge_intervals(
            buckets.select(*_INTERVAL_COLUMNS).union(
                open_sessions.select(*_INTERVAL_COLUMNS)
            )
        )
        is_settled = (
            unix_micros("resumed_at") < last_arrival_us - HORIZON_S * MICROS_PER_SECOND
        ).eqNullSafe(True)
        sessions, get_session_count = observe_row_count(
            sessions.withColumn("is_settled", is_settled)
        )
        with new_load(spark, output, batch_id) as folder:
            sessions.write.partitionBy("is_settled").parquet(folder)
    return get_session_count()


def read_outages(spark: SparkSession, output: str) -> DataFrame:
    """Read the outages detected so far. Ongoing outages are not included."""
    finalized_sessions = (
        spark.read.schema(_SESSION_SCHEMA).parquet(output).filter("is_settled")
    )
    return (
        finalized_sessions.select(*_SESSION_SCHEMA.names)
        .union(_read_open_sessions(spark, output))
        .filter("resumed_at IS NOT NULL")
        .selectExpr("location_id", "last_seen AS silent_from", "resumed_at")
        .withColumn("silent_hours", hours_between("silent_from", "resumed_at"))
    )


def watch_outages(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> JobReport:
    """Record gaps of more than three hours between a station's on-time readings."""
    report = JobReport("watch-outages", output)
    readings = read_inbox_stream(spark, inbox, "measurements").filter(is_on_time())
    readings = readings.select("location_id", "datetime", "landed_at")
    run(
        spark,
        to_table(readings, partial(_write_sessions, output), report, "spells_stored"),
        every=every,
    )
    return report


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream and return every station's outages."""
    return read_outages(
        spark, replay(spark, data_dir, "measurements", "landed_at", watch_outages)
    )

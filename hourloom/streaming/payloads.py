"""Streaming jobs for model payloads: the hourly air quality log and incremental hourly loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourloom import storage
from hourloom.operators.payloads import accepted_of_feed, expand, rejected
from hourloom.plans.hourly.realtime import run_hours
from hourloom.plans.hourly.table import HISTORY_BATCH, hourly_table
from hourloom.report import JobReport
from hourloom.schemas import AIR, BIGINT, FLOAT, TIME, struct
from hourloom.sources.stations import read_stations
from hourloom.sources.tables import read_table, table_path
from hourloom.streaming.runner import (
    read_inbox_stream,
    replay,
    run,
    to_log,
    to_quarantine,
    to_table,
)

AIR_LOG_SCHEMA = struct(
    payload_id=BIGINT,
    datetime=TIME,
    location_id=BIGINT,
    run_at=TIME,
    **dict.fromkeys(AIR.measures, FLOAT),
)


def log_air_hours(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> JobReport:
    """Append hourly rows from incoming air quality payloads to a log, excluding forecasts.

    Rows from overlapping runs are all retained and are distinguished by `payload_id`.
    """
    report = JobReport("log-air-hours", output)
    payloads = read_inbox_stream(spark, inbox, "recent_payloads").filter(
        f"feed = '{AIR.name}'"
    )
    hourly_df = expand(
        accepted_of_feed(payloads, AIR), AIR, ["payload_id", "location_id", "run_at"]
    )
    run(
        spark,
        to_log(
            hourly_df.filter("datetime <= run_at").select(*AIR_LOG_SCHEMA.names), output
        ),
        to_quarantine(rejected(payloads, [AIR]), report, "rejected_payloads"),
        every=every,
    )
    return report


def follow_runs(
    spark: SparkSession,
    inbox: str,
    table: str,
    stations: str,
    history: str | None = None,
    every: str | None = None,
) -> JobReport:
    """Incrementally load payload runs into the hourly table, inserting only missing hours.

    An empty table is first backfilled from `history`. The station list is reloaded for each
    micro-batch, so a running job picks up changes to it. A station's payloads for a run must
    arrive together, or the first feed would insert the rows and leave the other's columns null.
    """
    report = JobReport("follow-runs", table)
    target = hourly_table(spark, table)
    payloads = read_inbox_stream(spark, inbox, "recent_payloads")
    storage.require_inputs(spark, stations=stations)
    if history and not target.is_loaded():
        history_df = read_table(spark, history, "station_hours")
        report.note(history_rows=target.append(history_df, HISTORY_BATCH))

    def insert_batch(batch_df: DataFrame, batch_id: str) -> int:
        hourly_df = run_hours(batch_df, read_stations(spark, stations))
        return target.insert_absent(hourly_df, batch_id, "loaded_run")

    run(
        spark,
        to_table(payloads, insert_batch, report, "rows_inserted"),
        to_quarantine(rejected(payloads), report, "rejected_payloads"),
        every=every,
    )
    return report


def stream_payload_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recent payloads as a stream and return the hourly air quality log."""
    output = replay(spark, data_dir, "recent_payloads", "run_at", log_air_hours)
    return spark.read.schema(AIR_LOG_SCHEMA).parquet(output)


def stream_backfill_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly table from history, stream recent runs into it, and return it."""
    input_paths = {
        "stations": table_path(data_dir, "stations"),
        "history": table_path(data_dir, "station_hours"),
    }
    table = replay(
        spark,
        data_dir,
        "recent_payloads",
        "run_at",
        partial(follow_runs, **input_paths),
    )
    return hourly_table(spark, table).read()

"""Maintain keyed tables from feed streams, with first-wins or last-wins deduplication.

Neither job keeps streaming state. Existing keys are looked up in the target table, so rows are
processed no matter how late they arrive.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourloom.functions.times import LOCAL_TZ
from hourloom.operators.feeds import readable, filter_unparseable_timestamps
from hourloom.operators.keys import last_per_key
from hourloom.report import JobReport
from hourloom.schemas import AIR, BIGINT, DOUBLE, HOUR_KEY, TIME, WEATHER, Feed, struct
from hourloom.sinks.keyed_table import KeyedTable, UpsertTable
from hourloom.streaming.runner import (
    read_inbox_stream,
    replay,
    run,
    to_quarantine,
    to_table,
)


def _build_schema(feed: Feed) -> StructType:
    measures = dict.fromkeys(feed.measures, DOUBLE)
    return struct(location_id=BIGINT, datetime=TIME, **measures, row_id=BIGINT)


def first_air_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that `keep_first_air` maintains."""
    return KeyedTable(spark, path, _build_schema(AIR), HOUR_KEY, "datetime")


def last_weather_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that `keep_last_weather` maintains."""
    return UpsertTable(spark, path, _build_schema(WEATHER), HOUR_KEY, "datetime")


def keep_first_air(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> JobReport:
    """Insert incoming air rows into `table`, keeping the first row per station and hour."""
    report = JobReport("keep-first-air", table)
    stream = read_inbox_stream(spark, inbox, "air_hourly")
    insert_batch = partial(first_air_table(spark, table).insert_absent, order="row_id")
    run(
        spark,
        to_table(
            readable(stream).drop("landed_at"), insert_batch, report, "rows_inserted"
        ),
        to_quarantine(filter_unparseable_timestamps(stream), report, "unreadable_rows"),
        every=every,
    )
    return report


def keep_last_weather(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> JobReport:
    """Upsert incoming weather rows into `table`; a correction replaces the entire earlier row.

    Timestamps without an offset are interpreted as local time.
    """
    report = JobReport("keep-last-weather", table)
    target = last_weather_table(spark, table)
    stream = read_inbox_stream(spark, inbox, "weather_hourly")

    def upsert_batch(batch: DataFrame, batch_id: str) -> int:
        return target.upsert(
            last_per_key(batch, HOUR_KEY, "row_id"), batch_id, count_only_new=True
        )

    run(
        spark,
        to_table(
            readable(stream, LOCAL_TZ).drop("landed_at"),
            upsert_batch,
            report,
            "rows_added",
        ),
        to_quarantine(filter_unparseable_timestamps(stream), report, "unreadable_rows"),
        every=every,
    )
    return report


def stream_insert_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the air feed as a stream and return the first row per station and hour."""
    table = replay(spark, data_dir, "air_hourly", "row_id", keep_first_air)
    return first_air_table(spark, table).read()


def stream_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather feed as a stream and return the last row per station and hour."""
    table = replay(spark, data_dir, "weather_hourly", "row_id", keep_last_weather)
    return last_weather_table(spark, table).read()

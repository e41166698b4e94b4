"""Incrementally join the air and weather streams by station and hour.

Each micro-batch is combined with the stored rows for the affected hours, joined and upserted.
Unlike a stream-stream join, this needs no state, which would grow while one feed is idle. Unmatched
rows are available immediately, and the pairs of a skewed hour are distributed across tasks.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from hourloom.functions.times import SECONDS_PER_HOUR
from hourloom.operators.columns import stack
from hourloom.operators.feeds import (
    align_evenly,
    key_census,
    merged_row_count,
    parse_timestamps,
)
from hourloom.operators.lookup import join_summary
from hourloom.report import JobReport
from hourloom.schemas import (
    AIR,
    BIGINT,
    DOUBLE,
    FEEDS,
    HOUR_KEY,
    TIME,
    WEATHER,
    Feed,
    struct,
)
from hourloom.session import cached, create_scratch_folder
from hourloom.sinks.keyed_table import GroupedUpsertTable
from hourloom.sources.replay import deliver_in_batches
from hourloom.sources.tables import load
from hourloom.streaming.runner import read_inbox_stream, is_on_time, run, to_table

SCHEMA = struct(
    location_id=BIGINT,
    datetime=TIME,
    air_row_id=BIGINT,
    weather_row_id=BIGINT,
    **dict.fromkeys(AIR.measures + WEATHER.measures, DOUBLE),
)
STALE_AFTER_HOURS = 24


def aligned_table(spark: SparkSession, path: str) -> GroupedUpsertTable:
    """Return the table that `align_streams` maintains."""
    return GroupedUpsertTable(spark, path, SCHEMA, HOUR_KEY, "datetime")


def _read_feed_stream(spark: SparkSession, inbox: str, feed: Feed) -> DataFrame:
    stream = parse_timestamps(
        read_inbox_stream(spark, inbox, f"{feed.name}_hourly")
    ).filter(is_on_time())
    return stream.withColumnRenamed("row_id", f"{feed.name}_row_id")


def _extract_feed_rows(feed: Feed, aligned: DataFrame) -> DataFrame:
    """Extract one feed's distinct rows from the joined rows."""
    row_id_col = f"{feed.name}_row_id"
    return (
        aligned.dropna(subset=row_id_col)
        .select(*HOUR_KEY, row_id_col, *feed.measures)
        .distinct()
    )


def _estimate_max_rows_per_hour(batch: DataFrame, stored: DataFrame) -> int:
    """Return an upper bound on joined rows per station and hour, reading only keys from `batch`."""

    def get_join_keys(feed: Feed) -> DataFrame:
        batch_keys = batch.filter(col("feed") == feed.name).select(*HOUR_KEY)
        return batch_keys.unionByName(
            _extract_feed_rows(feed, stored).select(*HOUR_KEY)
        )

    key_counts = key_census(get_join_keys(AIR), get_join_keys(WEATHER))
    return key_counts.agg(F.max(merged_row_count("outer"))).first()[0] or 0


def _warn_on_stale_feed(
    batch: DataFrame, last_arrivals: dict[str, int], report: JobReport
) -> None:
    """Record each feed's latest arrival time in `last_arrivals`, and warn if a feed is stale."""
    landed_at_s = unix_seconds("landed_at")
    arrivals = (
        batch.groupBy("feed").agg(F.min(landed_at_s), F.max(landed_at_s)).collect()
    )
    if arrivals and not last_arrivals:
        first_arrival = min(first for _, first, _ in arrivals)
        last_arrivals.update({feed.name: first_arrival for feed in FEEDS})
    last_arrivals.update({name: last for name, _, last in arrivals})
    for name, arrived_at in last_arrivals.items():
        if (
            lag_hours := (max(last_arrivals.values()) - arrived_at) / SECONDS_PER_HOUR
        ) > STALE_AFTER_HOURS:
            report.warn(silent_feed=name, silent_hours=lag_hours)


def align_streams(
    spark: SparkSession,
    air_inbox: str,
    weather_inbox: str,
    table: str,
    every: str | None = None,
) -> JobReport:
    """Maintain a full outer join of incoming air and weather rows by station and hour.

    Warns if, within a run, one feed's latest arrival lags the other's by more than a day.
    """
    report = JobReport("align-streams", table)
    target = aligned_table(spark, table)
    last_arrivals = {}

    def upsert_batch(batch: DataFrame, batch_id: str) -> int:
        with cached(batch):
            _warn_on_stale_feed(batch, last_arrivals, report)
            affected_keys = batch.select(*HOUR_KEY).distinct()
            # An hour only gains feed rows, so its latest load includes all those of superseded loads.
            candidates = target.read_around(batch, keep_replaced=True)
            with cached(
                join_summary(candidates, affected_keys, HOUR_KEY, "left_semi")
            ) as stored:
                combined = batch.select(*SCHEMA.names).unionByName(stored)
                air = _extract_feed_rows(AIR, combined)
                weather = _extract_feed_rows(WEATHER, combined)
                aligned = align_evenly(
                    air, weather, largest_key=_estimate_max_rows_per_hour(batch, stored)
                )
                return target.upsert(aligned, batch_id)

    streams = {
        feed.name: _read_feed_stream(spark, inbox, feed)
        for feed, inbox in zip(FEEDS, (air_inbox, weather_inbox))
    }
    run(
        spark,
        to_table(stack(streams, "feed"), upsert_batch, report, "rows_stored"),
        every=every,
    )
    return report


def stream_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds as streams and return the joined on-time air and weather rows."""
    table = create_scratch_folder(spark, "stream")
    inboxes = {
        f"{feed.name}_hourly": create_scratch_folder(spark, "inbox") for feed in FEEDS
    }
    batch_iterators = [
        deliver_in_batches(load(spark, data_dir, name), "landed_at", inbox)
        for name, inbox in inboxes.items()
    ]
    for _ in zip_longest(*batch_iterators):
        align_streams(spark, *inboxes.values(), table)
    return aligned_table(spark, table).read()

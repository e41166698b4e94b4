"""Shared streaming utilities: the file source, sinks, late data handling and query execution."""

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from hourloom import defaults, storage
from hourloom.functions.times import SECONDS_PER_DAY, add_seconds
from hourloom.operators.columns import replace_nan_with_null
from hourloom.report import JobReport, log
from hourloom.schemas import TABLES
from hourloom.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    configured,
    is_local_master,
    create_scratch_folder,
)
from hourloom.sources.replay import deliver_in_batches
from hourloom.sources.tables import load

HORIZON_S = defaults.HORIZON_DAYS * SECONDS_PER_DAY
# Spark drops rows that fall exactly on the watermark, but the lateness horizon is inclusive.
WATERMARK_DELAY = f"{HORIZON_S + 1} seconds"
# Spark's watermark starts at the Unix epoch. Shift event times so pre-1970 rows are not dropped.
_EVENT_SHIFT_S = 1_000_000 * SECONDS_PER_DAY

BYTES_PER_BATCH = "spark.hourloom.stream.bytesPerBatch"
_DEFAULT_BYTES_PER_CORE = 256 * 1024**2
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count costs an extra lookup on every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# A query copies the session config on start and must not see a partially applied update.
_STREAM_START_LOCK = threading.Lock()


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a reader that processes files oldest first, in size-limited micro-batches.

    The limit lets Spark evict expired state while it processes a backlog.
    """
    default_max_bytes = _DEFAULT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get(BYTES_PER_BATCH, str(default_max_bytes))
    # By default, Spark ignores files more than a week older than the newest file.
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def read_inbox_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox`, with the schema of the input `table`."""
    storage.require_inputs(spark, inbox=inbox)
    return replace_nan_with_null(
        build_file_stream_reader(spark).schema(TABLES[table]).parquet(inbox)
    )


def is_on_time() -> Column:
    """Return whether `datetime` is within the lateness horizon before `landed_at` (never null).

    The predicate uses only the row itself, so results do not depend on micro-batch boundaries.
    Because rows arrive in `landed_at` order, an on-time row is never behind the watermark.
    """
    cutoff = add_seconds("landed_at", -HORIZON_S)
    return col("datetime").between(cutoff, col("landed_at")).eqNullSafe(True)


def filter_on_time(df: DataFrame) -> DataFrame:
    """Filter to on-time rows and add a watermarked `event_time` column for state eviction."""
    event_time_df = df.withColumn("event_time", add_seconds("datetime", _EVENT_SHIFT_S))
    return event_time_df.filter(is_on_time()).withWatermark(
        "event_time", WATERMARK_DELAY
    )


def window_start() -> Column:
    """Return the start of a `window` over `event_time`, with the event time shift removed."""
    return add_seconds("window.start", -_EVENT_SHIFT_S)


def checkpoint_folder(output: str, name: str = "rows") -> str:
    """Return the checkpoint location for query `name` of the job that writes to `output`."""
    return f"{output}/_checkpoints/{name}"


def to_log(df: DataFrame, output: str) -> DataStreamWriter:
    """Build a writer that appends `df` to `output` as Parquet, exactly once."""
    options = {"path": output, "checkpointLocation": checkpoint_folder(output)}
    return df.writeStream.format("parquet").options(**options)


def to_quarantine(df: DataFrame, report: JobReport, name: str) -> DataStreamWriter:
    """Build a writer that appends `df` to the report's quarantine table `name`, exactly once."""
    report.paths[name] = f"{report.output}/_quarantine/{name}"
    options = {
        "path": report.paths[name],
        "checkpointLocation": checkpoint_folder(report.output, name),
    }
    return df.writeStream.format("parquet").options(**options)


def to_table(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], int],
    report: JobReport,
    metric_name: str,
    name: str = "rows",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's new or updated rows to `write_batch`.

    `write_batch` receives a batch ID that is stable across retries and unique across queries.
    Its return values are recorded in the report under `metric_name`.
    """
    batch_counts = report.figures.setdefault(metric_name, {})

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_counts[epoch_id] = write_batch(batch_df, f"{query_id}-{epoch_id}")
        log.info(
            "%s: batch %d: %s %d",
            report.job,
            epoch_id,
            metric_name,
            batch_counts[epoch_id],
        )

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint_folder(report.output, name))


def _state_settings(spark: SparkSession, is_long_running: bool) -> dict[str, str]:
    """Return state store and timestamp settings for new queries, omitting any the session sets.

    State is kept in RocksDB instead of on the heap. Local mode uses one state partition per core,
    as Spark's default of 200 is meant for clusters and AQE cannot coalesce state partitions.

    Changelog checkpointing is enabled for long-running queries. A short run ends before Spark
    takes a snapshot, so the next run would have to replay all earlier writes and deletes.
    It is always enabled on Hadoop's RawLocalFileSystem, as Spark cannot copy snapshots there.
    """
    is_raw_local_fs = spark.conf.get("spark.hadoop.fs.file.impl", "").endswith(
        ".RawLocalFileSystem"
    )
    settings = (
        _ROCKSDB_STATE_SETTINGS
        | PARQUET_TIMESTAMP_SETTINGS
        | {
            _CHANGELOG_CHECKPOINTING_KEY: str(
                is_long_running or is_raw_local_fs
            ).lower()
        }
    )
    sc = spark.sparkContext
    if is_local_master(sc.master):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return {
        key: value for key, value in settings.items() if not spark.conf.get(key, None)
    }


def run(
    spark: SparkSession, *writers: DataStreamWriter, every: str | None = None
) -> list[StreamingQuery]:
    """Run streaming queries concurrently until all available input is processed.

    If `every` is set, run them indefinitely with that trigger interval instead.
    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        with _STREAM_START_LOCK, configured(spark, _state_settings(spark, bool(every))):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    return queries


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: str,
    job: Callable[[SparkSession, str, str], JobReport],
) -> str:
    """Replay an input table in batches, restarting `job` for each, and return its output path."""
    inbox = create_scratch_folder(spark, "inbox")
    output = create_scratch_folder(spark, "stream")
    for _ in deliver_in_batches(load(spark, data_dir, table), order, inbox):
        job(spark, inbox, output)
    return output

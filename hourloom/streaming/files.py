"""Ingest landed feed files exactly once, as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, url_decode

from hourloom import storage
from hourloom.functions.text import lines_after_first
from hourloom.functions.times import UTC
from hourloom.report import JobReport
from hourloom.schemas import TEXT, struct
from hourloom.session import cached, create_scratch_folder
from hourloom.sinks.layout import observe_row_count
from hourloom.sinks.loads import has_batch, new_load
from hourloom.sources.feed_files import (
    feed_from_csv_path,
    split_into_chunks,
    read_landed_files,
)
from hourloom.sources.replay import restore_feed_files
from hourloom.sources.tables import load
from hourloom.streaming.runner import build_file_stream_reader, run, to_table

LINE_LOG_SCHEMA = struct(file_path=TEXT, feed=TEXT, line=TEXT)
RESTART = datetime(2024, 12, 16, tzinfo=UTC)


def read_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the log that `ingest_files` appends to."""
    return (
        spark.read.schema(LINE_LOG_SCHEMA)
        .parquet(output)
        .select(*LINE_LOG_SCHEMA.names)
    )


def ingest_files(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> JobReport:
    """Append the data lines of each new CSV file in a landing folder, with the file's path."""
    report = JobReport("ingest-files", output)
    storage.require_inputs(spark, landing=landing)

    def append_batch(files: DataFrame, batch_id: str) -> int:
        if has_batch(spark, output, batch_id):
            return 0
        line = explode(lines_after_first("content")).alias("line")
        with cached(files), new_load(spark, output, batch_id) as folder:
            lines = split_into_chunks(files).select(
                "file_path", feed_from_csv_path().alias("feed"), line
            )
            lines, get_line_count = observe_row_count(lines)
            lines.write.parquet(folder)
        return get_line_count()

    stream = read_landed_files(spark, build_file_stream_reader(spark), landing).filter(
        feed_from_csv_path().isNotNull()
    )
    run(spark, to_table(stream, append_batch, report, "lines_appended"), every=every)
    return report


def stream_files_once(
    spark: SparkSession, data_dir: str, restart: datetime = RESTART
) -> DataFrame:
    """Replay the feed files, restarting the job at `restart`, and count ingested lines per file."""
    landing = create_scratch_folder(spark, "landing")
    output = create_scratch_folder(spark, "stream")
    files = load(spark, data_dir, "feed_files")
    for arrival_filter in (files.landed_at < restart, files.landed_at >= restart):
        restore_feed_files(files.filter(arrival_filter), landing)
        ingest_files(spark, landing, output)
    by_file = read_lines(spark, output).groupBy("file_path", "feed")
    counts = by_file.agg(count("*").alias("n_lines"))
    return counts.withColumn("file_path", url_decode("file_path"))
